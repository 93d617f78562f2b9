-- uses: daily_model_analysis
SELECT * EXCLUDE (analysis_type, summary) FROM daily_model_analysis
