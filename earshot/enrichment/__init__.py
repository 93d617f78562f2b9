"""LLM text enrichment with a rule-based fallback, and downstream reports."""
