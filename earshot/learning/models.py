"""Linear surrogate models for the upstream sentiment scorer and the LLM.

Each model is trained on rows dated before ``holdout_from``, saved to ``folder``, reloaded and used
to score the remaining rows. Holdout metrics are written alongside the model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.enrichment.replies import INSIGHTS, get_latest_answers
from earshot.enrichment.triage import needs_action
from earshot.functions.logic import is_true
from earshot.functions.sentiment import LABELS, is_usable_score
from earshot.learning.features import (
    build_post_feature_stages,
    build_text_feature_stages,
)
from earshot.learning.store import ModelVersion, save_version
from earshot.operators.staging import deduplicate_posts, normalize_posts
from earshot.plans.execution import cached, repartition_small_scan
from earshot.plans.scratch import materialize, materialize_with

MAX_ITERATIONS = 20
# Up to this many texts, per-iteration task overhead outweighs the gain from more parallelism.
SMALL_DATASET_THRESHOLD = 20_000
RIDGE_PENALTY = 0.08
# Divided by the square root of the example count, so larger datasets retain weaker features.
LASSO_PENALTY = 0.6
# Typical standard deviation of sentiment scores. Scales regression penalties to the label's units.
SCORE_SPREAD = 0.45
PROBABILITY_DECIMALS = 5


def impute_scores(raw: DataFrame, folder: str, holdout_from: date) -> DataFrame:
    """Train a text regressor on the upstream score and predict it for all non-training rows.

    ``row_role`` is ``holdout`` for a holdout-period row with a valid score, and ``imputed`` for a
    row of any date whose score is missing or out of range.
    """
    score = F.col("original_sentiment_score")
    text = F.col("text")
    has_valid_score = is_true(is_usable_score(score))
    is_train = has_valid_score & is_true(F.col("ingestion_date") < holdout_from)
    posts = raw.filter(text.isNotNull()).select("id", "ingestion_date", score, text)
    train_df = posts.filter(is_train).select(text, score.alias("label"))
    regression = partial(LinearRegression, solver="l-bfgs")
    version = _fit_text_model(train_df, regression, [0.0], folder, SCORE_SPREAD)

    predicted = F.least(F.greatest("prediction", F.lit(-1.0)), F.lit(1.0))
    predictions = materialize(
        version.model.transform(posts.filter(~is_train)).select(
            "id",
            "ingestion_date",
            score,
            F.when(has_valid_score, "holdout").otherwise("imputed").alias("row_role"),
            predicted.alias("predicted_score"),
        )
    )
    version.record_quality(
        _evaluate_rmse(
            predictions.filter(has_valid_score),
            score,
            F.col("predicted_score"),
            train_df,
        )
    )
    return predictions


def classify_sentiment(
    posts: DataFrame, replies: DataFrame, folder: str, holdout_from: date
) -> DataFrame:
    """Train a text classifier on the LLM's sentiment labels and classify the holdout posts."""
    label = F.col("sentiment_label")
    labels = F.lit(list(LABELS))
    train_df, holdout_df = _split_train_holdout(
        posts, replies, F.when(label.isin(*LABELS), label), holdout_from
    )
    examples = train_df.select(
        "text", (F.array_position(labels, F.col("known")) - 1.0).alias("label")
    )
    version = _fit_text_model(examples, LogisticRegression, range(len(LABELS)), folder)
    predictions = materialize(
        version.model.transform(holdout_df).select(
            "post_seq",
            F.col("known").alias("model_label"),
            F.get(labels, F.col("prediction").cast("int")).alias("predicted_label"),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )
    )
    is_correct = (F.col("model_label") == F.col("predicted_label")).cast("int")
    version.record_quality(
        predictions.agg(
            F.count(is_correct).alias("rows"), F.avg(is_correct).alias("accuracy")
        )
    )
    return predictions


def triage_responses(
    posts: DataFrame, replies: DataFrame, folder: str, holdout_from: date
) -> DataFrame:
    """Train a text classifier and predict the probability that each holdout post needs action."""
    target = F.when(F.col("reply_id").isNotNull(), needs_action())
    train_df, holdout_df = _split_train_holdout(posts, replies, target, holdout_from)
    examples = train_df.select("text", F.col("known").cast("double").alias("label"))
    version = _fit_text_model(examples, LogisticRegression, [0, 1], folder)
    predictions = materialize(
        version.model.transform(holdout_df).select(
            "post_seq",
            F.col("known").alias("needs_action"),
            vector_to_array("probability")[1].alias("probability"),
        )
    )
    version.record_quality(
        area_under_roc(predictions, F.col("needs_action"), F.col("probability"))
    )
    return predictions


def forecast_engagement(
    staged: DataFrame, folder: str, holdout_from: date
) -> DataFrame:
    """Regress log engagement on features available at posting time and score the holdout posts."""
    target = F.log1p(F.greatest("total_engagement", F.lit(0)))
    is_train = F.col("processing_date") < holdout_from
    posts, counts = materialize_with(
        deduplicate_posts(staged)
        .withColumn("label", target)
        .drop("total_engagement", "engagement_rate"),
        examples=F.count_if(is_train),
    )
    train_df = (
        posts.filter(is_train)
        if counts["examples"]
        else _create_placeholder_post(staged.sparkSession)
    )
    # With so few features, the normal equation solver needs only one pass over the posts.
    regression = LinearRegression(solver="normal", regParam=0.003, elasticNetParam=1.0)
    model = Pipeline(stages=[*build_post_feature_stages(), regression]).fit(train_df)
    version = save_version(model, folder)
    predictions = materialize(
        version.model.transform(posts.filter(~is_train)).select(
            "post_id",
            F.col("brand_mentioned").alias("brand_name"),
            F.col("label").alias("log_engagement"),
            F.col("prediction").alias("predicted_log_engagement"),
        )
    )
    actual = F.col("log_engagement")
    predicted = F.col("predicted_log_engagement")
    version.record_quality(_evaluate_rmse(predictions, actual, predicted, train_df))
    return predictions


def area_under_roc(
    predictions: DataFrame, label: Column, probability: Column
) -> DataFrame:
    """Compute ROC AUC, counting ties as half and ignoring null labels.

    Probabilities are rounded first to bound the number of rows in the global sort.
    """
    bins = predictions.groupBy(
        F.round(probability, PROBABILITY_DECIMALS).alias("level")
    ).agg(
        F.count_if(label).cast("double").alias("yes"),
        F.count_if(~label).cast("double").alias("no"),
    )
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    auc = F.try_divide(
        F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
    )
    return bins.withColumn("outranked", negatives_below).agg(
        F.sum(positives + negatives).cast("long").alias("rows"),
        auc.alias("area_under_roc"),
    )


def _create_placeholder_post(spark: SparkSession) -> DataFrame:
    """Create one empty post with zero engagement as a fallback for an empty training set."""
    null_df = spark.range(0, 1, 1, 1).select(
        F.lit(None).cast(schemas.RAW_POSTS).alias("post")
    )
    return normalize_posts(null_df.select("post.*").fillna("")).withColumn(
        "label", F.lit(0.0)
    )


def _split_train_holdout(
    posts: DataFrame, replies: DataFrame, target: Column, holdout_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split by run date into training posts with a non-null ``target`` and all holdout posts."""
    joined_df = materialize(
        posts.filter(F.col("text").isNotNull())
        .join(get_latest_answers(replies, INSIGHTS), "post_seq", "left")
        .select("post_seq", "run_date", "text", target.alias("known"))
    )
    is_holdout = F.col("run_date") >= holdout_from
    return joined_df.filter(~is_holdout & F.col("known").isNotNull()), joined_df.filter(
        is_holdout
    )


def _fit_text_model(
    train_df: DataFrame,
    estimator_factory: Callable[..., Estimator],
    label_values: Sequence[float],
    folder: str,
    label_scale: float = 1.0,
) -> ModelVersion:
    """Fit and save a text model, collapsing duplicate examples into one row weighted by count.

    An empty text is added for each of ``label_values``, so a model can be fitted with every class
    present however little training data there is.
    """
    labels = F.explode(F.lit([float(value) for value in label_values])).alias("label")
    prior_df = train_df.sparkSession.range(0, 1, 1, 1).select(
        F.lit("").alias("text"), labels
    )
    weighted_df, counts = materialize_with(
        train_df.unionByName(prior_df).groupBy("text", "label").count(),
        texts=F.count("*"),
        examples=F.sum("count"),
    )
    lasso_penalty = LASSO_PENALTY / math.sqrt(counts["examples"])
    estimator = estimator_factory(
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        regParam=(lasso_penalty + RIDGE_PENALTY) * label_scale,
        elasticNetParam=lasso_penalty / (lasso_penalty + RIDGE_PENALTY),
    )
    stages = build_text_feature_stages(counts["texts"])
    texts = (
        repartition_small_scan(weighted_df)
        if counts["texts"] > SMALL_DATASET_THRESHOLD
        else weighted_df
    )
    features_df = (
        PipelineModel(stages).transform(texts).select("features", "label", "count")
    )
    with cached(features_df):
        model = estimator.fit(features_df)
    return save_version(PipelineModel([*stages, model]), folder)


def _evaluate_rmse(
    holdout_df: DataFrame, actual: Column, predicted: Column, train_df: DataFrame
) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the training mean."""

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - actual) ** 2))

    return holdout_df.withColumn(
        "training_mean", train_df.agg(F.avg("label")).scalar()
    ).agg(
        F.count("*").alias("rows"),
        rmse(predicted).alias("rmse"),
        rmse(F.col("training_mean")).alias("baseline_rmse"),
    )
