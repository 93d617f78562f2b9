"""Feature pipeline stages, saved with each model so it can score posts without precomputed features."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, HashingTF, SQLTransformer, VectorAssembler

# Each hash bucket adds time to every training iteration, so small datasets use fewer buckets.
SLOTS_PER_TEXT = 8
FEWEST_SLOTS = 2**12
MOST_SLOTS = 2**18
# A token is a word, an emoji, ! or ?, or one character of a script written without spaces.
UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
TOKEN_PATTERN = rf"[a-z[\p{{L}}&&[^{UNSPACED_SCRIPTS}]]]+|[!?\p{{So}}\p{{L}}]"
CATEGORY_HASH_BUCKETS = 1024
# Features of a staged post that are available at posting time.
NUMERIC_FEATURES = {
    "reach": "log1p(greatest(user_followers, 0))",
    "reach_squared": "pow(log1p(greatest(user_followers, 0)), 2)",
    "reach_unknown": "user_followers <= 0",
    "verified": "is_verified_user",
    "praise": "if(sentiment_score BETWEEN 0 AND 1, sentiment_score, 0)",
    "blame": "if(sentiment_score BETWEEN -1 AND 0, -sentiment_score, 0)",
    "score_unknown": "(sentiment_score BETWEEN -1 AND 1) IS NOT TRUE",
    "text_length": "log1p(length(post_text))",
}
CATEGORICAL_FEATURES = ("brand_mentioned", "platform", "language_code", "hour_of_day")


def build_text_feature_stages(num_training_texts: int) -> list[Transformer]:
    """Build stages that encode the full ``text`` as binary unigram and bigram features.

    Bigrams let a linear model distinguish "not good" from "good". Feature hashing covers every
    term without having to fit a vocabulary.
    """
    tokenizer = SQLTransformer(statement=f"""
        SELECT * EXCEPT (words), concat(
            words,
            zip_with(words, slice(words, 2, size(words)), (a, b) -> concat_ws(' ', a, b))
        ) AS terms
        FROM (SELECT *, regexp_extract_all(lower(text), r'{TOKEN_PATTERN}', 0) AS words FROM __THIS__)
        """)
    num_features = min(
        max(SLOTS_PER_TEXT * num_training_texts, FEWEST_SLOTS), MOST_SLOTS
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=num_features
    )
    return [tokenizer, hasher]


def build_post_feature_stages() -> list[Transformer]:
    """Build feature stages for staged posts, excluding engagement metrics."""
    numeric_exprs = ", ".join(
        f"double({expr}) AS {name}" for name, expr in NUMERIC_FEATURES.items()
    )
    hour_expr = "string(hour(post_timestamp)) AS hour_of_day"
    return [
        SQLTransformer(
            statement=f"SELECT *, {numeric_exprs}, {hour_expr} FROM __THIS__"
        ),
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES,
            outputCol="hashed",
            numFeatures=CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "hashed"], outputCol="features"),
    ]
