"""URL filtering by rules and by logistic regression on hashed character n-grams.

Spark ML fits the weights on a labelled table. Inference is a single Spark SQL projection, with the
rules and the fixed-size weight vector embedded as literals, so it needs no join or shuffle.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import pack_rows, unpack_rows, sanitize_text
from earshot.plans.execution import evaluate_once
from earshot.plans.scratch import materialize_with

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host, including subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("A rule's verdict is allow or block.")


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters: one weight per n-gram hash bucket, and the intercept."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the sigmoid of the intercept plus the summed weights of the URL's n-grams."""
        weights = _large_literal(list(self.weights), "array<double>")

        def add_weight(acc: Column, ngram: Column) -> Column:
            # Matches the bucket HashingTF assigns to a long: both use MurmurHash3 with seed 42.
            return acc + weights[F.pmod(F.hash(ngram), F.lit(len(self.weights)))]

        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    url_ngram_hashes(host, path), F.lit(self.intercept), add_weight
                )
            )
        )


def host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the host (with A-Z lower-cased) and the path that follow the first ``://``.

    Both are empty if the URL does not match.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url), HOST_AND_PATH, group) for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def url_ngram_hashes(host: Column, path: Column) -> Column:
    """Return distinct 64-bit hashes of the host and path character n-grams, namespaced by field."""

    def hash_field_ngrams(encoded: Column, field_index: Column) -> Column:
        def hash_ngrams(size: int) -> Column:
            last_start = F.greatest(F.octet_length(encoded) - 4 * size + 1, F.lit(1))
            return F.transform(
                F.sequence(F.lit(1), last_start, F.lit(4)),
                lambda start: F.xxhash64(
                    field_index, F.substr(encoded, start, F.lit(4 * size))
                ),
            )

        return F.concat(*map(hash_ngrams, NGRAM_SIZES))

    # UTF-32 uses four bytes per character, so n-grams can be sliced without scanning the prefix.
    fields = [
        F.encode(F.format_string("^%s$", F.lower(part)), "UTF-32")
        for part in (host, path)
    ]
    return F.array_distinct(F.flatten(F.transform(F.array(*fields), hash_field_ngrams)))


def fit_url_model(
    labelled: DataFrame, num_buckets: int = 1 << 15, l2_penalty: float = 1e-3
) -> UrlModel:
    """Fit an L2-regularized logistic regression on ``url`` and the boolean label ``blocked``.

    Unlabelled rows are ignored, and duplicate rows each count. If either class is missing, the
    model predicts the Laplace-smoothed fraction of blocked URLs for every input.
    """
    examples, class_counts = materialize_with(
        labelled.filter(F.col("blocked").isNotNull()).select(
            url_ngram_hashes(**host_and_path("url")).alias("grams"),
            F.col("blocked").cast("double").alias("label"),
        ),
        blocked=F.count_if(F.col("label") == 1),
        allowed=F.count_if(F.col("label") == 0),
    )
    if not all(class_counts.values()):
        return UrlModel(
            [0.0],
            math.log((class_counts["blocked"] + 1) / (class_counts["allowed"] + 1)),
        )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_buckets
    )
    estimator = LogisticRegression(
        regParam=l2_penalty, standardization=False, maxIter=50, tol=1e-4
    )
    model = estimator.fit(hashing_tf.transform(examples))
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule sets the verdict, and ``rule`` holds its host and path; ties go to
    ``block``. If no rule matches, a URL is blocked when its probability exceeds ``threshold``.
    Each URL is checked against every rule, so use rules as overrides, not as a large blocklist.

    A null or malformed URL gets an empty host and path and is classified by the model. Long URLs
    are not truncated. Rows are classified independently, so duplicates get the same result and
    empty input gives empty output. Other columns are kept unless an added column replaces them.
    """
    host = F.col("host")
    path = F.col("path")
    probability = F.col("probability")
    scored = evaluate_once(
        pack_rows(pages, **host_and_path("url")),
        {
            "best": _longest_matching_rule(host, path, rules),
            "probability": model.block_probability(host, path),
        },
    )
    model_verdict = F.when(probability > threshold, "block").otherwise("allow")
    output_columns = {
        "host": host,
        "path": path,
        "rule": F.col("best.name"),
        "verdict": F.coalesce("best.verdict", model_verdict),
        "block_probability": probability,
    }
    return unpack_rows(scored, output_columns)


def _large_literal(value: list, schema: str) -> Column:
    """Build a large literal from a single JSON string that Catalyst parses at planning time."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    def build_sort_key(rule: Column) -> Column:
        name = F.concat(rule["host"], rule["path"])
        return F.struct(
            F.length(name), rule["verdict"].alias("verdict"), name.alias("name")
        )

    schema = "array<struct<verdict string, host string, path string>>"
    rule_array = _large_literal(
        [asdict(rule) | {"host": rule.host.lower()} for rule in rules], schema
    )
    return F.array_max(F.transform(F.filter(rule_array, matches_url), build_sort_key))
