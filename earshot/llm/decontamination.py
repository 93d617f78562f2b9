"""Benchmark decontamination by template canonicalisation, using only Spark SQL functions.

Numbers, names and units become typed placeholders, so a question keeps its template when its
parameters change. Sliding windows (n-grams) of the template are hashed and joined to the benchmark
index. Aligned windows must have consistent slot bindings: each value in the item must map to a
single value in the document. A Bloom filter prunes windows before they are materialized or
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import pack_rows, text_key, unpack_rows, sanitize_text
from earshot.plans.execution import evaluate_once
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_with

# Kana and Han characters, which are written without spaces and count as a word each.
UNSPACED_SCRIPTS = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPTS}]]++|\p{{N}}++(?:[.,]\p{{N}}++)*+|[{UNSPACED_SCRIPTS}%°\p{{Sc}}]"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_SYMBOLS = (
    "% ° $ € £ ¥ mm cm m km ft mg g kg lb lbs oz ml l sec min h hr mph kph kwh".split()
)
UNIT_NAMES = """
    millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile acre gram
    kilogram ton ounce pound milliliter liter litre gallon cup second minute hour day week month
    year cent dollar euro yen percent degree
""".split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
# Pronouns change with names, but not one-to-one, so they are masked but not treated as slots.
PRONOUNS = "he she him her his hers himself herself".split()
# Capitalised at the start of a question, but these carry its meaning and are never names.
QUESTION_WORDS = "what which who whom whose when where why how".split()

# Maximum number of 64-bit cells in the Bloom filter over benchmark windows. With 25 million keys,
# the false positive rate is about 2%.
BLOOM_FILTER_CELLS = 1 << 22
BLOOM_BITS_PER_KEY = 4

SLOT_PLACEHOLDERS = ("<number>", "<unit>", "<name>")
MATCHES_SCHEMA = (
    "array<struct<item_id long, matched_words int, coverage double, changed_slots int>>"
)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a document to a benchmark item.

    Windows span ``window`` words; a shorter item forms a single window. Exact window matches always
    count. Template matches count if their alignment's one-to-one slot binding ratio is at least
    ``min_consistency``. To avoid matching arbitrary lists of names or numbers, the alignment must
    also have a non-slot word and at least ``min_fixed_words`` unchanged words, excluding numbers.
    A document matches an item if the qualifying windows cover at least ``min_matched_words`` of the
    item's words, or a ``min_coverage`` fraction of them.
    """

    window: int = 8
    min_fixed_words: int = 4
    min_consistency: float = 0.85
    min_matched_words: int = 13
    min_coverage: float = 0.8


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns based on each document's ``text``.

    ``benchmark`` must have ``item_id`` and ``text``. Each match holds the item id, the count and
    fraction of its words matched, and the number of changed slot values (0 for an exact copy).
    Copies are detected regardless of case, punctuation and whitespace. There is no minimum item
    length, so a one-word item matches every text containing that word.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not
    truncated. The result depends only on the text, so duplicate rows get the same result. Benchmark
    items are deduplicated, and an item without an id matches with a null id. Empty input yields
    empty output. Other columns are preserved unless an added column replaces them.
    """
    keyed_df = pack_rows(documents, text_key=text_key("text"))
    joined_df = lookup_join(
        keyed_df, _find_matches(documents, benchmark, settings), ["text_key"], "left"
    )
    matches = F.coalesce(
        F.col("matches").cast(MATCHES_SCHEMA), F.array().cast(MATCHES_SCHEMA)
    )
    return unpack_rows(
        joined_df, {"contaminated": F.col("matches").isNotNull(), "matches": matches}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the columns unchanged."""
    contaminated_keys = _find_matches(documents, benchmark, settings).select("text_key")
    keyed_df = pack_rows(documents, text_key=text_key("text"))
    return unpack_rows(lookup_join(keyed_df, contaminated_keys, ["text_key"], "anti"))


def build_uncased_template(words: Column) -> Column:
    """Replace numbers, units and pronouns in lowercase ``words`` with placeholders."""

    def canonicalize(word: Column) -> Column:
        return (
            F.when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                "<number>",
            )
            .when(word.isin(UNITS), "<unit>")
            .when(word.isin(PRONOUNS), "<pronoun>")
            .otherwise(word)
        )

    return F.transform(words, canonicalize)


def mask_names(cased_words: Column, uncased_template: Column) -> Column:
    """Mask names in ``uncased_template``, detected by capitalisation in ``cased_words``."""

    def mask_name(cased_word: Column, token: Column) -> Column:
        is_capitalised = (cased_word != token) & cased_word.rlike(r"^\p{Lu}\p{Ll}")
        is_name = is_capitalised & ~token.startswith("<") & ~token.isin(QUESTION_WORDS)
        return F.when(is_name, "<name>").otherwise(token)

    return F.zip_with(cased_words, uncased_template, mask_name)


def _normalize_texts(texts: DataFrame) -> DataFrame:
    return evaluate_once(
        texts,
        {
            "text_key": text_key("text"),
            "written": F.regexp_extract_all(
                sanitize_text("text"), F.lit(WORD_PATTERN), 0
            ),
            "words": F.transform("written", lambda word: F.lower(word)),
            "uncased": build_uncased_template(F.col("words")),
            "template": mask_names(F.col("written"), F.col("uncased")),
        },
    ).drop("text", "written")


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode into sliding windows of ``width`` words, one row per offset (``at``) and ``key``.

    The keys are hashes of the cased and uncased templates. The uncased template depends only on
    the lowercase words, so identical word sequences always share a key.
    """
    max_offset = F.size("words") - F.col("width")
    cased = F.col("template_key")
    uncased = F.col("uncased_key")
    keys = F.when(cased == uncased, F.array(cased)).otherwise(F.array(cased, uncased))
    return (
        df.withColumn(
            "at", F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset)))
        )
        .withColumns(
            {
                f"{name}_key": F.xxhash64(_slice_window(name))
                for name in ("template", "uncased")
            }
        )
        .withColumn("key", F.explode(keys))
    )


def _slice_window(tokens_col: str) -> Column:
    return F.slice(tokens_col, F.col("at") + 1, F.col("width"))


def _build_benchmark_index(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Index each item's windows by hash key, with their template tokens and words in ``asked``."""
    items = (
        _normalize_texts(
            benchmark.select(F.col("item_id").cast("long"), "text").distinct()
        )
        .filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(settings.window)))
    )
    item_tokens = F.zip_with(
        _slice_window("template"),
        _slice_window("words"),
        lambda token, word: F.struct(token.alias("token"), word.alias("word")),
    )
    return _explode_windows(items).select(
        F.struct(
            "item_id", "text_key", F.size("words").alias("n_words"), "width"
        ).alias("item"),
        F.col("at").alias("item_at"),
        item_tokens.alias("asked"),
        "key",
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return ``text_key`` and ``matches`` for each distinct text that matches a benchmark item."""
    index, stats = materialize_with(
        _build_benchmark_index(benchmark, settings), widths=F.collect_set("item.width")
    )
    widths = F.lit(sorted(stats["widths"]) or [settings.window])
    texts = _normalize_texts(documents.select("text")).withColumn(
        "width", F.explode(widths)
    )
    windows = _apply_bloom_filter(_explode_windows(texts), index).select(
        "text_key", "at", _slice_window("words").alias("found"), "key"
    )
    hits = lookup_join(materialize(windows), index, ["key"])
    alignments = _consistent_alignments(hits, settings)

    def get_covered_positions(start: Column) -> Column:
        return F.sequence(start, start + F.col("item.width") - 1)

    matched_words = F.size(
        F.array_distinct(
            F.flatten(F.transform(F.flatten("starts"), get_covered_positions))
        )
    )
    coverage = F.col("matched_words") / F.col("item.n_words")
    match = F.struct(
        "item.item_id", "matched_words", coverage.alias("coverage"), "changed_slots"
    )
    return (
        alignments.groupBy("text_key", "item")
        .agg(
            F.collect_set("starts").alias("starts"),
            F.min("changed").alias("changed_slots"),
        )
        .withColumn("matched_words", matched_words)
        .filter(
            (F.col("matched_words") >= settings.min_matched_words)
            | (coverage >= settings.min_coverage)
        )
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter ``windows`` by ``key`` with a Bloom filter over ``index`` (no false negatives)."""
    cell = F.pmod("key", F.lit(BLOOM_FILTER_CELLS))
    # shiftleft uses the low six bits of the shift amount, so six key bits select each mask bit.
    bit_exprs = (
        f"shiftleft(1L, int(key >> {58 - 6 * n}))" for n in range(BLOOM_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = index.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    might_contain = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(mask) == mask)
    return windows.join(F.broadcast(bloom_filter), might_contain, "semi")


def _consistent_alignments(hits: DataFrame, settings: MatchSettings) -> DataFrame:
    """Group hits by text, item and relative offset, and validate each group's slot bindings.

    Groups that fail validation keep only the ``starts`` of exact window matches.
    """

    def bind_slot(item_token: Column, doc_word: Column) -> Column:
        pair = F.struct(item_token["word"].alias("asked"), doc_word.alias("found"))
        return F.when(item_token["token"].isin(*SLOT_PLACEHOLDERS), pair)

    def get_fixed_position(item_token: Column, offset: Column) -> Column:
        is_fixed = (item_token["word"] == F.col("found")[offset]) & (
            item_token["token"] != "<number>"
        )
        return F.when(is_fixed, F.col("item_at") + offset)

    def collect_distinct(values: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(F.array_compact(values))))

    bindings = F.col("bindings")
    min_cardinality = F.least(
        *(F.size(F.array_distinct(bindings[side])) for side in ("asked", "found"))
    )
    is_consistent = min_cardinality >= settings.min_consistency * F.size(bindings)
    is_distinctive = F.col("worded") & (F.size("fixed") >= settings.min_fixed_words)
    changed_slots = F.size(
        F.filter(bindings, lambda pair: pair["asked"] != pair["found"])
    )
    exact_match_start = F.when(F.col("asked.word") == F.col("found"), F.col("item_at"))
    return (
        hits.groupBy("text_key", "item", F.col("at") - F.col("item_at"))
        .agg(
            F.sort_array(F.collect_set("item_at")).alias("starts"),
            F.sort_array(F.collect_set(exact_match_start)).alias("plain"),
            collect_distinct(F.zip_with("asked", "found", bind_slot)).alias("bindings"),
            collect_distinct(F.transform("asked", get_fixed_position)).alias("fixed"),
            F.bool_or(
                F.exists("asked.token", lambda token: ~token.isin(*SLOT_PLACEHOLDERS))
            ).alias("worded"),
        )
        .select(
            "text_key",
            "item",
            F.when(is_consistent & is_distinctive, F.col("starts"))
            .otherwise(F.col("plain"))
            .alias("starts"),
            F.when(is_consistent & is_distinctive, changed_slots)
            .otherwise(0)
            .alias("changed"),
        )
        .filter(F.size("starts") > 0)
    )
