"""End-to-end tests for the corpus pipeline, where each stage consumes the previous one's output."""

import pytest

import corpus_pipeline
from earshot.plans.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import values

BENCHMARK_ITEM = generate_text(30, 50)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_filters_deduplicates_decontaminates_and_writes_mix(spark, folder):
    texts = [
        generate_text(200, 1).upper(),
        generate_text(200, 2),
        f"{generate_text(200, 2)} More.",
        generate_text(90, 3) + BENCHMARK_ITEM,
    ]
    records = [(10 + i, text, "en", "web") for i, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS + records)
    )
    input_columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage.append(values(docs_df, "doc_id"))
    assert ids_by_stage[:3] == [
        [None, 4, 5, 5, 6, 11, 12, 13],
        [None, 4, 5, 11, 13],
        [None, 4, 5, 11],
    ]
    assert ids_by_stage[3] == ids_by_stage[4] == [None] * 3 + [4] + [5] * 3 + [11] * 3


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
