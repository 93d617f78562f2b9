"""Tests that token IDs match the tokenizer's output and round-trip through indexed ORC files."""

import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from earshot.llm import encoding, queries
from earshot.llm.token_store import OrcLayout, read_token_store, write_token_store
from earshot.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents_df,
    generate_text,
    table,
)
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


def expected_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoded.ids + [queries.END_ID] for encoded in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_cache_does_not_change_token_ids(tokenizer_file, name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 20_000)
    whitespace = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
    ]
    fragments = [*whitespace, *"aé1.'語я😀€\0", "'s", "ll", "The", "<|endoftext|>"]
    rng = random.Random(1)
    tokenizer_path = tokenizer_file.with_name(name)
    encoder = encoding.Encoder(tokenizer_path.read_text("utf-8"))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)
        ]
        assert encoder.encode(
            pa.array(texts), queries.END_ID
        ).to_pylist() == expected_token_ids(tokenizer_path, texts)


def test_corpus_round_trips_with_offsets_and_checksums(spark, snapshot, tokenizer_file):
    doc_ids, texts = zip(
        *rows(queries.read_table(spark, snapshot, "documents"), "doc_id", "text")
    )
    token_ids = expected_token_ids(tokenizer_file, texts)
    lengths = list(map(len, token_ids))
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    expected = list(zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums))
    assert rows(queries.token_ids(spark, snapshot)) == expected


def test_stores_all_edge_case_rows_with_null_doc_ids_first(
    spark, tmp_path, tokenizer_file
):
    write_token_store(
        make_edge_case_documents_df(spark),
        str(tmp_path),
        tokenizer_file,
        queries.END_ID,
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected_docs = [EDGE_CASE_DOCUMENTS[-1], *EDGE_CASE_DOCUMENTS[:-1]]
    token_ids = expected_token_ids(
        tokenizer_file, [text or "" for _, text, *_ in expected_docs]
    )
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, *_ in expected_docs
    ]
    assert [row.ids for row in stored_rows] == token_ids
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, token_ids[:-1]), initial=0)
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_store(
            make_edge_case_documents_df(spark),
            str(tmp_path),
            tokenizer_file,
            queries.END_ID,
        )


def test_empty_input_produces_empty_store(spark):
    assert queries.store_and_check_tokens(documents(spark, [])).collect() == []


def count_scanned_rows(df):
    """Execute the query and return the scan's output row count, before the post-scan filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_orc_scan_splits_by_stripe_and_prunes_by_index_and_bloom_filter(
    spark, tmp_path, tokenizer_file
):
    even_ids_df = table(
        spark, DOCUMENTS_SCHEMA, [(2 * n, generate_text(100, n)) for n in range(6000)]
    )
    layout = OrcLayout(stripe_bytes=64 << 10, bloom_false_positives=1e-4)
    small_split_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, small_split_conf):
        write_token_store(
            even_ids_df, str(tmp_path), tokenizer_file, queries.END_ID, layout
        )
        stored_df = read_token_store(spark, str(tmp_path))
        assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert (
            count_scanned_rows(stored_df.filter("doc_id = 5000"))
            == layout.rows_per_index_entry
        )
        # An odd ID is within a row group's min/max range, so only the Bloom filter can rule it out.
        assert count_scanned_rows(stored_df.filter("doc_id = 5001")) == 0
    (orc_file,) = map(orc.ORCFile, (tmp_path / "tokens").glob("*.orc"))
    assert orc_file.nstripes > 2 and orc_file.file_version == "0.12"
