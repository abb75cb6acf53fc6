"""End-to-end tests for the built-in corpus queries and the pipeline."""

import hashlib
import os
import random
import struct
import subprocess
import sys
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caseatlas.catalog import equivalent_sql
from caseatlas.llm import queries
from caseatlas.llm.__main__ import QUERIES
from caseatlas.llm.tokenizing import tokenizer_path
from caseatlas.session import materialize, run_concurrently
from tests.compare import assert_rows, sorted_rows
from tests.llm.corpus import documents, random_text, with_conflicting_columns


@pytest.fixture(scope="module")
def corpus() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def no_corpus(corpus, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.mark.parametrize("query", list(filter(equivalent_sql, QUERIES.values())))
def test_query_matches_equivalent_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(equivalent_sql(query)))
    actual = query(spark, corpus).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, sorted_rows(expected))


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_predicts_language_of_held_out_documents(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.language_predictions(spark, corpus)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rows = held_out_df.collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 200
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)


def test_secret_findings_report_counts_spans_and_digest(spark, tmp_path):
    # These credentials are fake test data.
    texts = [f"\u00e9 token = '{'ab12' * 8}' AKIA{'X7' * 8}", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    secrets_row, empty_row = sorted(
        queries.secret_findings(spark, str(tmp_path)).collect()
    )
    pattern_spans = ["assign:2:43", "hex:11:43", "access:45:65"]
    assert secrets_row[:5] == (
        0,
        1,
        1,
        1,
        hashlib.sha256(",".join(pattern_spans).encode()).hexdigest(),
    )
    assert [
        span for span in secrets_row.spans.split(",") if "random" not in span
    ] == pattern_spans
    assert tuple(empty_row) == (1, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_stored_token_stream_matches_full_text_tokenization(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    offset = 0
    expected = []
    for doc in docs:
        token_ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((doc["doc_id"], offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert_rows(queries.token_files(spark, corpus), expected)


def test_cli_runs_query_without_package_on_worker_pythonpath(corpus, tmp_path):
    root = str(Path(corpus_pipeline.__file__).parent)
    script = f"import sys; sys.path += [{root!r}]; from caseatlas.llm.__main__ import main; main()"
    command = [
        sys.executable,
        "-c",
        script,
        "quality_verdicts",
        "--data",
        corpus,
        "--output",
        "out",
    ]
    subprocess.check_call(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, timeout=600
    )
    input_metadata = pq.read_metadata(f"{corpus}/documents.parquet")
    assert pq.read_table(tmp_path / "out").num_rows == input_metadata.num_rows


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean = [random_text(rng, 150) for _ in range(60)]
    footer = random_text(rng, 8)
    texts = [footer, *(f"{text}\n{footer}" for text in clean[:5]), *clean[5:]]
    texts += [
        f"{clean[9]} and more",
        clean[0].upper(),
        None,
        "404",
        random_text(rng, 99, "αβ"),
    ]
    langs = ["xx"] * 63 + [None] * 3
    docs = documents(spark, texts, lang=langs, source=["a", "b", None] * 22)
    docs = with_conflicting_columns(
        docs.selectExpr("*", "bigint(length(text)) AS n_chars"), "rejected", "size"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)
        assert name == "packing" or docs.columns == corpus_pipeline.COLUMNS

    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in outputs.items()
    }
    assert ids_by_stage["language_id"] == list(range(63))
    assert [row.doc_id for row in outputs["line_dedup"] if footer in row.text] == [5]
    assert all(row.n_chars == len(row.text) > 0 for row in outputs["line_dedup"])
    assert ids_by_stage["near_duplicates"] == list(range(1, 61))
    assert len(ids_by_stage["source_mix"]) in (89, 90)
    assert ids_by_stage["packing"] == ids_by_stage["source_mix"]


def test_every_stage_handles_nulls_duplicates_and_very_long_texts(spark):
    rng = random.Random(2)
    text = random_text(rng, 40)
    long_text = random_text(rng, 150_000)
    rows = [(1, text, "xx", "a", 1)] * 2 + [
        (2, text, None, None, None),
        (None, text, "xx", "a", 1),
    ]
    rows += [
        (3, None, "xx", "a", 0),
        (4, "", "xx", "a", 0),
        (5, long_text, "xx", "a", 1),
    ]
    docs = spark.createDataFrame(rows, corpus_pipeline.COLUMNS)
    docs = materialize(
        with_conflicting_columns(docs, "n_dropped", "component_id", "length", "_times")
    )
    stages = (partial(stage, spark, docs, "") for _, stage in corpus_pipeline.STAGES)
    results = [df.collect() for df in run_concurrently(spark, *stages)]
    lang_filtered, line_deduped, near_deduped, mixed, packed = (
        Counter(row.doc_id for row in r) for r in results
    )
    assert lang_filtered == {1: 2, 2: 1, None: 1, 5: 1}
    assert line_deduped == Counter(row[0] for row in rows)
    assert near_deduped == line_deduped - Counter([2])
    assert mixed.keys() == {1, 2, 5} and max(mixed.values()) == 2
    assert packed.pop(5) > 100 and packed == line_deduped - Counter([5])
