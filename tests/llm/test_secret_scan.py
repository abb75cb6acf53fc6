"""Tests for secret scanning. All credentials are fake test data."""

import random
import re
import string

import pytest

from caseatlas.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    generate_training_samples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
WORDS = (
    "get set user name account request response handler manager service value index table column"
    " report daily total update create delete window buffer stream reader writer config default"
    " maximum number string format parse build check result error message connection timeout"
).split()


def brute_force(text: str | None) -> list[tuple]:
    detectors = [
        ("assign", re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=600)) for _ in range(60)]
    return RandomnessModel.train(
        generate_training_samples(documents(spark, texts + EDGE_CASE_TEXTS))
    )


def collect_secrets(spark, model, texts) -> list[list[tuple]]:
    rows = (
        find_secrets(documents(spark, texts), model)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_pattern_detection_matches_brute_force(spark, model):
    rng = random.Random(2)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    parts += [
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "short",
        "x.y-z/123",
        "\U0001f600",
        "é",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)] + EDGE_CASE_TEXTS
    texts += [
        "token=token = abcdefgh",
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        "a" * 31,
        "a" * 32,
    ]
    texts.append("\U0001f600 passwd='madeup123' " * 20_000)
    findings = collect_secrets(spark, model, texts)
    pattern_spans = [
        [span for span in spans if span[2] != "random"] for spans in findings
    ]
    assert pattern_spans == list(map(brute_force, texts))


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=24)) for _ in range(200)]
    styles = [
        "_".join,
        lambda words: "".join(map(str.title, words)),
        lambda w: "_".join(w).upper(),
    ]
    identifiers = [rng.choice(styles)(rng.choices(WORDS, k=5)) for _ in range(200)]
    findings = collect_secrets(
        spark, model, [f"é use {token}." for token in keys + identifiers]
    )
    assert sum(spans == [(6, 30, "random")] for spans in findings[:200]) >= 190
    assert sum(map(bool, findings[200:])) == 0


def test_single_class_model_finds_only_pattern_matches(spark):
    samples = [("Zq8Xw2", True), (None, False), ("word", None)]
    model = RandomnessModel.train(
        spark.createDataFrame(samples, "text string, is_random boolean")
    )
    assert collect_secrets(spark, model, ["secret=Zq8Xw2Zq8Xw2Zq8Xw2"]) == [
        [(0, 25, "assign")]
    ]


def test_scan_preserves_rows_without_python_udfs_or_shuffle(spark, model):
    docs = spark.range(2).selectExpr("NULL AS doc_id", "repeat(id * 0, 32) AS text")
    findings_df = find_secrets(
        with_conflicting_columns(docs, "secrets", "start"), model
    )
    assert [(row.start, row.secrets[0].kind) for row in findings_df.collect()] == [
        ("start", "hex")
    ] * 2
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
