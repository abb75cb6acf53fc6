import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from caseatlas.llm import quality_rules as rules
from caseatlas.llm.cascade import FilterCascade, FilterRule, CascadeStep
from caseatlas.llm.texts import TextBatch
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)

COUNTS = (
    rules.n_words,
    rules.word_chars,
    rules.n_symbols,
    rules.n_dup_lines,
    rules.n_repeat_words,
)


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def build_cascade(*filter_rules: FilterRule) -> FilterCascade:
    return FilterCascade(tuple(CascadeStep(rule, 0, 0) for rule in filter_rules))


parts = st.sampled_from(["a ", "a ", "b ", "A", "\n", "\r", "#", "é", " ", "long" * 9])


@given(st.lists(st.none() | st.lists(parts, max_size=40).map("".join), min_size=1))
@example(EDGE_CASE_TEXTS + ["a b c d e"] * 2 + ["a b c d e f\n" * 30_000])
@settings(deadline=None)
def test_counts_match_brute_force(texts):
    batch = TextBatch(pa.array(["left out", *texts], pa.string())[1:])
    assert list(zip(*(batch[metric] for metric in COUNTS))) == list(
        map(brute_force, texts)
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    filter_rules = [
        FilterRule(name, None) for name in ("dear", "cheap", "same_as_cheap", "idle")
    ]
    rejected = np.array(
        [[1, 1, 1, 0]] * 3 + [[1, 0, 0, 0]] * 2 + [[0, 0, 0, 0]] * 5, bool
    )
    steps = FilterCascade.ordered(
        filter_rules, rejected, np.array([10.0, 1.0, 2.0, 0.5])
    ).steps
    assert [step.rule.name for step in steps] == [
        "cheap",
        "dear",
        "idle",
        "same_as_cheap",
    ]
    assert [step.selectivity for step in steps] == [0.3, 2 / 7, 0, 0]


def test_later_rules_skip_already_rejected_texts():
    seen_texts = []

    def record_texts(batch: TextBatch) -> np.ndarray:
        seen_texts.extend(batch.strings.to_pylist())
        return np.zeros(len(batch), bool)

    cascade = build_cascade(
        rules.min_count_rule("short", rules.n_words, 2),
        FilterRule("watch", record_texts),
    )
    cascade._judge_block({}, pa.array(["one", "one two", None]))
    assert seen_texts == ["one two"]


def test_rejects_junk_and_keeps_prose_regardless_of_rule_order(spark):
    rng = random.Random(1)
    clean = [random_text(rng, size) for size in (10, 50, 300, 100_000)]
    clean.append(random_text(rng, 80, "абвгде"))
    text = random_text(rng, 60)
    junk = [text.upper(), text.replace(" ", " | "), text * 3]
    junk += [text + "\nmenu item" * 5, f"{text} Spam"]
    junk += [" ".join(map(str, range(100, 200))), " ".join(text), *EDGE_CASE_TEXTS[:7]]
    texts = clean + junk
    docs = documents(spark, texts * 2, ids=[None, *range(1, len(texts))] * 2)
    docs = with_conflicting_columns(docs, "kept", "_result")
    filter_rules = [*rules.STANDARD_RULES, rules.blocklist_rule("blocked", ["spam"])]
    expected = [(text, text in clean, "_result") for text in texts] * 2
    for cascade in (
        FilterCascade.tuned(docs, filter_rules),
        build_cascade(*reversed(filter_rules)),
    ):
        assert_rows(cascade.judge(docs).select("text", "kept", "_result"), expected)
