"""Apply text filter rules as a cascade, ordered by rejection rate per unit of CPU time."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseatlas.llm.frames import sample_per_group
from caseatlas.llm.tasks import with_text_columns
from caseatlas.llm.texts import TextBatch

Measure = Callable[[TextBatch], np.ndarray]


@dataclass(frozen=True)
class FilterRule:
    """A named filter. ``rejects`` flags the texts to drop and must evaluate each independently."""

    name: str
    rejects: Measure


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its CPU ``seconds`` per text, and its rejection rate on the texts that reach it."""

    rule: FilterRule
    seconds: float
    selectivity: float


@dataclass(frozen=True)
class FilterCascade:
    steps: tuple[CascadeStep, ...]

    @classmethod
    def tuned(
        cls, docs: DataFrame, rules: Sequence[FilterRule], sample_size: int = 2000
    ) -> FilterCascade:
        """Profile every rule on at most ``sample_size`` documents and order the rules accordingly.

        The sample affects only rule order, and therefore speed; every order keeps the same texts.
        """
        profiled = with_text_columns(
            sample_per_group(docs, sample_size),
            partial(_profile_rules, rules),
            "rejected array<boolean>, seconds array<double>",
        )
        results = profiled.select("rejected", "seconds").collect()
        shape = len(results), len(rules)
        rejected = np.array([row.rejected for row in results], bool).reshape(shape)
        seconds = np.array(
            [row.seconds for row in results] or [[0.0] * len(rules)]
        ).mean(axis=0)
        return cls.ordered(rules, rejected, seconds)

    @classmethod
    def ordered(
        cls, rules: Sequence[FilterRule], rejected: np.ndarray, seconds: np.ndarray
    ) -> FilterCascade:
        """Greedily order rules by rejections per second, given a text-by-rule rejection matrix.

        Each step scores the remaining rules only on texts that passed the earlier ones, so
        overlapping rejections are not double-counted. Ties go to the cheaper rule.
        """
        remaining = list(np.argsort(seconds, kind="stable"))
        steps = []
        while remaining:
            reject_rates = rejected.sum(axis=0) / max(len(rejected), 1)
            scores = reject_rates / np.maximum(seconds, np.finfo(float).eps)
            best = remaining.pop(np.argmax(scores[remaining]))
            steps.append(
                CascadeStep(
                    rules[best], float(seconds[best]), float(reject_rates[best])
                )
            )
            rejected = rejected[~rejected[:, best]]
        return cls(tuple(steps))

    def judge(
        self, docs: DataFrame, metrics: Mapping[str, Measure] | None = None
    ) -> DataFrame:
        """Add ``kept`` and ``rejected_by``, short-circuiting at the first rule to reject a text.

        ``metrics`` defines count columns to add for every text, rejected or not; rules reuse them.
        Each row is evaluated independently on its full text, with null treated as empty. There is
        no shuffle. Ids are ignored, other columns pass through, and empty input gives empty output.
        """
        metrics = dict(metrics or {})
        schema = (
            "".join(f"{name} long, " for name in metrics)
            + "kept boolean, rejected_by string"
        )
        return with_text_columns(docs, partial(self._judge_block, metrics), schema)

    def _judge_block(
        self, metrics: Mapping[str, Measure], block: pa.Array
    ) -> pa.RecordBatch:
        texts = TextBatch(block)
        counts = {
            name: texts[measure].astype(np.int64) for name, measure in metrics.items()
        }
        rejected_by = np.full(len(texts), None)
        remaining = np.arange(len(texts))
        for step in self.steps:
            if len(remaining) and (is_rejected := step.rule.rejects(texts)).any():
                rejected_by[remaining[is_rejected]] = step.rule.name
                texts, remaining = texts.only(~is_rejected), remaining[~is_rejected]
        rule_names = pa.array(rejected_by, pa.string())
        return pa.record_batch(
            {**counts, "kept": rule_names.is_null(), "rejected_by": rule_names}
        )


def _profile_rules(rules: Sequence[FilterRule], block: pa.Array) -> pa.RecordBatch:
    """Return each rule's rejection flags and its CPU time per text, measured with a cold cache."""
    rejected = np.zeros((len(block), len(rules)), bool)
    seconds = []
    for rule_idx, rule in enumerate(rules):
        start_time = time.thread_time()
        rejected[:, rule_idx] = rule.rejects(TextBatch(block))
        seconds.append((time.thread_time() - start_time) / len(block))
    return pa.record_batch(
        {
            "rejected": pa.array(rejected.tolist(), pa.list_(pa.bool_())),
            "seconds": pa.array([seconds] * len(block), pa.list_(pa.float64())),
        }
    )
