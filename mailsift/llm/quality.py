"""Quality rules applied as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules decides how much work is done but never which documents stay. The order
comes from a sample: each rule's mean cost and the share of documents that it
rejects are measured in Spark tasks, and rules run by rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import WordHashes, text_or_empty, window_hashes

SYMBOLS = "#*$%&|<>"
#: Documents whose rule costs are measured, at most. It bears on speed alone.
SAMPLE_ROWS = 500

_hashes = WordHashes()


class Signals:
    """Measures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\r\v\f"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split("\n") if line.strip(" \t\r\v\f")]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 5-word windows that occur at least twice in the text."""
        if self.n_words < 6:
            return 0
        windows = window_hashes(_hashes.of(self.words), 5)
        order = np.argsort(windows)
        ordered = windows[order]
        same = ordered[1:] == ordered[:-1]
        if not same.any():
            return 0
        starts = order[np.r_[same, False] | np.r_[False, same]]
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[starts] += 1
        np.add.at(edges, starts + 5, -1)
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def upper_share(self) -> float:
        """Share of capital ASCII letters among the ASCII letters."""
        ascii_text = np.frombuffer(self.text.encode("utf-8", "surrogatepass"), np.uint8)
        upper = int(((ascii_text >= 65) & (ascii_text <= 90)).sum())
        lower = int(((ascii_text >= 97) & (ascii_text <= 122)).sum())
        return upper / max(1, upper + lower)


class Rule(NamedTuple):
    """``rejects`` tells whether a text with these signals is to be dropped."""

    name: str
    rejects: Callable[[Signals], bool]


#: Limits for running prose in any language written with spaces.
RULES = (
    Rule("too_few_words", lambda s: s.n_words < 10),
    Rule("repeated_phrases", lambda s: 100 * s.n_repeat_words > 20 * s.n_words),
    Rule("symbols", lambda s: 10 * s.n_symbols > s.n_words),
    Rule("capitals", lambda s: s.upper_share > 0.3),
    Rule("repeated_lines", lambda s: 100 * s.n_dup_lines > 30 * (s.text.count("\n") + 1)),
    Rule("exclamations", lambda s: 5 * s.text.count("!") > s.n_words),
    Rule("word_length", lambda s: not 2 * s.n_words <= s.word_chars <= 20 * s.n_words),
)


def by_rejection_per_cost(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                          sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` in the order in which they reject most for their cost on a sample
    of at most ``sample_rows`` documents. An empty table keeps the given order."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cost, hits = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for text in batch["text"]:
                for k, rule in enumerate(rules):
                    signals, start = Signals(text), time.perf_counter()
                    hits[k] += rule.rejects(signals)
                    cost[k] += time.perf_counter() - start
        yield pd.DataFrame({"rule": range(len(rules)), "cost": cost, "hits": hits})

    sample = docs.select(text_or_empty(text_col).alias("text")).limit(sample_rows)
    measured = (sample.mapInPandas(measure, "rule int, cost double, hits long")
                .groupBy("rule").agg(F.sum("hits").alias("hits"), F.sum("cost").alias("cost")).collect())
    gain = {r["rule"]: r["hits"] / max(r["cost"], 1e-9) for r in measured}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0))]


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept``: true when no rule rejects the text.

    NULL counts as an empty text. Every row is judged on its own text, so equal
    rows get equal verdicts. A column named ``kept`` is replaced.
    """
    cascade = by_rejection_per_cost(docs, rules, text_col)

    @F.pandas_udf("boolean")
    def keeps(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(rule.rejects(s) for rule in cascade) for s in map(Signals, texts)], dtype=bool)

    return docs.withColumn("kept", keeps(text_or_empty(text_col)))


def report_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``judge_quality`` with the signals behind the two basic rules.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    ``base_failed`` (fewer than ten words, or over a fifth of the words in
    repeated phrases) and ``kept``. The rules of the cascade share the signals,
    so each is computed once for a text.
    """
    cascade = by_rejection_per_cost(docs, rules, text_col)
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{c} long" for c in longs) + ", base_failed boolean, kept boolean")
    def signals(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for s in map(Signals, texts):
            base = s.n_words < 10 or 100 * s.n_repeat_words > 20 * s.n_words
            rows.append((*(getattr(s, c) for c in longs), base,
                         not base and not any(rule.rejects(s) for rule in cascade)))
        return pd.DataFrame(rows, columns=[*longs, "base_failed", "kept"])

    out = docs.withColumn("__quality", signals(text_or_empty(text_col)))
    return out.withColumns({c: F.col("__quality")[c] for c in [*longs, "base_failed", "kept"]}).drop("__quality")
