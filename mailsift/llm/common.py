"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.plans.workspace import scratch_dir

#: Two independent 64-bit hashes that stand for a text in joins.
TEXT_KEY = ["__text_a", "__text_b"]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: what is read later survives lost executors, is not
    computed twice, and has known sizes for join planning.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text_col: str) -> Column:
    """The text, with NULL read as an empty text."""
    return F.coalesce(F.col(text_col), F.lit(""))


def with_text_key(df: DataFrame, text_col: str) -> DataFrame:
    """Add the two ``TEXT_KEY`` columns. Equal texts get equal keys, so results
    that depend on the text alone can be joined back to every row that has it,
    whatever its id."""
    text = text_or_empty(text_col)
    return df.withColumns({TEXT_KEY[0]: F.xxhash64(text), TEXT_KEY[1]: F.xxhash64(F.lit("b"), text)})


def text_parts(texts: pd.Series, chars: int = 1 << 20) -> Iterator[pd.Series]:
    """``texts`` in stretches of about ``chars`` characters, so that a task holds the
    results of few texts at a time, however long the texts of a batch are."""
    for _, part in texts.groupby(texts.str.len().cumsum() // chars):
        yield part


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered for a bounded number of words."""

    LIMIT = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    n = len(words) - size + 1
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
        h ^= h >> np.uint64(29)
    return mix(h + np.uint64(size))
