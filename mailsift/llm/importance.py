"""Importance resampling of documents towards a target distribution.

Texts are bags of hashed runs of one to three words. How much more frequent a
bucket is in the target texts than in the corpus is its gain, and the gains of a
document's runs add up to its weight. Weights with Gumbel noise are drawn from the top,
which samples without replacement in proportion to the importance of each document.

A run's bucket is the CRC-32 of its bytes, which needs no joined string: a dictionary
automaton holds distinct words with their checksums, scans texts for them, and the
checksums of neighbouring words are put together by their lengths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsift.llm.common import saved, text_or_empty, text_parts

BUCKETS = 10_000
#: Share of the documents with at least MIN_WORDS words that is drawn, in percent.
PERCENT, MIN_WORDS, SEED = 5, 20, 42
#: How often a word occurs at least, and how many bytes it has at most, to be in a dictionary.
DICTIONARY_COUNT, DICTIONARY_WORD = 3, 64

#: Letters, digits and all that is not ASCII make up words; A-Z become a-z, the rest spaces.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def _zeros_table() -> np.ndarray:
    """``[k, i, b]``: what 2**k zero bytes make of a checksum whose byte i is b and others are 0."""
    byte = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    one = np.stack([byte, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(3))])
    tables = [one]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0, crc & 255] ^ table[1, crc >> 8 & 255]) ^ (table[2, crc >> 16 & 255] ^ table[3, crc >> 24])


_ZEROS = _zeros_table()


def join_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two strings put together, from that of each and the length of the second."""
    moved = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        bit = (length >> k & 1).astype(bool)
        moved[bit] = _through(_ZEROS[k], moved[bit])
    return moved ^ second


class RunHasher:
    """Finds the buckets of the runs of words in texts.

    The words that occur repeatedly in the first texts make up the dictionary; others
    get their checksum from their bytes. So its size has a bound and no word is left out.
    """

    def __init__(self) -> None:
        self.automaton: ahocorasick.Automaton | None = None
        self.sums = np.empty(0, np.uint32)

    def learn(self, text: bytes) -> None:
        words = [w for w, n in Counter(text.split()).items() if n >= DICTIONARY_COUNT and len(w) <= DICTIONARY_WORD]
        if words:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for k, word in enumerate(words):
                self.automaton.add_word(f" {word.decode('latin-1')} ", k)
            self.automaton.make_automaton()
            self.sums = np.array([crc32(w) for w in words], np.uint32)

    def checksums(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and checksum of each word of ``text``: words and spaces only, a space at each end."""
        is_word = np.frombuffer(text, np.uint8) != 32
        start, end = np.flatnonzero(is_word[1:] != is_word[:-1]).reshape(-1, 2).T + 1
        sums, unknown = np.empty(len(start), np.uint32), np.ones(len(start), bool)
        if self.automaton is None:
            self.learn(text)
        if self.automaton is not None:
            hits = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            known = np.searchsorted(end, hits[:, 0])  # a match ends with the space behind its word
            sums[known], unknown[known] = self.sums[hits[:, 1]], False
        sums[unknown] = [crc32(text[a:b]) for a, b in zip(start[unknown].tolist(), end[unknown].tolist())]
        return start, end - start, sums

    def buckets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of each run of one to three words with the text it is in, and the words of each text."""
        data = [t.encode("utf-8", "surrogatepass").translate(_LETTERS) for t in texts]
        begins = np.cumsum([1, *(len(d) + 1 for d in data)])
        start, length, sums = self.checksums(b" " + b" ".join(data) + b" ")
        text = np.searchsorted(begins, start, side="right") - 1
        runs, owners, joined = [sums], [text], sums
        for size in (1, 2):
            spaced = _through(_ZEROS[0], joined[:-1]) ^ np.uint32(crc32(b" "))
            joined = join_checksums(spaced, sums[size:], length[size:])
            inside = text[size:] == text[:len(joined)]
            runs.append(joined[inside])
            owners.append(text[size:][inside])
        return np.concatenate(runs) % BUCKETS, np.concatenate(owners), np.bincount(text, minlength=len(texts))


def count_buckets(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket. A task sends at most one row for each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, hasher = np.zeros(BUCKETS, np.int64), RunHasher()
        for batch in batches:
            for part in text_parts(batch["text"]):
                total += np.bincount(hasher.buckets(list(part))[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    counts = np.zeros(BUCKETS, np.int64)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target
    (rounded down), with every bucket taken as seen once more."""
    a, b = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * a / ((s + 1.0) * b))) for s, t in zip(corpus.tolist(), target.tolist())])


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise, the same for a document in every run."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))


def weigh_documents(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, n_features (runs of one to three words) and weight, the sum of their gains."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = RunHasher()
        for batch in batches:
            for part in text_parts(batch):
                buckets, owner, words = hasher.buckets(list(part))
                weights = np.zeros(len(part), np.int64)
                np.add.at(weights, owner, gains[buckets])
                yield pd.DataFrame({"n_words": words, "n_features": np.bincount(owner, minlength=len(part)), "weight": weights})

    out = docs.withColumn("__weight", weigh(text_or_empty(text_col)))
    return out.withColumns({c: F.col("__weight")[c] for c in ("n_words", "n_features", "weight")}).drop("__weight")


def draw_documents(weighed: DataFrame, id_col: str = "doc_id", percent: int = PERCENT, min_words: int = MIN_WORDS,
                   seed: int = SEED) -> DataFrame:
    """``weighed`` with score (weight and noise) and rank: 1 for the highest score, up to
    ``percent`` of the documents with ``min_words`` words; NULL for all others.

    Ties go to the smaller id. Rows are sorted in ranges of the score, and a row's rank
    is its place in its range after all rows of those before, so no task sees all rows.
    """
    order = [F.col("__short"), F.desc("score"), F.asc_nulls_last(id_col)]
    # Written before it is sorted: the ranges are found in a pass of their own.
    weighed = saved(weighed, "weights")
    scored = weighed.withColumns({"score": F.col("weight") + gumbel_noise(F.col(id_col), seed), "__short": F.col("n_words") < min_words})
    ranged = saved(scored.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "score-ranges")
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("__short")).alias("long")).collect()
    drawn = percent * sum(r["long"] for r in sizes) // 100
    before, total = {}, 0
    for r in sorted(sizes, key=lambda r: r["__range"]):
        before[r["__range"]], total = total, total + r["n"]
    offsets = F.create_map(*[F.lit(x) for kv in before.items() for x in kv]) if before else F.create_map(F.lit(0), F.lit(0))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order)) + F.element_at(offsets, F.col("__range"))
    return (ranged.withColumn("__place", place.cast("long"))
            .withColumn("rank", F.when((F.col("__place") <= drawn) & ~F.col("__short"), F.col("__place")))
            .drop("__range", "__short", "__place"))


def resample(docs: DataFrame, target: DataFrame, text_col: str = "text", id_col: str = "doc_id", **draw: int) -> DataFrame:
    """``docs`` without their texts, drawn so that the words of those with a ``rank`` are
    distributed like the words of ``target``.

    Adds n_words, n_features, weight, score and rank (long); see ``draw_documents``,
    which also takes the options. Texts are read in whole: words are runs of letters,
    digits and characters beyond ASCII, A-Z read as a-z. NULL and empty texts have no words, weigh 0
    and are never drawn. Each row counts for itself, also if its id occurs again. Columns of
    these names are replaced.
    """
    gains = bucket_gains(count_buckets(docs, text_col), count_buckets(target, text_col))
    return draw_documents(weigh_documents(docs, gains, text_col).drop(text_col), id_col, **draw)
