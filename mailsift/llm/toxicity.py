"""Toxicity scores from positive-unlabelled learning.

Only texts confirmed as toxic carry a label that can be trusted; all others may
hold toxic ones too. A linear classifier over the words of a text is trained
with the non-negative risk estimator: the loss that toxic texts would have as
negatives, weighted with their share in the population, is taken off the loss
of the unlabelled texts, and the rest never counts below zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import WordHashes, saved, text_or_empty

FEATURE_BITS = 22
#: Texts of each of the two kinds that a model is fitted on, about, if there are more.
TRAINING_ROWS = 15_000
#: A word counts if it is in this many toxic texts and is this much more common in them; training steps.
MIN_TEXTS, MIN_LIFT, STEPS = 3, 2.5, 400

_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_hashes = WordHashes()


def word_features(text: str) -> np.ndarray:
    """The distinct words of a text, in lower case, as feature numbers."""
    words = set(_WORD.findall(text.lower().encode("utf-8", "surrogatepass")))
    return np.unique(_hashes.of(list(words)) & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)


class ToxicityModel(NamedTuple):
    """``features`` are sorted feature numbers, ``weights`` theirs, then the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        found = word_features(text)
        if not len(self.features) or not len(found):
            return float(_sigmoid(self.bias))
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        return float(_sigmoid(self.bias + self.weights[at[self.features[at] == found]].sum()))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(positive: list[np.ndarray], other: list[np.ndarray], prior: float) -> ToxicityModel:
    """Train on the ``word_features`` of confirmed toxic texts (``positive``) and of
    unlabelled ones (``other``), of which the share ``prior`` is toxic.

    Without toxic texts there is nothing to learn, and every text scores zero.
    """
    if not positive or not other:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -30.0)
    size = 1 << FEATURE_BITS
    in_positive = np.bincount(np.concatenate(positive), minlength=size)
    in_other = np.bincount(np.concatenate(other), minlength=size)
    # Words that occur in toxic texts clearly more often than in all others.
    lift = (in_positive / len(positive)) / ((in_other + 1) / len(other))
    features = np.flatnonzero((in_positive >= min(MIN_TEXTS, len(positive))) & (lift >= min(MIN_LIFT, 0.5 / prior)))
    features = features.astype(np.int32)
    rows_p, cols_p = _entries(positive, features)
    rows_u, cols_u = _entries(other, features)

    weights, bias = np.zeros(len(features)), -1.0
    mean, square = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, STEPS + 1):
        p = _sigmoid(bias + np.bincount(rows_p, weights[cols_p], len(positive)))
        u = _sigmoid(bias + np.bincount(rows_u, weights[cols_u], len(other)))
        # The logistic loss: -log(p) for a positive, -log(1 - p) for a negative.
        as_negative = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        grad_p = prior * (p - 1) / len(positive)
        if as_negative >= 0:
            grad_p, grad_u = grad_p - prior * p / len(positive), u / len(other)
        else:
            grad_p, grad_u = prior * p / len(positive), -u / len(other)
        grad = np.append(np.bincount(cols_p, grad_p[rows_p], len(features))
                         + np.bincount(cols_u, grad_u[rows_u], len(features)) + 1e-5 * weights,
                         grad_p.sum() + grad_u.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(features, weights, float(bias))


def _entries(texts: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, column) of each of ``features`` that occurs in a text."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = np.concatenate(texts)
    if not len(features):
        return rows[:0], rows[:0]
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    hit = features[at] == found
    return rows[hit], at[hit]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the text is toxic.

    It depends on the words of the whole text alone. NULL and empty texts get
    the score of a text without known words. A column named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return docs.withColumn("score", score(text_or_empty(text_col)))


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, text_col: str = "text",
                    seed: int = 7) -> ToxicityModel:
    """Train on the documents that ``labels`` (doc_id, toxic) marks.

    Those with label 1 are the confirmed ones. All marked documents, with their
    labels hidden, are the unlabelled texts; the share of label 1 among them is
    the prior. Of either kind, a random sample of about ``max_rows`` is used.

    Rows with a NULL id or label are left out. A document with several labels
    counts as toxic if one of them is 1, and of rows that share an id one is used.
    The sample is drawn from ids alone, so only its texts' features are moved.
    """
    marks = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    marked = saved(marks.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), "labelled-ids")
    n, n_toxic = marked.agg(F.count(F.lit(1)), F.count_if("toxic")).first()

    def drawn(salt: int, rows: int):
        place = F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(1 << 30)) / (1 << 30)
        return place < max_rows / max(1, rows)

    sample = (marked.select("doc_id", (F.col("toxic") & drawn(seed, n_toxic)).alias("confirmed"), drawn(seed + 1, n).alias("other"))
              .where("confirmed or other"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(features=[word_features(t).tobytes() for t in batch.pop("text")])

    texts = docs.select("doc_id", text_or_empty(text_col).alias("text")).join(F.broadcast(sample), "doc_id")
    kind = dict(docs.dtypes)["doc_id"]
    found = (texts.select("doc_id", "confirmed", "other", "text")
             .mapInPandas(features, f"doc_id {kind}, confirmed boolean, other boolean, features binary")
             .groupBy("doc_id", "confirmed", "other").agg(F.max("features").alias("features"))
             .orderBy("doc_id").toPandas())
    arrays = found["features"].map(lambda f: np.frombuffer(f, np.int32))
    prior = min(0.9, max(1e-3, n_toxic / max(1, n)))
    return fit_toxicity(list(arrays[found["confirmed"].astype(bool)]), list(arrays[found["other"].astype(bool)]), prior)
