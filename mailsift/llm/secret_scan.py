"""Search of texts for passwords, keys and tokens.

Three patterns find secrets by what stands around or in them. Random strings
without such a mark are found by their letters: two Markov models of character
pairs, one of random strings and one of ordinary words and identifiers, give each
long run of key characters a log-likelihood ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import text_or_empty

#: What each kind of secret looks like, with the length from which a match counts
#: (of the value that follows the name, for ``assign``). The first letter stands apart as
#: the search is much faster so.
ASSIGN = re.compile(r"""[PpSsTtAa](?i:assword|asswd|ecret|oken|pi_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_LENGTH = 12
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
#: Runs that the models judge.
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile("[0-9]")
KINDS = ["assign", "access", "hex", "random"]

KEY_CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: How much likelier (in nats) a run must be as a random string: random strings are rare among long runs.
MIN_EVIDENCE = 12.0
#: Labelled random strings for each encoding in ENCODINGS, and their length.
SAMPLES, SAMPLE_LENGTH = 5000, 40
ENCODINGS = [b"0123456789abcdef", b"0123456789ABCDEF", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", KEY_CHARACTERS[:62], KEY_CHARACTERS[:64]]

_SIZE = len(KEY_CHARACTERS) + 1
_CODES = np.zeros(256, np.int64)  # 0: not a key character
_CODES[list(KEY_CHARACTERS)] = np.arange(1, _SIZE)


def marked_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets that the three patterns find, kinds as places in KINDS."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(found)


def pair_counts(text: bytes) -> np.ndarray:
    """How often each pair of neighbouring key characters occurs."""
    codes = _CODES[np.frombuffer(text, np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def random_samples(seed: int = 0) -> list[bytes]:
    """Strings labelled as random: the same number in each encoding that keys come in."""
    rng = np.random.default_rng(seed)
    return [bytes(row) for letters in ENCODINGS
            for row in np.frombuffer(letters, np.uint8)[rng.integers(0, len(letters), (SAMPLES, SAMPLE_LENGTH))]]


def _transitions(counts: np.ndarray) -> np.ndarray:
    """Logarithms of the chance of each next character, each pair taken as seen once more."""
    counts = counts.reshape(_SIZE, _SIZE)[1:, 1:] + 1.0
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def fit_evidence(ordinary: np.ndarray, samples: list[bytes]) -> np.ndarray:
    """The log-likelihood ratio of each character pair, from the pair counts of ordinary
    text and from labelled random strings."""
    evidence = np.zeros((_SIZE, _SIZE))
    evidence[1:, 1:] = _transitions(pair_counts(b" ".join(samples))) - _transitions(ordinary)
    return evidence


def count_ordinary(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Pair counts over the whole texts of all documents but for long runs with digits.

    Those may be secrets, so they can't be taken as ordinary; words and the identifiers
    without digits can. Each task sends one row for each pair that it has, so what reaches the driver is
    bounded by the square of the number of key characters.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SIZE * _SIZE, np.int64)
        for batch in batches:
            for text in batch["text"]:
                ordinary = CANDIDATE.sub(lambda run: " " if DIGIT.search(run[0]) else run[0], text)
                total += pair_counts(ordinary.encode("utf-8", "surrogatepass"))
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    texts = docs.select(text_or_empty(text_col).alias("text")).where("text != ''")
    counts = np.zeros(_SIZE * _SIZE)
    for row in texts.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    return counts


def find_random(text: str, taken: list[tuple[int, int, int]], evidence: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of key characters that are likelier random than ordinary and touch no span in ``taken``."""
    found, k = [], 0
    for run in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][2] <= run.start():
            k += 1
        if k < len(taken) and taken[k][0] < run.end():
            continue
        codes = _CODES[np.frombuffer(run[0].encode(), np.uint8)]
        if evidence[codes[:-1], codes[1:]].sum() >= MIN_EVIDENCE:
            found.append((run.start(), 3, run.end()))
    return found


def find_secrets(docs: DataFrame, text_col: str = "text", samples: list[bytes] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: array<struct<kind, start, end>>, by start and then kind.

    Kinds are ``assign`` (a name like password or token with its value, both in the
    span), ``access`` (access key ids), ``hex`` (long hexadecimal runs) and
    ``random``. Places count characters, the end is exclusive. Spans of the first
    three kinds may overlap each other. ``samples`` are the strings labelled as
    random, by default ``random_samples()``; ordinary strings are learnt from
    ``docs``. In a table without text to learn from, only the patterns find
    anything. NULL and empty texts have no secrets. A column named ``secrets`` is replaced.
    """
    evidence = fit_evidence(count_ordinary(docs, text_col), random_samples() if samples is None else samples)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            marked = marked_secrets(text)
            spans = sorted(marked + find_random(text, marked, evidence))
            rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
        return pd.Series(rows, dtype=object)

    return docs.withColumn("secrets", scan(text_or_empty(text_col)))


def summarize_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets of ``find_secrets`` in figures: n_assign, n_access and n_hex,
    ``spans`` (each as ``kind:start:end``, joined by commas) and base_sha256, the
    lower-case hexadecimal digest of the spans without the random ones.

    Columns of these names are replaced.
    """

    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    marked = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(docs, text_col).withColumns({
        **{f"n_{kind}": of_kind(kind) for kind in KINDS[:3]},
        "base_sha256": F.sha2(joined(marked), 256), "spans": joined(F.col("secrets"))}).drop("secrets")
