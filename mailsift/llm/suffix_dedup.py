"""Removal of long passages that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: the first of its substrings of
half that length with the least hash. Neighbouring strings mostly share one, and
the text that they cover together is the window of this anchor. Equal strings
have equal anchors at the same place, so only windows whose anchor occurs twice
have to be compared. Windows that are equal as a whole are repeated as a whole.
The others are gathered by anchor and compared in a suffix array: from its Burrows-Wheeler
transform, intervals of suffixes with a common prefix are extended backwards,
breadth first, which finds the common prefixes of neighbours by increasing
length. It stops at ``length``; neighbours still without a value share more.

Passages can also be measured in words: then the same steps take words for bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import TEXT_KEY, mix, saved, text_or_empty, text_parts, with_text_key

MIN_BYTES = 400
#: Bytes of text in one suffix array, and windows of one anchor that may be in it.
ARRAY_BYTES, ANCHOR_WINDOWS = 1 << 19, 1500

#: Texts of fewer bytes share one table of powers; longer ones each get their own.
SHORT_TEXT = 1 << 18
#: Texts whose windows a task holds at a time.
PART_TEXTS = 1000

_BASE = 0x9E3779B97F4A7C15
_SPAN = "array<struct<start:int,end:int>>"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Start, end, ``anchor`` and ``around`` of some windows of a text.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


@lru_cache(1)
def _short_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SHORT_TEXT)


class RollingHash:
    """64-bit hashes of any substrings of one text, from a running sum."""

    def __init__(self, data: np.ndarray):
        powers, self.inverses = _short_powers() if len(data) < SHORT_TEXT else _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def split_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text and where each starts, with the end of the last one."""
    return data, np.arange(len(data) + 1)


def _edges(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that ``inside`` marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return edges[::2], edges[1::2]


def split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text and where each starts, with the end of the last one.

    White space belongs to the word before it, at the start of a text to the first word.
    """
    starts, ends = _edges(~_IS_SPACE[data])
    return RollingHash(data).of(starts, ends), np.concatenate([[0], starts[1:], [len(data)]])


def find_windows(data: np.ndarray, length: int) -> Windows:
    """The windows of a text of bytes or words: start, end, ``anchor`` (its hash) and
    ``around`` (a hash of the window and of the anchor's place in it)."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    size = length // 2
    hashes, places = RollingHash(data), np.arange(len(data) - size + 1)
    h = hashes.of(places, places + size)
    run = length - size + 1
    least = _sliding(h, run, np.minimum)  # for the string that starts at each place
    edge = np.zeros(run - 1, np.uint64)
    is_anchor = h == _sliding(np.concatenate([edge, least, edge]), run, np.maximum)
    anchors = np.flatnonzero(is_anchor)
    # The anchor changes where the least hash does, and after a string that starts with its anchor.
    start = np.flatnonzero(np.append(True, (np.diff(least) != 0) | is_anchor[:len(least) - 1]))
    k = np.searchsorted(anchors, start)
    while (other := h[anchors[k]] != least[start]).any():
        k[other] += 1
    anchor = anchors[k]
    new = np.append(True, np.diff(anchor) != 0)
    start, anchor = start[new], anchor[new]
    end = np.append(start[1:], len(least)) - 1 + length
    around = mix(hashes.of(start, end) + (anchor - start).astype(np.uint64))
    return start, end, h[anchor].view(np.int64), around.view(np.int64)


def find_word_windows(data: np.ndarray, words: int) -> Windows:
    """The windows for strings of ``words`` words, in bytes. ``around`` tells white space apart, anchors don't."""
    hashes, places = split_words(data)
    start, end, anchor, around = find_windows(hashes, words)
    start, end = places[start], places[end]
    around = mix(RollingHash(data).of(start, end) + around.view(np.uint64))
    return start, end, anchor, around.view(np.int64)


def find_wordless_windows(data: np.ndarray, length: int, words: int) -> Windows:
    """The windows for those strings of ``length`` bytes that hold fewer than ``words`` whole words."""
    starts, ends = _edges(~_IS_SPACE[data])
    first = np.arange(len(data) - length + 1)
    # Only white space within the string bounds a word, so equal strings hold equally many.
    few = np.searchsorted(ends, first + length) - np.searchsorted(starts, first, "right") < words
    found = [(a, find_windows(data[a:b - 1 + length], length)) for a, b in zip(*_edges(few))]
    found = [(start + a, end + a, *hashes) for a, (start, end, *hashes) in found]
    return tuple(map(np.concatenate, zip(*found))) if found else find_windows(data[:0], length)


def _argsort(keys: np.ndarray) -> np.ndarray:
    """``np.argsort``, by the much faster plain sort where key and position fit in one number."""
    bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - bits):
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def suffix_classes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``data`` (symbols from 1, 0 between texts), sorted by the
    first ``length`` or more symbols, and for each rank the class of suffixes with
    ``length`` equal first symbols."""
    n, symbols = len(data), int(data.max()) + 1
    depth = min(5, max(1, length // 2), 62 // symbols.bit_length())  # the first keys have to fit in 63 bits
    padded = np.append(data, np.zeros(depth, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key = key * symbols + padded[k:n + k]
    boundary, level = np.arange(n + 1) % n == 0, 0
    while True:
        order = _argsort(key)
        new = np.append(True, np.diff(key[order]) != 0)
        if depth >= length:
            break
        # Suffixes that differ within ``depth`` symbols; later sorts only reorder between these.
        boundary, level = np.append(new, True), depth
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        key = rank * (n + 1)
        key[:n - depth] += rank[depth:]
        depth *= 2
    before = order - 1
    before[before < 0] = n - 1
    bwt = data[before]
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    back = place[before]  # the rank of each suffix with the symbol before it
    starts = np.flatnonzero(boundary[:-1])
    ends = np.flatnonzero(boundary[1:]) + 1
    while level < length and len(starts):
        # All intervals of strings with ``level`` symbols that are new: put each symbol before them.
        sizes = ends - starts
        ranks = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        group = np.repeat(np.arange(len(starts)), sizes) * symbols + bwt[ranks]
        by = _argsort(group)
        group, ranks = group[by], ranks[by]
        first = np.flatnonzero(np.append(True, np.diff(group) != 0))
        starts, ends = np.minimum.reduceat(back[ranks], first), np.maximum.reduceat(back[ranks], first) + 1
        fresh = ~boundary[ends]
        starts, ends = starts[fresh], ends[fresh]
        boundary[ends] = True
        level += 1
    return order, np.cumsum(boundary[:-1]) - 1


def repeated_starts(windows: list[np.ndarray], weights: list[int], length: int) -> list[np.ndarray]:
    """For each window of bytes or word hashes, the places where a string of
    ``length`` of them starts that also starts elsewhere.

    ``weights`` tell how often a window occurs in the corpus. Windows may overlap in
    a text, but each string of ``length`` lies in one of them only.
    """
    sizes = np.array([len(w) + 1 for w in windows])
    firsts = np.cumsum(sizes) - sizes
    window = np.repeat(np.arange(len(windows)), sizes)
    offset = np.arange(sizes.sum()) - firsts[window]
    symbols = np.concatenate(windows)
    if symbols.dtype != np.uint8:
        symbols = np.unique(symbols, return_inverse=True)[1]
    data = np.zeros(len(window), np.int64)
    data[offset + 1 < sizes[window]] = symbols.astype(np.int64) + 1
    order, classes = suffix_classes(data, length)
    keep = (offset + length < sizes[window])[order]
    at, classes = order[keep], classes[keep]
    hit = np.sort(at[(np.bincount(classes, np.array(weights)[window[at]]) > 1)[classes]])
    cuts = np.searchsorted(hit, firsts)
    return [hit[a:b] - first for a, b, first in zip(cuts, [*cuts[1:], len(hit)], firsts)]


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The ranges that strings of ``length`` from sorted ``starts`` cover."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    return [(int(a), int(b) + length) for a, b in zip(starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, len(starts) - 1]])]


def _windows(texts: DataFrame, find: Callable[[np.ndarray], Windows]) -> DataFrame:
    """The windows of all texts, without their bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PART_TEXTS):
                part = batch.slice(first, PART_TEXTS)
                found = [find(np.frombuffer(t.as_buffer(), np.uint8)) for t in part["text"]]  # the texts are not copied
                start, end, anchor, around = map(np.concatenate, zip(*found))
                keys = [np.repeat(part[c].to_numpy(), [len(f[0]) for f in found]) for c in TEXT_KEY]
                yield pa.RecordBatch.from_pydict({"start": start.astype(np.int32), "end": end.astype(np.int32),
                                                  "anchor": anchor, "around": around} | dict(zip(TEXT_KEY, keys)))

    return texts.mapInArrow(rows, f"start int, end int, anchor long, around long, {TEXT_KEY[0]} long, {TEXT_KEY[1]} long")


def _with_bytes(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` as (text_a, text_b, start, anchor, around, n, bytes)."""
    wanted = windows.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("start", "end", "anchor", "around", "n")).alias("w"))
    columns = ["text_a", "text_b", "start", "anchor", "around", "n", "bytes"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, text, ws in zip(batch[TEXT_KEY[0]], batch[TEXT_KEY[1]], batch["text"], batch["w"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(a, b, w["start"], w["anchor"], w["around"], w["n"], data[w["start"]:w["end"]]) for w in ws]
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    return texts.join(saved(wanted, "wanted-windows"), TEXT_KEY).mapInPandas(
        cut, "text_a long, text_b long, start int, anchor long, around long, n long, bytes binary")


def _compare_by_suffixes(windows: DataFrame, length: int, split) -> DataFrame:
    """(anchor, around, spans): the repeated ranges of each window, from its start."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], tuple] = {}
        size, last = 0, None

        def flush() -> pd.DataFrame:
            rows = list(held.values())
            symbols, places = zip(*[split(np.frombuffer(r.bytes, np.uint8)) for r in rows])
            starts = repeated_starts(symbols, [r.n for r in rows], length)
            return pd.DataFrame({"anchor": [r.anchor for r in rows], "around": [r.around for r in rows],
                                 "spans": [[{"start": int(p[a]), "end": int(p[b])} for a, b in _runs(s, length)] for s, p in zip(starts, places)]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.anchor != last and size >= ARRAY_BYTES:
                    yield flush()
                    held, size = {}, 0
                last = row.anchor
                if (row.anchor, row.around) not in held:  # copies of a text bring the same window
                    held[row.anchor, row.around] = row
                    size += len(row.bytes)
        if held:
            yield flush()

    return (windows.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, f"anchor long, around long, spans {_SPAN}"))


def _compare_by_counts(windows: DataFrame, length: int, split) -> DataFrame:
    """The same for anchors with too many windows for one suffix array: the strings
    in them are counted by their hashes."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.iloc[first:first + 1000]
                data = [split(np.frombuffer(b, np.uint8)) for b in rows["bytes"]]
                starts = [np.arange(len(d) - length + 1) for d, _ in data]
                out = rows[["anchor", "around", "n"]].loc[rows.index.repeat([len(s) for s in starts])]
                yield out.assign(string=np.concatenate([RollingHash(d).of(s, s + length) for (d, _), s in zip(data, starts)]).view(np.int64),
                                 start=np.concatenate([p[s] for (_, p), s in zip(data, starts)]),
                                 end=np.concatenate([p[s + length] for (_, p), s in zip(data, starts)]))

    found = saved(windows.mapInPandas(strings, "string long, anchor long, around long, n long, start int, end int"), "hot-strings")
    repeated = found.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    return (found.join(saved(repeated, "repeated-strings"), "string")
            .groupBy("anchor", "around").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def _repeated_ranges(texts: DataFrame, length: int, find: Callable[[np.ndarray], Windows], split, anchor_windows: int) -> DataFrame:
    """(``TEXT_KEY``, start, end): byte ranges covered by strings of ``length`` that also start elsewhere.

    ``find`` gives the windows of a text, and ``split`` what ``length`` counts: bytes or words.
    """
    windows = saved(_windows(texts, find), "windows")
    repeated = windows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
    repeated = saved(repeated.where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike")), "repeated-anchors")
    windows = saved(windows.join(repeated, "anchor"), "repeated-windows")

    distinct = saved(windows.where("not alike").groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in (*TEXT_KEY, "start", "end")]), "distinct-windows")
    hot = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("windows")).where(F.col("windows") > anchor_windows).select("anchor")
    hot = saved(hot, "hot-anchors")
    found = _compare_by_suffixes(_with_bytes(texts, distinct.join(hot, "anchor", "left_anti")), length, split)
    if not hot.isEmpty():
        found = found.union(_compare_by_counts(_with_bytes(texts, distinct.join(hot, "anchor", "left_semi")), length, split))
    found = saved(found.where(F.size("spans") > 0), "window-spans")

    alike = windows.where("alike").select(*TEXT_KEY, "start", "end")
    partly = (windows.where("not alike").join(found, ["anchor", "around"]).select(*TEXT_KEY, "start", F.explode("spans").alias("s"))
              .select(*TEXT_KEY, (F.col("start") + F.col("s.start")).alias("start"), (F.col("start") + F.col("s.end")).alias("end")))
    return alike.union(partly)


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, text_col: str = "text",
                   anchor_windows: int = ANCHOR_WINDOWS, words: int | None = None) -> DataFrame:
    """One row for each text that has any: its ``TEXT_KEY`` and ``spans``, unsorted and
    overlapping byte ranges that together are the bytes to remove."""
    texts = with_text_key(docs.select(F.col(text_col).alias("t")), "t").select(*TEXT_KEY, text_or_empty("t").alias("text"))
    long = texts.where(F.octet_length("text") >= length)
    if words is None:
        found = _repeated_ranges(long, length, partial(find_windows, length=length), split_bytes, anchor_windows)
    else:
        wordy = texts.where(F.octet_length("text") >= 2 * words - 1)
        found = _repeated_ranges(wordy, words, partial(find_word_windows, words=words), split_words, anchor_windows).union(
            _repeated_ranges(long, length, partial(find_wordless_windows, length=length, words=words), split_bytes, anchor_windows))
    return found.distinct().groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(data: bytes, spans) -> tuple[bytes, int, int]:
    """What is left of ``data`` without ``spans``, with the bytes and runs removed."""
    kept, end, runs = [], 0, 0
    for start, stop in sorted((s["start"], s["end"]) for s in spans):
        if start > end or not runs:
            kept.append(data[end:start])
            runs += 1
        end = max(end, stop)
    left = b"".join([*kept, data[end:]])
    return left, len(data) - len(left), runs


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, text_col: str = "text", digest: bool = False,
                   anchor_windows: int = ANCHOR_WINDOWS, words: int | None = None) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans (long) and ``kept`` (binary).

    Texts are taken as UTF-8 bytes, NULL as empty. Each byte is removed that is
    covered by a string of ``length`` bytes that also starts anywhere else in the
    table, in the same text too; so all copies of a repeated passage go. With
    ``digest``, ``kept_sha256`` (lower-case hexadecimal) takes the place of
    ``kept``. Columns of these names are replaced.

    With ``words``, runs of that many words that also start elsewhere go first of all,
    however short, each with the white space after it. Strings of ``length`` bytes
    then only count if they hold fewer whole words; the others contain such a run.
    """
    result = "kept_sha256" if digest else "kept"

    @F.pandas_udf(f"n_bytes long, n_removed long, n_spans long, {result} {'string' if digest else 'binary'}")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            for part in text_parts(texts):
                rows = []
                for text, found in zip(part, spans[part.index]):
                    data = text.encode("utf-8", "surrogatepass")
                    kept, removed, runs = _cut(data, found) if found is not None and len(found) else (data, 0, 0)
                    rows.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest() if digest else kept))
                yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", result])

    # Spark would cut each text again for every filter on the results.
    cut = cut.asNondeterministic()
    spans = saved(repeated_spans(docs, length, text_col, anchor_windows, words).withColumnRenamed("spans", "__spans"), "repeated-spans")
    text, has_spans = text_or_empty(text_col), F.col("__spans").isNotNull()
    # Only texts that lose something go through Python.
    joined = with_text_key(docs, text_col).join(spans, TEXT_KEY, "left").withColumn("__cut", cut(F.when(has_spans, text).otherwise(""), F.col("__spans")))
    whole = {"n_bytes": F.octet_length(text).cast("long"), result: F.sha2(text.cast("binary"), 256) if digest else text.cast("binary")}
    return joined.withColumns({c: F.when(has_spans, F.col("__cut")[c]).otherwise(whole.get(c, F.lit(0).cast("long")))
                               for c in ("n_bytes", "n_removed", "n_spans", result)}).drop("__cut", "__spans", *TEXT_KEY)
