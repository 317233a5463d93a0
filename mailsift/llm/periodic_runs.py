"""Search for stretches of text that repeat a few words over and over.

A run is a stretch of words with a period: words that far apart are equal. To
find all runs of a period, it is enough to look at every multiple of it: a long
run holds several of these grid places, which have equal words. How far the run
goes on from there, to both sides, is the longest common extension of two
places. A grammar answers that exactly. It is built by recompression: blocks of one
repeated symbol become one symbol, then chosen pairs of symbols do, and so on until each
text is a single symbol. Equal stretches are compressed alike but for their ends,
so a comparison climbs the levels of the grammar while symbols agree, and goes down
again to the first difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import mix, text_or_empty, text_parts

#: A run has at least MIN_WORDS words and MIN_PERIODS periods.
MIN_WORDS, MIN_PERIODS = 6, 4

_RUNS = "array<struct<start:int,length:int,period:int>>"


class _Level:
    """The symbols of one grammar level, read in one direction, and how many of them
    each symbol of the next level stands for."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, blocks: bool):
        self.symbols, self.sizes, self.blocks = symbols, sizes, blocks
        self.first = np.cumsum(sizes) - sizes
        self.above = np.repeat(np.arange(len(sizes)), sizes)


def _names(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def compress(symbols: np.ndarray, border: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, bool]]:
    """The levels of the grammar: symbols, sizes of the symbols above, and whether these
    are blocks or pairs.

    ``border`` marks the symbols around each text, which occur once, so nothing is
    compressed across them. Ends when each text is one symbol.
    """
    levels, turn, least = [], 0, 2 * int(border.sum()) - 1
    while len(symbols) > least:
        turn += 1
        start = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        if len(start) < len(symbols):
            sizes = np.diff(np.append(start, len(symbols)))
            levels.append((symbols, sizes, True))
            symbols, border = _names(symbols[start] * (len(symbols) + 1) + sizes), border[start]
        # Each symbol is a left or a right one at random; a left one joins a right one behind it.
        left = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
        joined = left[:-1] & ~left[1:] & ~border[:-1] & ~border[1:]
        if joined.any():
            start = np.flatnonzero(np.append(True, ~joined))
            sizes = np.diff(np.append(start, len(symbols)))
            second = np.where(sizes == 2, symbols[start + sizes - 1] + 1, 0)
            levels.append((symbols, sizes, False))
            symbols, border = _names(symbols[start] * (len(symbols) + 2) + second), border[start]
    levels.append((symbols, np.ones(len(symbols), np.int64), True))
    return levels


class CommonExtensions:
    """How many symbols two places of a text have in common, read onwards from both."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, bool]]):
        self.levels = [_Level(*level) for level in levels]

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        begin, a, b = a, a.copy(), b.copy()
        top = np.zeros(len(a), np.int64)  # the level at which the places differ
        active = np.arange(len(a))
        for k, level in enumerate(self.levels):
            x, y = a[active], b[active]
            up_x, up_y = level.above[x], level.above[y]
            from_start = (level.first[up_x] == x) & (level.first[up_y] == y)
            rest_x, rest_y = level.first[up_x] + level.sizes[up_x] - x, level.first[up_y] + level.sizes[up_y] - y
            same = level.symbols[x] == level.symbols[y]
            # Inside a block or pair: go to its end. Two blocks of other lengths differ there.
            step = np.where(same & ~from_start, np.minimum(rest_x, rest_y), 0)
            x, y = x + step, y + step
            climbs = (same & (from_start | (rest_x == rest_y))) if k + 1 < len(self.levels) else np.zeros(len(x), bool)
            a[active], b[active], top[active] = x, y, k
            active = active[climbs]
            a[active], b[active] = level.above[x[climbs]], level.above[y[climbs]]
            if not len(active):
                break
        for k in range(int(top.max(initial=0)) - 1, -1, -1):
            level, below = self.levels[k], np.flatnonzero(top > k)
            up_x, up_y = a[below], b[below]
            x, y = level.first[up_x], level.first[up_y]
            same = level.symbols[x] == level.symbols[y]
            step = np.minimum(level.sizes[up_x], level.sizes[up_y]) if level.blocks else 1
            a[below], b[below] = x + same * step, y + same * step
        return a - begin


def find_runs(symbols: np.ndarray, border: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start and then period, in texts of at most
    ``longest`` symbols with a border symbol around each."""
    levels, n = compress(symbols, border), len(symbols)
    onwards = CommonExtensions(levels)
    backwards = CommonExtensions([(s[::-1], sizes[::-1], blocks) for s, sizes, blocks in levels])
    reach = np.zeros(n, np.int64)  # where the runs found so far end that hold each place
    found, waiting = [np.empty((0, 3), np.int64)], []
    for period in range(1, longest // MIN_PERIODS + 1):
        grid = symbols[::period]
        equal = grid[1:] == grid[:-1]
        hit = equal
        for k in range(1, MIN_PERIODS - 1):
            hit = hit[:-1] & equal[k:]
        at = np.flatnonzero(hit) * period
        # Inside a run of a shorter period, a longer one only gives that run again.
        at = at[reach[at] <= at + (MIN_PERIODS - 1) * period]
        if len(at):
            waiting.append((at, np.full(len(at), period)))
        if waiting and (period & (period + 1) == 0 or period == longest // MIN_PERIODS):
            at, periods = map(np.concatenate, zip(*waiting))
            waiting = []
            ahead = onwards.of(at, at + periods)
            first = ahead > (MIN_PERIODS - 2) * periods  # so it is from the first grid place of a run
            at, periods, ahead = at[first], periods[first], ahead[first]
            start, end = at - backwards.of(n - at, n - at - periods), at + periods + ahead
            long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * periods)
            runs = np.stack([start, end, periods], axis=1)[long]
            runs = runs[np.unique(runs[:, 0] * (n + 1) + runs[:, 1], return_index=True)[1]]  # its least period
            found.append(runs)
            for start, end, _ in runs:
                np.maximum(reach[start:end], end, out=reach[start:end])
    start, end, periods = np.concatenate(found).T
    order = np.lexsort((periods, start))
    return start[order], end[order], periods[order]


def search_texts(texts: list[bytes]) -> list[tuple[list[dict], bytes]]:
    """For each text its runs and what is left when each keeps its first period only."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words])
    filled = np.flatnonzero(counts)
    keep = [np.ones(n, bool) for n in counts]
    runs: list[list[dict]] = [[] for _ in texts]
    if counts.max(initial=0) >= MIN_WORDS:
        ids = pd.factorize(np.array([w for k in filled for w in words[k]], dtype=object))[0]
        ends = np.cumsum(counts[filled] + 1)
        border = np.zeros(ends[-1] + 1, bool)
        border[0] = border[ends] = True
        symbols = np.empty(len(border), np.int64)
        symbols[~border], symbols[border] = ids, ids.max() + 1 + np.arange(len(filled) + 1)
        for start, end, period in zip(*find_runs(symbols, border, int(counts.max()))):
            k = np.searchsorted(ends, start)
            text, first = filled[k], start - (ends[k] - counts[filled[k]])
            runs[text].append({"start": int(first), "length": int(end - start), "period": int(period)})
            keep[text][first + period:first + end - start] = False
    return [(r, b" ".join(w if not r else [x for x, k in zip(w, kept) if k])) for r, w, kept in zip(runs, words, keep)]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (array<struct<start, length, period>>, by start and then
    period) and ``collapsed``, the text in which each run keeps its first period only.

    Words are what white space (ASCII) parts, numbered from 0. A run has a smallest
    period, at least MIN_PERIODS times that and MIN_WORDS words, and no neighbouring word
    goes on with it. Words in ``collapsed`` are joined by one space. NULL and
    empty texts have no words. Columns of these names are replaced.
    """

    @F.pandas_udf(f"runs {_RUNS}, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for part in text_parts(texts):
                runs, left = zip(*search_texts([t.encode("utf-8", "surrogatepass") for t in part]))
                yield pd.DataFrame({"runs": runs, "collapsed": [c.decode("utf-8", "surrogatepass") for c in left]})

    out = docs.withColumn("__runs", search(text_or_empty(text_col)))
    return out.withColumns({c: F.col("__runs")[c] for c in ("runs", "collapsed")}).drop("__runs")


def summarize_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with what ``collapse_runs`` finds in figures and digests.

    n_runs; start, length, period and exponent_milli (1000 * length / period,
    rounded down) of the run with the most periods, the first of several, NULL without runs;
    runs_sha256 of the lines ``start,length,period`` of all runs and collapsed_sha256,
    both in lower-case hexadecimal. Columns of these names are replaced.
    """
    found = collapse_runs(docs, text_col)
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"].cast("long") * best["period"] > best["length"].cast("long") * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("__most", most).withColumns({
        "n_runs": F.size("runs").cast("long"),
        **{c: F.col("__most")[c].cast("long") for c in ("start", "length", "period")},
        "exponent_milli": F.expr("1000L * __most.length div __most.period"),
        "runs_sha256": F.sha2(F.array_join(lines, ""), 256),
        "collapsed_sha256": F.sha2("collapsed", 256),
    }).drop("__most", "runs", "collapsed")
