"""Removal of benchmark passages from training texts.

The words of the benchmark items are cut into windows, a hashed table of known
size that is broadcast. A first scan looks up only every few words of each
document: a window of ten words holds a whole block of five that starts at a
multiple of five, wherever the passage lies. Documents with such a block are
then compared window by window, on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import TEXT_KEY, saved, text_or_empty, with_text_key

WINDOW_WORDS = 10
#: Items' windows are broadcast up to this number of rows; beyond it Spark joins by shuffle.
BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Words in lower-case ASCII letters, digits and any non-ASCII characters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spaced = F.regexp_replace(F.translate(text, upper, upper.lower()), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " ")
    spaced = F.trim(spaced)
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def _windows(words: Column, size: Column, step: int = 1) -> Column:
    """(at, words) of each window of ``size`` words, at every ``step``-th word."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last, F.lit(step)),
        lambda at: F.struct(at.alias("at"), F.slice(words, at + 1, size).alias("words"))))


def _block(size: int) -> int:
    """Words of the blocks by which windows of ``size`` words are looked up."""
    return (size + 1) // 2


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each distinct text of ``docs``: its ``TEXT_KEY``, n_words,
    ``hit_words`` (sorted positions of the words inside any occurrence of an
    item's window) and ``items`` (sorted ids, as strings, of the items that occur).

    An item with fewer words than ``window`` is one window; an item or document
    without words, or NULL, matches nothing. An empty benchmark hits nothing.
    """
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(text_or_empty("text")).alias("words"))
             .where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window))))
    windows = saved(items.select("item", "size", F.explode(_windows(F.col("words"), F.col("size"))).alias("w"))
                    .select("item", "size", F.col("w.words").alias("window")).distinct(), "benchmark-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most one for each window size
    small = F.broadcast if windows.count() <= BROADCAST_ROWS else (lambda df: df)

    texts = with_text_key(docs, text_col).select(*TEXT_KEY, text_or_empty(text_col).alias("text"))
    counted = (texts.select(*TEXT_KEY, words_of(F.col("text")).alias("words"))
               .withColumn("n_words", F.size("words").cast("long")))
    blocks = sorted({_block(size) for size in sizes})
    starts = F.concat(*[F.coalesce(F.transform(_windows(F.col("words"), F.lit(b), b), lambda w: F.xxhash64(w["words"])),
                                   F.array().cast("array<bigint>")) for b in blocks]) if blocks else F.array().cast("array<bigint>")
    known = [windows.where(F.col("size").isin([s for s in sizes if _block(s) == b]))
             .select(F.explode(_windows(F.col("window"), F.lit(b))).alias("w")).select(F.xxhash64("w.words").alias("block"))
             for b in blocks]
    in_items = known[0] if known else windows.select(F.xxhash64("window").alias("block"))
    for more in known[1:]:
        in_items = in_items.union(more)
    in_items = in_items.distinct().withColumn("known", F.lit(1))
    scanned = saved(counted.select(*TEXT_KEY, "n_words", F.explode_outer(starts).alias("block"))
                    .join(small(in_items), "block", "left")
                    .groupBy(*TEXT_KEY).agg(F.max("n_words").alias("n_words"), F.max("known").alias("known")), "scanned-texts")

    suspects = (texts.join(scanned.where("known = 1").select(*TEXT_KEY), TEXT_KEY, "left_semi")
                .select(*TEXT_KEY, words_of(F.col("text")).alias("words")).dropDuplicates(TEXT_KEY))
    hits = None
    for size in sizes:
        found = (suspects.select(*TEXT_KEY, F.explode(_windows(F.col("words"), F.lit(size))).alias("w"))
                 .select(*TEXT_KEY, "w.at", F.col("w.words").alias("window"))
                 .join(small(windows.where(F.col("size") == size)), "window")
                 .select(*TEXT_KEY, "item", F.explode(F.sequence("at", F.col("at") + size - 1)).alias("word")))
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return scanned.select(*TEXT_KEY, "n_words", F.array().cast("array<int>").alias("hit_words"),
                              F.array().cast("array<string>").alias("items"))
    hits = hits.groupBy(*TEXT_KEY).agg(F.sort_array(F.collect_set("word")).alias("hit_words"),
                                       F.sort_array(F.collect_set("item")).alias("items"))
    return (scanned.drop("known").join(saved(hits, "benchmark-hits"), TEXT_KEY, "left")
            .withColumns({"hit_words": F.coalesce("hit_words", F.array().cast("array<int>")),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, n_hit, n_items (long), ``items`` and ``contaminated``.

    Every row gets the findings for its text, so repeated rows get the same.
    Columns of these names are replaced.
    """
    found = find_benchmark_words(docs, benchmark, window, text_col).select(
        *TEXT_KEY, F.struct(
            "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
            "items", (F.size("hit_words") > 0).alias("contaminated")).alias("__found"))
    joined = with_text_key(docs, text_col).join(saved(found, "contamination"), TEXT_KEY, "left").drop(*TEXT_KEY)
    return joined.withColumns({c: F.col("__found")[c] for c in
                               ("n_words", "n_hit", "n_items", "items", "contaminated")}).drop("__found")
