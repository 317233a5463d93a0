"""Near-duplicate groups by an exact Jaccard join of word shingles.

The Jaccard distance is a metric, so documents can be joined by regions around
pivots. But unrelated texts share no shingles and all lie at distance one from
each other, where no pivot tells them apart. Regions are therefore found in two
steps. Documents that agree on some group of least shingle hashes form a
neighbourhood; a linked pair misses all groups with a chance below 1e-14, like
an accidental collision of hashes. Inside a neighbourhood, pivots create Voronoi
regions, each document also enters the regions where the triangle inequality
leaves room for a link, and large regions are split again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import TEXT_KEY, WordHashes, mix, saved, text_or_empty, window_hashes, with_text_key
from mailsift.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Two documents are linked if LINK[1] * intersection >= LINK[0] * union.
LINK = (75, 100)
#: (hashes in a group, groups): the first for all, the second for neighbourhoods that are too large.
GROUPS, FINE_GROUPS = (3, 64), (8, 320)
#: Shingles of the documents that one task joins in memory, at most.
REGION_SHINGLES = 4_000_000
#: Regions of up to this many documents are compared pair by pair.
LEAF = 24
PIVOTS = 8
#: A shingle is frequent in a region if more than this number and this part of its documents have it.
FREQUENT_DOCS, FREQUENT_SHARE = 64, 32

_hashes = WordHashes()


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z read as a-z."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.unique(window_hashes(_hashes.of(words), size))


def group_hashes(found: np.ndarray, groups: tuple[int, int]) -> np.ndarray:
    """For each group, one hash of its least values under as many hash functions."""
    per_group, n = groups
    odd = mix(np.arange(1, per_group * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    least = np.full(len(odd), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 512):
        np.minimum(least, (odd[:, None] * found[None, start:start + 512]).min(axis=1), out=least)
    key = np.arange(n, dtype=np.uint64)
    for column in least.reshape(n, per_group).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


class Region:
    """The documents of one neighbourhood, joined exactly in memory."""

    def __init__(self, sets: list[np.ndarray], link: tuple[int, int] = LINK):
        self.link, self.sizes = link, np.array([len(s) for s in sets])
        self.radius = 1 - link[0] / link[1]
        self.ends = np.cumsum(self.sizes)
        all_shingles, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)
        self.group = np.arange(len(sets))
        # Documents by shingle, to look up those that share one.
        self.by_token = self.owners[np.argsort(self.tokens, kind="stable")]
        self.counts = np.bincount(self.tokens, minlength=len(all_shingles))
        self.token_ends = np.cumsum(self.counts)
        # Shingles of many documents are kept as bits of each document instead.
        self.frequent = self.counts > max(FREQUENT_DOCS, len(sets) // FREQUENT_SHARE)
        column = np.cumsum(self.frequent) - 1
        self.bits = np.zeros((len(sets), -(-int(self.frequent.sum()) // 64)), np.uint64)
        held = self.frequent[self.tokens]
        column = column[self.tokens[held]]
        np.bitwise_or.at(self.bits, (self.owners[held], column // 64), np.uint64(1) << (column % 64).astype(np.uint64))

    def set_of(self, doc: int) -> np.ndarray:
        return self.tokens[self.ends[doc] - self.sizes[doc]:self.ends[doc]]

    def _postings(self, tokens: np.ndarray) -> np.ndarray:
        ends, lengths = self.token_ends[tokens], self.counts[tokens]
        return self.by_token[np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())]

    def shared(self, doc: int, others: np.ndarray) -> np.ndarray:
        """Size of the intersection of ``doc`` with each of ``others``."""
        own = self.set_of(doc)
        rare = np.bincount(self._postings(own[~self.frequent[own]]), minlength=len(self.sizes))
        return rare[others] + np.bitwise_count(self.bits[others] & self.bits[doc]).sum(axis=1, dtype=np.int64)

    def unite(self, doc: int, others: np.ndarray) -> None:
        labels = np.unique(np.append(self.group[others], self.group[doc]))
        if len(labels) > 1:
            self.group[np.isin(self.group, labels)] = labels[0]

    def link_from(self, doc: int, among: np.ndarray) -> None:
        """Link ``doc`` with all documents of the mask ``among`` that are similar enough.

        A linked document holds one of any such number of shingles of ``doc``
        that the rest is too few for a link; the rarest ones are looked up.
        """
        own = self.set_of(doc)
        needed = -(-self.link[0] * len(own) // self.link[1])
        rarest = own[np.argsort(self.counts[own], kind="stable")[:len(own) - needed + 1]]
        near = np.flatnonzero(among) if self.frequent[rarest].any() else np.unique(self._postings(rarest))
        near = near[among[near] & (self.group[near] != self.group[doc])]
        if len(near):
            common = self.shared(doc, near)
            linked = self.link[1] * common >= self.link[0] * (len(own) + self.sizes[near] - common)
            if linked.any():
                self.unite(doc, near[linked])

    def join(self, docs: np.ndarray) -> None:
        """Link the documents ``docs``: by regions around pivots while these get smaller."""
        if len(docs) > LEAF:
            pivots = docs[np.linspace(0, len(docs) - 1, PIVOTS).astype(int)]
            common = np.stack([self.shared(p, docs) for p in pivots], axis=1)
            union = self.sizes[docs][:, None] + self.sizes[pivots][None, :] - common
            for k, pivot in enumerate(pivots):
                self.unite(pivot, docs[self.link[1] * common[:, k] >= self.link[0] * union[:, k]])
            distance = 1 - common / union
            inside = distance <= distance.min(axis=1, keepdims=True) + 2 * self.radius + 1e-9
            if inside.sum(axis=0).max() <= 0.7 * len(docs):
                for k in range(PIVOTS):
                    self.join(docs[inside[:, k]])
                return
        # No links can be missing between documents that are already in one group,
        # so those of the largest group need no look at the others of their own.
        labels, counts = np.unique(self.group[docs], return_counts=True)
        if len(labels) > 1:
            among = np.zeros(len(self.sizes), bool)
            among[docs] = True
            for doc in docs[self.group[docs] != labels[counts.argmax()]]:
                self.link_from(doc, among)


def linked_groups(sets: list[np.ndarray], link: tuple[int, int] = LINK) -> np.ndarray:
    """For each set, the least position of a set reachable by links."""
    region = Region(sets, link)
    region.join(np.arange(len(sets)))
    return region.group


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Sorted batches, cut so that no value of ``key`` goes on in the next one."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].iloc[-1]
        if batch[key].iloc[0] == last and rest and rest[-1][key].iloc[-1] == last:
            rest.append(batch)
            continue
        cut = int((batch[key] != last).to_numpy().sum())
        done = pd.concat([*rest, batch.iloc[:cut]])
        if len(done):
            yield done
        rest = [batch.iloc[cut:]]
    if rest:
        yield pd.concat(rest)


def _neighbourhoods(keys: DataFrame) -> DataFrame:
    """(set_key, region): documents connected by common values of ``groups``."""
    rows = keys.select("set_key", F.explode("groups").alias("g"))
    least = rows.groupBy("g").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most"))
    edges = rows.join(saved(least.where("least < most").drop("most"), "shared-groups"), "g")
    edges = edges.where("set_key <> least").select(F.col("set_key").alias("src"), F.col("least").alias("dst")).distinct()
    return connected_components(saved(edges, "near-sets")).select(F.col("node").alias("set_key"), F.col("component").alias("region"))


def _sets(texts: DataFrame, groups: tuple[int, int]) -> DataFrame:
    """``texts`` with n_shingles, set_key (equal for equal sets) and groups."""

    @F.pandas_udf("n_shingles long, set_key long, groups array<long>")
    def sign(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            found = shingles(text)
            key = mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))).view(np.int64)[0]
            rows.append((len(found), key, group_hashes(found, groups) if len(found) else []))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "groups"])

    return texts.withColumn("s", sign("text")).select(*[c for c in texts.columns if c != "text"], "s.*")


def _join_regions(members: DataFrame) -> DataFrame:
    """(set_key, least): exact links inside each region of ``members`` (region, set_key, text)."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches, "region"):
            for _, rows in batch.groupby("region", sort=False):
                rows = rows.drop_duplicates("set_key").sort_values("set_key")
                keys = rows["set_key"].to_numpy()
                yield pd.DataFrame({"set_key": keys, "least": keys[linked_groups([shingles(t) for t in rows["text"]])]})

    return members.repartition("region").sortWithinPartitions("region").mapInPandas(join, "set_key long, least long")


def _join_blocks(members: DataFrame, sizes: DataFrame, region_shingles: int) -> DataFrame:
    """The same for regions too large for a task: (node, component).

    The documents of a region are dealt into blocks of half a task's size, and each
    two blocks are joined by one task, so that every two documents meet somewhere.
    """
    blocks = F.greatest(F.lit(2), F.least("docs", F.ceil(F.col("n") * 2 / max(region_shingles, 1)))).cast("int")
    dealt = (members.join(sizes.select("region", blocks.alias("blocks")), "region")
             .withColumn("own", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own <> other"))
    pairs = dealt.select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "set_key", "text")
    links = _join_regions(pairs).where("set_key <> least").select(F.col("set_key").alias("src"), F.col("least").alias("dst"))
    return connected_components(saved(links, "block-links"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """One row for each row of ``docs``: its id, n_shingles and component_id, the
    least id of all documents that links lead to.

    Two documents are linked if their sets of distinct five-word shingles have a
    Jaccard similarity of 0.75 or more; a text of fewer words is one shingle.
    NULL and blank texts have no shingles and are linked with nothing. Rows
    without an id are grouped too but name no group; one with only such rows has
    the component_id NULL.
    """
    texts = with_text_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")), "t")
    texts = texts.select("id", *TEXT_KEY, text_or_empty("t").alias("text"))
    sets = saved(_sets(texts, GROUPS), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    # One text for each distinct set.
    chosen = filled.groupBy("set_key").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n"))
    regions = saved(_neighbourhoods(filled.select("set_key", "groups")), "neighbourhoods")

    def members(of: DataFrame) -> DataFrame:
        wanted = saved(of.join(chosen, "set_key"), "region-members")
        rows = sets.select("id", "set_key", *TEXT_KEY).withColumnRenamed("id", "own")
        keyed = (wanted.join(rows, "set_key").where(F.col("own").eqNullSafe(F.col("id")))
                 .groupBy("region", "set_key").agg(F.first(TEXT_KEY[0]).alias(TEXT_KEY[0]), F.first(TEXT_KEY[1]).alias(TEXT_KEY[1]), F.first("id").alias("id")))
        return (texts.withColumnRenamed("id", "own").join(saved(keyed, "region-texts"), TEXT_KEY)
                .where(F.col("own").eqNullSafe(F.col("id"))).select("region", "set_key", "text"))

    def split(regions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        sizes = regions.join(chosen, "set_key").groupBy("region").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
        large = saved(sizes.where(F.col("n") > region_shingles), "large-regions")
        return regions.join(large, "region", "left_anti"), regions.join(large, "region", "left_semi"), large

    small, large, sizes = split(regions)
    links = _join_regions(members(small)).select(F.col("set_key").alias("node"), F.col("least").alias("root"))
    if not sizes.isEmpty():
        finer = saved(_neighbourhoods(_sets(members(large).select("set_key", "text").withColumnRenamed("set_key", "k"), FINE_GROUPS)
                                      .select("set_key", "groups")), "finer-neighbourhoods")
        small, large, sizes = split(finer)
        links = links.union(_join_regions(members(small)))
        if not sizes.isEmpty():
            links = links.union(_join_blocks(members(large), sizes, region_shingles))
    links = saved(links.withColumnRenamed("node", "set_key"), "set-groups")
    rooted = sets.select("id", "n_shingles", "set_key").join(links, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    groups = saved(rooted.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("least_id")), "group-ids")
    return rooted.join(groups, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("id")).alias("component_id"))
