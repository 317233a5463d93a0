"""Edge lists: text lines to labelled user edges, and graph summaries over them.

A line is stripped of outer white space; blank lines and lines starting with
'#' are skipped; the rest must split into exactly two white-space separated
tokens. Node ids stay strings ('007' gives 'user007'), and repeats and
self-loops are kept.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.columns import WS, strip_ws
from mailsift.operators.graph import connected_components

PREFIX = "user"

log = logging.getLogger(__name__)


def convert_edge_list(lines: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """(ids..., from, to) for every well-formed line of a (ids..., line) frame;
    columns other than ``line`` (such as line_id or file) are carried through."""
    ids = [c for c in lines.columns if c != "line"]
    stripped = strip_ws(F.col("line"))
    kept = (lines.select(*ids, stripped.alias("s"))
            .where((F.col("s") != "") & ~F.col("s").startswith("#"))
            .select(*ids, F.split(F.col("s"), f"[{WS}]+", -1).alias("t"))
            .where(F.size("t") == 2))
    return kept.select(*ids,
                       F.concat(F.lit(prefix), F.col("t")[0]).alias("from"),
                       F.concat(F.lit(prefix), F.col("t")[1]).alias("to"))


def convert_edge_files(spark, paths, out_path: str, prefix: str = PREFIX) -> int:
    """Read plain-text edge-list files line by line, write the kept edges as UTF-8 JSON
    Lines (file, line_number, from, to) under ``out_path`` and return how many were written."""
    from mailsift.sources.tables import numbered_lines

    return write_edges_json(convert_edge_list(numbered_lines(spark, paths), prefix), out_path)


def read_edges_json(spark, path: str, ids: str) -> DataFrame:
    """Written edges, with the columns ``ids`` (as DDL) that tell where each was read."""
    return spark.read.schema(f"{ids}, `from` string, `to` string").json(path)


def edge_count(edges: DataFrame) -> DataFrame:
    """Number of edges, repeats included."""
    return edges.agg(F.count(F.lit(1)).alias("edges"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every node; partial aggregation absorbs hub nodes."""
    ends = (edges.select(F.col("from").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"))
            .unionByName(edges.select(F.col("to").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    return ends.groupBy("node").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                    F.sum("i").cast("bigint").alias("in_degree"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each distinct directed (from, to) pair with its multiplicity and first line."""
    return edges.groupBy("from", "to").agg(F.count(F.lit(1)).alias("multiplicity"),
                                           F.min("line_id").alias("first_line_id"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b with edges in both directions and the count each way.

    Each directed pair is first reduced to one row, then the two directions
    meet in one grouping on the ordered pair; no self-join is needed.
    """
    d = edges.where(F.col("from") != F.col("to")).groupBy("from", "to").agg(F.count(F.lit(1)).alias("n"))
    a = F.least("from", "to")
    b = F.greatest("from", "to")
    return (d.select(a.alias("node_a"), b.alias("node_b"),
                     F.when(F.col("from") < F.col("to"), F.col("n")).otherwise(F.lit(0)).alias("ab"),
                     F.when(F.col("from") > F.col("to"), F.col("n")).otherwise(F.lit(0)).alias("ba"))
            .groupBy("node_a", "node_b")
            .agg(F.sum("ab").cast("bigint").alias("ab_edges"), F.sum("ba").cast("bigint").alias("ba_edges"))
            .where((F.col("ab_edges") > 0) & (F.col("ba_edges") > 0)))


def edge_graph_components(edges: DataFrame) -> DataFrame:
    """Weakly connected components: (node, component, component_size)."""
    comps = connected_components(edges.select(F.col("from").alias("src"), F.col("to").alias("dst"))).checkpoint()
    # Checkpointed, so that the join can split the nodes of a large component over tasks.
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return comps.join(sizes, "component").select("node", "component", "component_size")


def user_triangles(edges: DataFrame) -> DataFrame:
    """(node, neighbours, triangles, clustering) for every node; direction, repeats and self-loops don't count.

    Each pair of neighbours points to the one with more neighbours. Every triangle is
    then found once, at its node with the fewest, and no node points to more than the
    square root of twice the number of pairs, however many neighbours a hub has.
    """
    pairs = (edges.where(F.col("from") != F.col("to"))
             .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct().checkpoint())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()

    def ranked(column: str) -> DataFrame:
        return degrees.select(F.col("node").alias(column), F.struct("neighbours", "node").alias(f"{column}_rank"))

    pointed = (pairs.join(ranked("a"), "a").join(ranked("b"), "b")
               .select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high")).checkpoint())
    wedges = (pointed.join(pointed.withColumnRenamed("high", "top"), "low").where(F.col("high") < F.col("top")))
    closed = wedges.join(pointed.select(F.col("low").alias("high"), F.col("high").alias("top")), ["high", "top"])
    triangles = (closed.select(F.explode(F.array("low.node", "high.node", "top.node")).alias("node"))
                 .groupBy("node").agg(F.count(F.lit(1)).alias("triangles")))
    nodes = edges.select(F.explode(F.array("from", "to")).alias("node")).distinct()
    found = nodes.join(degrees, "node", "left").join(triangles, "node", "left").na.fill(0, ["neighbours", "triangles"])
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.withColumn("clustering", F.when(possible > 0, F.col("triangles") / possible).otherwise(0.0))


def approx_distinct_nodes(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct node labels."""
    nodes = edges.select(F.explode(F.array("from", "to")).alias("node"))
    return nodes.agg(F.approx_count_distinct("node", rsd).cast("double").alias("nodes"))


def write_edges_json(edges: DataFrame, path: str) -> int:
    """Write edges as UTF-8 JSON Lines, log and return how many were written."""
    edges.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    n = edges.sparkSession.read.schema("`from` string, `to` string").json(path).count()
    log.info("%d edges written to %s", n, path)
    return n
