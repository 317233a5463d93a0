"""Connected components on DataFrames.

Uses the alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014). Each round is a
grouped minimum and a join, the number of rounds grows with the logarithm of
the component diameter, and every round's edge set is checkpointed to the
session's reliable checkpoint folder so that lineage stays short and a lost
executor only repeats the current round. The minima are checkpointed before
they are joined: the join then deals out the edges by itself, and adaptive
execution can split those of a hub node over several tasks.

Labels may be any orderable type (strings compare in code-point order); the
component of a node is the least label reachable from it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).dropDuplicates(["src", "dst"])


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = sym.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    return (sym.join(mins, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("m", "src").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    hi_lo = e.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    mins = hi_lo.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    j = hi_lo.join(mins, "hi")
    return (j.select(F.col("lo").alias("src"), F.col("m").alias("dst"))
            .unionByName(mins.select(F.col("hi").alias("src"), F.col("m").alias("dst"))))


def _is_star(e: DataFrame) -> bool:
    """True when every edge points from a node to a root that points nowhere:
    no node has two out-edges, and no node has both an out- and an in-edge.
    One aggregation, one job."""
    ends = (e.select(F.col("src").alias("n"), F.lit(1).alias("o"), F.lit(0).alias("i"))
            .unionByName(e.select(F.col("dst").alias("n"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    bad = (ends.groupBy("n").agg(F.sum("o").alias("o"), F.sum("i").alias("i"))
           .where((F.col("o") > 1) | ((F.col("o") >= 1) & (F.col("i") >= 1))))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns src, dst) and ``nodes``
    (column node). ``component`` is the least label connected to the node."""
    e = _canonical(edges.select("src", "dst"))
    while True:
        large = _canonical(_large_star(e)).persist()
        small = _canonical(_small_star(large)).persist()
        e = small.checkpoint()
        large.unpersist()
        small.unpersist()
        if _is_star(e):
            break
    all_nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    all_nodes = all_nodes.distinct()
    return (all_nodes.join(e.select(F.col("src").alias("node"), F.col("dst").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ascending ``col`` order
    (``col`` unique), computed without funnelling rows through one task.

    Rows are range-partitioned on ``col``; per-partition counts (one row per
    partition) give each partition's offset through a running sum, and a row
    number within the partition completes the position.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parted = df.repartitionByRange(n, col).withColumn("_part", F.spark_partition_id())
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(col)
    return (parted.withColumn("_r", F.row_number().over(within))
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_r") - 1).cast("int"))
            .drop("_part", "_r", "_offset"))


def running_totals(df: DataFrame, keys: list[str], order: list[str], amount: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows with equal ``keys`` that come
    earlier in ``order``, which has no ties.

    Rows are dealt out by range of keys and order, so a large group spans several
    tasks; each task adds what the group's rows in earlier ones sum up to.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.withColumn("_amount", amount).repartitionByRange(parts, *keys, *order)
            .withColumn("_part", F.spark_partition_id()).checkpoint())
    group = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    sums = rows.groupBy(*keys, "_part").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only groups that go on from one task to the next have a row here.
    carried = (sums.withColumn("_carried", F.sum("_sum").over(earlier)).where(F.col("_carried").isNotNull())
               .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_later"), "_carried"))
    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(carried, reduce(and_, group, F.col("_part") == F.col("_later")), "left")
            .withColumn(out, F.col("_within") + F.coalesce("_carried", F.lit(0)))
            .drop("_amount", "_part", "_within", "_later", "_carried", *[f"_{k}" for k in keys]))


#: Share of its rank that a node passes on along its edges.
DAMPING = 0.85
#: Greatest relative error of a rank before all are scaled to sum to one.
RANK_ERROR = 0.0004
#: Steps between two checkpoints.
RANK_STEPS = 5


def pagerank(edges: DataFrame) -> DataFrame:
    """(node, rank) for every node of ``edges`` (columns src, dst; each edge once).

    A node without edges that leave it deals its rank out evenly to all nodes. That
    and the even share of everyone's rank only add the same amount to each node, so it is
    enough to solve x(v) = 1 + DAMPING * (sum of x(u) / edges leaving u) and to scale
    the solution to sum to one.

    From x = 1 on, values only grow. If no value grew by more than a share g in a step,
    none does later; and the growth of all together shrinks by DAMPING with each
    step. So what is missing after n more steps is below g * n plus what all of them can
    still gain, and the iteration ends when that is under RANK_ERROR for some n.
    """
    leaving = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    shares = edges.join(leaving, "src").select("src", "dst", (F.lit(DAMPING) / F.col("n")).alias("share"), F.lit(0.0).alias("own"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    # A link of each node to itself adds its 1 and hands on its last value, so a step needs a single join.
    links = shares.union(nodes.select("src", "src", F.lit(0.0), F.lit(1.0))).checkpoint()
    ranks = nodes.select("src", F.lit(1.0).alias("x"))
    while True:
        for _ in range(RANK_STEPS):
            ranks = (links.join(ranks.select("src", "x"), "src").groupBy(F.col("dst").alias("src"))
                     .agg(F.sum(F.col("x") * F.col("share") + F.col("own")).alias("x"), F.sum(F.col("x") * F.col("own")).alias("before")))
        ranks = ranks.checkpoint()
        growth, gained, total = ranks.agg(F.max(F.col("x") / F.col("before") - 1), F.sum(F.col("x") - F.col("before")), F.sum("x")).first()
        if total is None or min(growth * n + gained * DAMPING ** n / (1 - DAMPING) for n in range(400)) <= RANK_ERROR:
            return ranks.select(F.col("src").alias("node"), (F.col("x") / F.lit(total)).alias("rank"))
