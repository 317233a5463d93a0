"""Density-based clustering (DBSCAN, Ester et al. 1996) of 2-D points on Spark.

Definitions: a point is *core* when at least ``min_samples`` points, itself
and coincident points included, lie within Euclidean distance ``eps``
(inclusive). Core points within ``eps`` of each other are linked; clusters are
the connected components of core points. A non-core point within ``eps`` of a
core point is a border member of that core's cluster (the lowest label when
several qualify); every other point is noise (-1). Clusters are numbered from
0 in ascending order of their smallest core ``email_id``.

Execution plan (a grid variant of DBSCAN in the spirit of Gunawan 2013 and
Gan & Tao 2015, expressed as joins and aggregations):
  1. coincident points collapse into one weighted point (sentiment scores pile
     up on a few exact values, e.g. (0, 0) for mail with no scored word);
  2. the plane is cut into cells of side eps/2, whose diagonal is below eps,
     so all points of one cell are neighbours of each other. A cell holding
     ``min_samples`` points makes all of them core without any counting, and
     all core points of one cell belong to one cluster;
  3. range queries ("which targets lie within eps of this point") are answered
     on a quadtree of those cells: a cell whose bounding box lies wholly inside
     the eps disc contributes its weight at once, a cell wholly outside is
     dropped, and only cells that straddle the circle are split into four,
     until they hold few enough points to compare one by one. The work per
     point follows the circle's perimeter instead of the disc's area, so a
     dense cell no longer costs time quadratic in its points;
  4. clusters are connected components over cells (linked when some pair of
     their core points is within eps), not over points.

Bounding boxes come from the points themselves, so the inside/outside tests
are exact in floating point: if the farthest corner of a box is within eps,
every point in it is, as computed by the same distance formula.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.graph import connected_components, dense_index

EPS = 0.01
MIN_SAMPLES = 20

# A straddling cell holding at most this many distinct points is compared
# point by point instead of being split further.
LEAF_POINTS = 32
# Depth of the quadtree under each eps/2 cell (finest side eps / 2**17).
LEVELS = 16

# Offsets (dx, dy) of the eps/2 cells that can hold a point within eps of a
# point in cell (0, 0): the gap between the cells, (|d| - 1) cells along each
# axis, is at most two cells (= eps).
OFFSETS = [(dx, dy) for dx in range(-3, 4) for dy in range(-3, 4)
           if max(abs(dx) - 1, 0) ** 2 + max(abs(dy) - 1, 0) ** 2 <= 4]


def _offsets_col(offsets) -> F.Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])


def _distinct_points(points: DataFrame, x: str, y: str, eps: float) -> DataFrame:
    """One row per distinct location: pid (least email_id), x, y, weight w, the
    finest quadtree cell (fx, fy) and the eps/2 cell (c0x, c0y)."""
    fine = eps / 2 / (1 << LEVELS)
    return (points.groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
            .agg(F.count(F.lit(1)).alias("w"), F.min("email_id").alias("pid"))
            .withColumn("fx", F.floor(F.col("x") / F.lit(fine)))
            .withColumn("fy", F.floor(F.col("y") / F.lit(fine)))
            .withColumn("c0x", F.shiftright("fx", LEVELS))
            .withColumn("c0y", F.shiftright("fy", LEVELS)))


def _at_level(targets: DataFrame, level: int) -> DataFrame:
    return (targets.withColumn("cx", F.shiftright("fx", LEVELS - level))
            .withColumn("cy", F.shiftright("fy", LEVELS - level)))


def _cells(targets: DataFrame, level: int) -> DataFrame:
    """Per non-empty cell of ``level``: total weight, distinct points, bounding box."""
    return (_at_level(targets, level).groupBy("cx", "cy")
            .agg(F.sum("w").alias("cw"), F.count(F.lit(1)).alias("cn"),
                 F.min("x").alias("x0"), F.max("x").alias("x1"),
                 F.min("y").alias("y0"), F.max("y").alias("y1")))


def _box_distances(px: F.Column, py: F.Column):
    """(nearest, farthest) distance from (px, py) to the box (x0..x1, y0..y1)."""
    gx = F.greatest(F.col("x0") - px, px - F.col("x1"), F.lit(0.0))
    gy = F.greatest(F.col("y0") - py, py - F.col("y1"), F.lit(0.0))
    fx = F.greatest(F.abs(px - F.col("x0")), F.abs(px - F.col("x1")))
    fy = F.greatest(F.abs(py - F.col("y0")), F.abs(py - F.col("y1")))
    return F.sqrt(gx * gx + gy * gy), F.sqrt(fx * fx + fy * fy)


def _distance(ax: str, ay: str, bx: str, by: str) -> F.Column:
    dx, dy = F.col(ax) - F.col(bx), F.col(ay) - F.col(by)
    return F.sqrt(dx * dx + dy * dy)


def contacts(probes: DataFrame, targets: DataFrame, eps: float,
             leaf_points: int = LEAF_POINTS) -> DataFrame:
    """Targets within eps of query points, as weighted groups.

    ``probes``: (qid, x, y, cx, cy), one row per query point and eps/2 cell to
    search. ``targets``: output of ``_distinct_points`` (or a subset of it).
    Returns (qid, c0x, c0y, w): each row stands for a set of targets, all
    within eps of the query and all in eps/2 cell (c0x, c0y), of total weight
    w; the sets of one query are disjoint and together hold every target within
    eps that lies in a probed cell.
    """
    found = []
    frontier = probes.select("qid", "x", "y", "cx", "cy")
    sub = targets
    for level in range(LEVELS + 1):
        near, far = _box_distances(F.col("x"), F.col("y"))
        cells = _cells(sub, level)
        # When no cell of this level holds more than leaf_points targets, this
        # is the last level: every straddling cell is compared point by point.
        last = level == LEVELS or cells.where(F.col("cn") > leaf_points).isEmpty()
        hit = (frontier.join(cells, ["cx", "cy"])
               .where(near <= F.lit(eps))
               .select("qid", "x", "y", "cx", "cy", "cw", "cn", (far <= F.lit(eps)).alias("inside")))
        hit = hit.checkpoint()
        found.append(hit.where("inside").select(
            "qid", F.shiftright("cx", level).alias("c0x"), F.shiftright("cy", level).alias("c0y"),
            F.col("cw").alias("w")))
        straddle = hit.where(~F.col("inside"))
        leaves = straddle if last else straddle.where(F.col("cn") <= leaf_points)
        # Straddling cells with few points: compare the points one by one.
        pts = _at_level(sub, level).select("cx", "cy", F.col("x").alias("tx"), F.col("y").alias("ty"), "w")
        found.append(leaves.select("qid", "x", "y", "cx", "cy").join(pts, ["cx", "cy"])
                     .where(_distance("x", "y", "tx", "ty") <= F.lit(eps))
                     .select("qid", F.shiftright("cx", level).alias("c0x"),
                             F.shiftright("cy", level).alias("c0y"), "w"))
        if last:
            break
        split = straddle.where(F.col("cn") > leaf_points).select("qid", "x", "y", "cx", "cy")
        if split.isEmpty():
            break
        quads = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)])
        frontier = (split.select("qid", "x", "y", "cx", "cy", F.explode(quads).alias("q"))
                    .select("qid", "x", "y", (F.col("cx") * 2 + F.col("q.i")).alias("cx"),
                            (F.col("cy") * 2 + F.col("q.j")).alias("cy")))
        # Only targets under a cell that is split take part in the next level.
        parents = split.select("cx", "cy").distinct()
        sub = (_at_level(sub, level).join(parents, ["cx", "cy"], "left_semi")
               .drop("cx", "cy").checkpoint())
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out


def _probe_all(queries: DataFrame, offsets=OFFSETS) -> DataFrame:
    """(qid, x, y, cx, cy) for every query point and every eps/2 cell around it."""
    return (queries.select("qid", "x", "y", "c0x", "c0y", F.explode(_offsets_col(offsets)).alias("o"))
            .select("qid", "x", "y", (F.col("c0x") + F.col("o.dx")).alias("cx"),
                    (F.col("c0y") + F.col("o.dy")).alias("cy")))


def neighbor_counts(points: DataFrame, x: str = "polarity", y: str = "subjectivity",
                    eps: float = EPS, min_samples: int = MIN_SAMPLES,
                    leaf_points: int = LEAF_POINTS) -> DataFrame:
    """(email_id, neighbors, is_core) for every point."""
    pts = _distinct_points(points, x, y, eps).checkpoint()
    queries = pts.select(F.col("pid").alias("qid"), "x", "y", "c0x", "c0y")
    counts = (contacts(_probe_all(queries), pts, eps, leaf_points)
              .groupBy(F.col("qid").alias("pid")).agg(F.sum("w").alias("neighbors")))
    per_point = pts.join(counts, "pid").select("x", "y", "neighbors")
    return (points.select("email_id", F.col(x).alias("x"), F.col(y).alias("y"))
            .join(per_point, ["x", "y"])
            .select("email_id", F.col("neighbors").cast("bigint"),
                    (F.col("neighbors") >= min_samples).alias("is_core")))


def _cell_pair_distances():
    """(nearest, farthest) distance between the boxes a_* and b_* of two cells."""
    gx = F.greatest(F.col("b_x0") - F.col("a_x1"), F.col("a_x0") - F.col("b_x1"), F.lit(0.0))
    gy = F.greatest(F.col("b_y0") - F.col("a_y1"), F.col("a_y0") - F.col("b_y1"), F.lit(0.0))
    fx = F.greatest(F.abs(F.col("a_x1") - F.col("b_x0")), F.abs(F.col("b_x1") - F.col("a_x0")))
    fy = F.greatest(F.abs(F.col("a_y1") - F.col("b_y0")), F.abs(F.col("b_y1") - F.col("a_y0")))
    return F.sqrt(gx * gx + gy * gy), F.sqrt(fx * fx + fy * fy)


def _core_flags(pts: DataFrame, eps: float, min_samples: int, leaf_points: int) -> DataFrame:
    """``pts`` with is_core. Points of a cell holding min_samples points are core
    outright; only points of the other cells are counted."""
    dense = (_cells(pts, 0).where(F.col("cw") >= min_samples)
             .select(F.col("cx").alias("c0x"), F.col("cy").alias("c0y"), F.lit(True).alias("_dense")))
    sparse = (pts.join(dense, ["c0x", "c0y"], "left_anti")
              .select(F.col("pid").alias("qid"), "x", "y", "c0x", "c0y"))
    counted = (contacts(_probe_all(sparse), pts, eps, leaf_points)
               .groupBy("qid").agg(F.sum("w").alias("n"))
               .where(F.col("n") >= min_samples)
               .select(F.col("qid").alias("pid"), F.lit(True).alias("_counted")))
    return (pts.join(dense, ["c0x", "c0y"], "left").join(counted, "pid", "left")
            .withColumn("is_core", F.coalesce("_dense", "_counted", F.lit(False)))
            .drop("_dense", "_counted"))


def _cell_links(core: DataFrame, core_cells: DataFrame, eps: float, leaf_points: int) -> DataFrame:
    """(src, dst) node pairs of eps/2 cells that hold core points within eps of each other."""
    a = core_cells.select(*[F.col(c).alias("a_" + c) for c in core_cells.columns])
    b = core_cells.select(*[F.col(c).alias("b_" + c) for c in core_cells.columns])
    half = [o for o in OFFSETS if o > (0, 0)]
    near, far = _cell_pair_distances()
    pairs = (a.select("*", F.explode(_offsets_col(half)).alias("o"))
             .withColumn("b_c0x", F.col("a_c0x") + F.col("o.dx"))
             .withColumn("b_c0y", F.col("a_c0y") + F.col("o.dy"))
             .join(b, ["b_c0x", "b_c0y"])
             .where(near <= F.lit(eps))
             .select("a_c0x", "a_c0y", "a_node", "b_c0x", "b_c0y", "b_node",
                     (far <= F.lit(eps)).alias("sure"))
             .persist())
    sure = pairs.where("sure").select(F.col("a_node").alias("src"), F.col("b_node").alias("dst"))
    # Boxes that neither surely meet nor surely miss: ask, for each core point of
    # cell a, whether a core point of cell b lies within eps (qid = a's node).
    probes = (core.select("x", "y", F.col("c0x").alias("a_c0x"), F.col("c0y").alias("a_c0y"))
              .join(pairs.where(~F.col("sure")), ["a_c0x", "a_c0y"])
              .select(F.col("a_node").alias("qid"), "x", "y",
                      F.col("b_c0x").alias("cx"), F.col("b_c0y").alias("cy")))
    found = (contacts(probes, core, eps, leaf_points).select("qid", "c0x", "c0y").distinct()
             .join(core_cells, ["c0x", "c0y"])
             .select(F.col("qid").alias("src"), F.col("node").alias("dst")))
    return sure.unionByName(found)


def dbscan(points: DataFrame, x: str = "polarity", y: str = "subjectivity",
           eps: float = EPS, min_samples: int = MIN_SAMPLES,
           leaf_points: int = LEAF_POINTS) -> DataFrame:
    """(email_id, cluster_label, is_core) for every point of ``points``
    (columns email_id, x, y)."""
    # Checkpoints cut the lineage back to the scores: later steps plan against
    # small stored tables instead of the whole scoring projection.
    pts = _distinct_points(points, x, y, eps).checkpoint()
    flagged = _core_flags(pts, eps, min_samples, leaf_points).checkpoint()
    core = flagged.where("is_core")
    # One node per eps/2 cell with core points, named by its least core pid.
    core_cells = (core.groupBy("c0x", "c0y")
                  .agg(F.min("pid").alias("node"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                       F.min("y").alias("y0"), F.max("y").alias("y1"))
                  .persist())
    links = _cell_links(core, core_cells, eps, leaf_points)
    comps = connected_components(links, core_cells.select("node"))
    # Clusters are numbered by their least core email_id, which is the
    # component root (the least node, itself the least pid of its cell).
    labels = dense_index(comps.select("component").distinct(), "component", "cluster_label")
    cell_labels = (core_cells.select("c0x", "c0y", "node")
                   .join(comps.join(labels, "component"), "node")
                   .select("c0x", "c0y", "cluster_label").persist())
    noncore = (flagged.where(~F.col("is_core"))
               .select(F.col("pid").alias("qid"), "x", "y", "c0x", "c0y"))
    border = (contacts(_probe_all(noncore), core, eps, leaf_points)
              .select("qid", "c0x", "c0y").distinct()
              .join(cell_labels, ["c0x", "c0y"])
              .groupBy(F.col("qid").alias("pid")).agg(F.min("cluster_label").alias("border_label")))
    point_labels = (flagged.select("pid", "x", "y", "c0x", "c0y", "is_core")
                    .join(cell_labels.withColumnRenamed("cluster_label", "core_label"), ["c0x", "c0y"], "left")
                    .join(border, "pid", "left")
                    .select("x", "y", "is_core",
                            F.when(F.col("is_core"), F.col("core_label"))
                            .otherwise(F.coalesce("border_label", F.lit(-1))).alias("cluster_label")))
    return (points.select("email_id", F.col(x).alias("x"), F.col(y).alias("y"))
            .join(point_labels, ["x", "y"])
            .select("email_id", F.col("cluster_label").cast("int"), "is_core"))


def cluster_centroids(labelled: DataFrame, x: str = "polarity", y: str = "subjectivity") -> DataFrame:
    """Mean point and member count of each cluster; noise (-1) gives no row."""
    return (labelled.where(F.col("cluster_label") != -1).groupBy("cluster_label")
            .agg(F.avg(x).alias(x), F.avg(y).alias(y), F.count(F.lit(1)).alias("members")))


def cluster_exemplars(labelled: DataFrame, x: str = "polarity", y: str = "subjectivity") -> DataFrame:
    """Each cluster's member nearest its centroid (smallest email_id on a tie),
    as (cluster_label, email_id, distance).

    The arg-min is a ``min`` over (distance, email_id) structs, which Spark
    aggregates partially in every task, so a very large cluster is never held
    by one task.
    """
    cents = cluster_centroids(labelled, x, y).select(
        "cluster_label", F.col(x).alias("_cx"), F.col(y).alias("_cy"))
    dist = F.sqrt((F.col(x) - F.col("_cx")) ** 2 + (F.col(y) - F.col("_cy")) ** 2)
    best = (labelled.join(cents, "cluster_label")
            .groupBy("cluster_label")
            .agg(F.min(F.struct(dist.alias("distance"), F.col("email_id"))).alias("b")))
    return best.select("cluster_label", "b.email_id", "b.distance")
