"""Sentiment scoring and density clustering against plain-Python brute force."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators import cluster, sentiment
from mailsift.plans import queries as q
from mailsift.sources.tables import read_table

NEG = {"no", "not", "never"}


def brute_sentiment(body, lex):
    toks = [t.lower() for t in re.findall(r"[^\W\d_]+", body or "")]
    pols, subs = [], []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if e is None or e[3]:
            continue
        p, s = e[0], e[1]
        prev = toks[i - 1] if i >= 1 else None
        pe = lex.get(prev) if prev is not None else None
        is_mod = pe is not None and pe[3]
        if is_mod:
            p, s = p * pe[2], s * pe[2]
        neg = prev in NEG or (is_mod and i >= 2 and toks[i - 2] in NEG)
        if neg:
            p = p * -0.5
        pols.append(min(1.0, max(-1.0, p)))
        subs.append(min(1.0, max(0.0, s)))
    if not pols:
        return 0.0, 0.0, 0
    sp = ss = 0.0
    for a, b in zip(pols, subs):
        sp += a
        ss += b
    return sp / len(pols), ss / len(pols), len(pols)


def lexicon_dict(rows):
    return {r["word"]: (r["polarity"], r["subjectivity"], r["intensity"], r["is_modifier"]) for r in rows}


def test_small_phrases(spark):
    # Made-up lexicon and bodies for the test.
    lex_rows = [("good", 0.5, 0.5, 1.0, False), ("great", 0.75, 0.75, 1.0, False),
                ("bad", -0.5, 0.625, 1.0, False), ("terrible", -1.0, 1.0, 1.0, False),
                ("very", 0.0, 0.3, 1.5, True), ("Good", 0.9, 0.9, 1.0, False)]
    lex = spark.createDataFrame(lex_rows, "word string, polarity double, subjectivity double, "
                                          "intensity double, is_modifier boolean")
    bodies = [(1, "good"), (2, "very good"), (3, "not good"), (4, "bad"), (5, "great but terrible"),
              (6, "nothing here"), (7, None), (8, "not very good"), (9, "GOOD, Good!"), (10, "")]
    df = spark.createDataFrame(bodies, "email_id bigint, body string")
    got = {r["email_id"]: (r["polarity"], r["subjectivity"], r["n_assessments"])
           for r in sentiment.email_sentiment(df, lex).collect()}
    assert got[1] == (0.5, 0.5, 1)
    assert got[2] == (0.75, 0.75, 1)
    assert got[3] == (-0.25, 0.5, 1)
    assert got[4] == (-0.5, 0.625, 1)
    assert got[5] == (-0.125, 0.875, 2)
    assert got[6] == (0.0, 0.0, 0)
    assert got[7] == (0.0, 0.0, 0)
    assert got[8] == (-0.375, 0.75, 1)
    # Tokens are lower-cased, and the capitalised lexicon entry never matches.
    assert got[9] == (0.5, 0.5, 2)
    assert got[10] == (0.0, 0.0, 0)


def test_email_sentiment_matches_brute_force(spark, sf001):
    lex = lexicon_dict(read_table(spark, sf001, "sentiment_lexicon").collect())
    store = read_table(spark, sf001, "email_store").select("email_id", "body").collect()
    got = {r["email_id"]: r for r in q.email_sentiment(spark, sf001).collect()}
    assert len(got) == len(store)
    for row in store:
        p, s, n = brute_sentiment(row["body"], lex)
        g = got[row["email_id"]]
        assert g["n_assessments"] == n
        assert math.isclose(g["polarity"], p, abs_tol=1e-12)
        assert math.isclose(g["subjectivity"], s, abs_tol=1e-12)


def brute_dbscan(ids, pts, eps, min_samples):
    order = np.argsort(ids)
    ids, pts = np.asarray(ids)[order], np.asarray(pts)[order]
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    counts = nb.sum(1)
    core = counts >= min_samples
    n = len(ids)
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero(nb[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    labels = comp.copy()
    for i in range(n):
        if not core[i]:
            cs = [comp[k] for k in np.nonzero(nb[i] & core)[0]]
            labels[i] = min(cs) if cs else -1
    return ({int(ids[i]): int(counts[i]) for i in range(n)},
            {int(ids[i]): (int(labels[i]), bool(core[i])) for i in range(n)})


@pytest.mark.parametrize("eps,min_samples", [(0.025, 5), (0.03, 6), (0.01, 20)])
def test_dbscan_geometry_on_embeddings(spark, sf001, eps, min_samples):
    emb = read_table(spark, sf001, "embeddings").select(
        F.col("vec_id").alias("email_id"),
        F.col("embedding")[0].cast("double").alias("polarity"),
        F.col("embedding")[1].cast("double").alias("subjectivity"))
    rows = emb.collect()
    ids = [r["email_id"] for r in rows]
    pts = [(r["polarity"], r["subjectivity"]) for r in rows]
    want_n, want_l = brute_dbscan(ids, pts, eps, min_samples)
    got_n = {r["email_id"]: r["neighbors"] for r in
             cluster.neighbor_counts(emb, eps=eps, min_samples=min_samples).collect()}
    got_l = {r["email_id"]: (r["cluster_label"], r["is_core"]) for r in
             cluster.dbscan(emb, eps=eps, min_samples=min_samples).collect()}
    assert got_n == want_n
    assert got_l == want_l


def test_dbscan_on_sentiment_points(spark, sf001):
    pts = q.email_sentiment(spark, sf001).collect()
    ids = [r["email_id"] for r in pts]
    xy = [(r["polarity"], r["subjectivity"]) for r in pts]
    want_n, want_l = brute_dbscan(ids, xy, cluster.EPS, cluster.MIN_SAMPLES)
    got_l = {r["email_id"]: (r["cluster_label"], r["is_core"]) for r in q.dbscan_sentiment(spark, sf001).collect()}
    got_n = {r["email_id"]: r["neighbors"] for r in q.eps_neighbor_counts(spark, sf001).collect()}
    assert got_n == want_n
    assert got_l == want_l


def _odd_points():
    """Made-up points for the test: a dense blob (many distinct points per
    cell), 40 copies of one location, a lattice at exactly eps spacing,
    negative coordinates and sparse noise."""
    rng = np.random.default_rng(7)
    blob = rng.normal([0.3, 0.4], 0.004, size=(1200, 2))
    dups = np.tile([[0.31, 0.405]], (40, 1))
    lattice = np.array([[0.5 + 0.01 * i, 0.8] for i in range(25)] + [[0.5, 0.8 + 0.01 * i] for i in range(1, 10)])
    neg = rng.normal([-0.2, -0.3], 0.006, size=(200, 2))
    noise = rng.uniform(-1, 1, size=(300, 2))
    return np.vstack([blob, dups, lattice, neg, noise])


@pytest.mark.parametrize("leaf_points", [1, 32])
def test_dbscan_dense_cells_match_brute_force(spark, leaf_points):
    xy = _odd_points()
    ids = list(range(1000, 1000 + len(xy)))
    emb = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in zip(ids, xy)],
                                "email_id long, polarity double, subjectivity double").repartition(5)
    want_n, want_l = brute_dbscan(ids, xy, 0.01, 6)
    got_n = {r["email_id"]: r["neighbors"] for r in
             cluster.neighbor_counts(emb, eps=0.01, min_samples=6, leaf_points=leaf_points).collect()}
    got_l = {r["email_id"]: (r["cluster_label"], r["is_core"]) for r in
             cluster.dbscan(emb, eps=0.01, min_samples=6, leaf_points=leaf_points).collect()}
    assert got_n == want_n
    assert got_l == want_l
    assert len({lab for lab, _ in want_l.values()}) >= 3


def test_labels_do_not_depend_on_partitioning(spark, sf001):
    pts = q.email_sentiment(spark, sf001)
    a = {tuple(r) for r in cluster.dbscan(pts.repartition(1)).collect()}
    b = {tuple(r) for r in cluster.dbscan(pts.repartition(13, "email_id")).collect()}
    assert a == b


def test_centroids_and_exemplars(spark, sf001):
    pts = {r["email_id"]: (r["polarity"], r["subjectivity"]) for r in q.email_sentiment(spark, sf001).collect()}
    labels = {r["email_id"]: r["cluster_label"] for r in q.dbscan_sentiment(spark, sf001).collect()}
    members = {}
    for i, lab in labels.items():
        if lab != -1:
            members.setdefault(lab, []).append(i)
    cents = {r["cluster_label"]: r for r in q.cluster_centroids(spark, sf001).collect()}
    ex = {r["cluster_label"]: r for r in q.cluster_exemplars(spark, sf001).collect()}
    assert set(cents) == set(members) == set(ex)
    for lab, ids in members.items():
        cx = sum(pts[i][0] for i in ids) / len(ids)
        cy = sum(pts[i][1] for i in ids) / len(ids)
        assert cents[lab]["members"] == len(ids)
        assert math.isclose(cents[lab]["polarity"], cx, abs_tol=1e-9)
        best = min(ids, key=lambda i: (round(math.hypot(pts[i][0] - cx, pts[i][1] - cy), 12), i))
        assert ex[lab]["email_id"] == best


def test_minmax_and_grid(spark, sf001):
    scaled = q.sentiment_minmax(spark, sf001).collect()
    assert all(0.0 <= r["polarity_scaled"] <= 1.0 and 0.0 <= r["subjectivity_scaled"] <= 1.0 for r in scaled)
    grid = q.sentiment_grid(spark, sf001).collect()
    assert sum(r["count"] for r in grid) == len(scaled)
    assert all(0 <= r["x_bin"] <= 9 and 0 <= r["y_bin"] <= 9 for r in grid)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 0.5, 0.1), (2, 0.5, 0.3)], "email_id bigint, polarity double, subjectivity double")
    got = {r["email_id"]: (r["polarity_scaled"], r["subjectivity_scaled"])
           for r in sentiment.minmax_scale(df).collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, 1.0)}
