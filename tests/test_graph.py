"""Connected components and distributed ranking on made-up graphs."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from mailsift.operators.edges import user_triangles
from mailsift.operators.graph import connected_components, dense_index, pagerank, running_totals


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_long_chain_and_stars(spark):
    rnd = random.Random(7)
    chain = [(i, i + 1) for i in range(0, 300)]
    rnd.shuffle(chain)
    star = [(1000, 1000 + k) for k in range(1, 50)]
    loops = [(2000, 2000)]
    edges = chain + star + loops + [(5000, 4000), (4000, 5000)]
    nodes = {n for e in edges for n in e} | {9999}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in
           connected_components(df, spark.createDataFrame([(9999,)], "node bigint")).collect()}
    assert got == brute_components(edges, nodes)


def test_string_labels_use_code_point_order(spark):
    edges = [("userb", "usera"), ("user007", "user7"), ("user7", "userZ")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got["userb"] == "usera" and got["userZ"] == "user007"


def test_dense_index(spark):
    ids = list(range(0, 5000, 7))
    random.Random(3).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "c bigint").repartition(5)
    got = {r["c"]: r["i"] for r in dense_index(df, "c", "i").collect()}
    assert got == {c: k for k, c in enumerate(sorted(ids))}


def test_triangles_equal_a_plain_count(spark):
    rng = random.Random(2)
    edges = [(f"u{rng.randint(0, 25)}", f"u{rng.randint(0, 25)}") for _ in range(150)] + [("hub", f"u{k}") for k in range(26)]
    edges += [("lone", "lone"), ("x", "y"), ("y", "x"), ("x", "y")]
    near = {n: {b for a, b in edges if a == n} | {a for a, b in edges if b == n} for e in edges for n in e}
    expected = set()
    for n, others in near.items():
        others.discard(n)
        k, t = len(others), sum(b in near[a] for a, b in combinations(sorted(others), 2))
        expected.add((n, k, t, t / (k * (k - 1) / 2) if k > 1 else 0.0))
    assert {tuple(r) for r in user_triangles(spark.createDataFrame(edges, "`from` string, `to` string")).collect()} == expected


def test_running_totals_of_a_group_that_spans_tasks(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), k, rng.randint(0, 3)) for k in range(2000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k int, n int").repartition(6)
    sums, expected = {}, {}
    for g, k, n in sorted(rows, key=lambda r: r[1]):
        expected[k] = sums.get(g, 0)
        sums[g] = expected[k] + n
    assert {r.k: r.total for r in running_totals(df, ["g"], ["k"], F.col("n"), "total").collect()} == expected


def test_ranks_solve_their_equations(spark):
    rng = random.Random(6)
    edges = {(rng.randint(0, 30), rng.randint(0, 60)) for _ in range(150)} | {(k, k + 1) for k in range(100, 130)} | {(7, 7), (200, 200)}
    nodes = {n for e in edges for n in e}
    leaving = {n: [b for a, b in edges if a == n] for n in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(400):
        even = (0.15 + 0.85 * sum(rank[n] for n in nodes if not leaving[n])) / len(nodes)
        new = dict.fromkeys(nodes, even)
        for a, b in edges:
            new[b] += 0.85 * rank[a] / len(leaving[a])
        rank = new
    got = {r.node: r["rank"] for r in pagerank(spark.createDataFrame(list(edges), "src int, dst int")).collect()}
    assert got.keys() == nodes and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] / rank[n] - 1) < 0.001 for n in nodes)
    assert pagerank(spark.createDataFrame([], "src int, dst int")).count() == 0
