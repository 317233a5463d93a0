"""Trust and distrust that spread along links between hosts."""

from __future__ import annotations

import numpy as np
import pytest

from mailsift.llm import hosts

RULES = [("bad.test/", "block"), ("good.test/", "allow"), ("mixed.test/ads/", "block"), ("spam.co.uk/", "block")]


def judged(spark, pages):
    rows = spark.createDataFrame([(*p, "clash", "clash") for p in pages], "url string, html string, verdict string, score string")
    return {r["url"]: r["verdict"] for r in hosts.judge_urls(rows, RULES).collect()}


def linking(*targets):
    return "".join(f'<a class="x" href="https://{t}/p">x</a>' for t in targets)


def test_only_links_spread_distrust(spark):
    got = judged(spark, [("https://spam.co.uk/", ""), ("https://hospital.co.uk/", ""), ("https://mixed.test/ads/1", ""),
                         ("https://mixed.test/news", ""), ("https://friend.mixed.test/", linking("mixed.test"))])
    assert got == {"https://spam.co.uk/": "block", "https://hospital.co.uk/": "allow", "https://mixed.test/ads/1": "block",
                   "https://mixed.test/news": "allow", "https://friend.mixed.test/": "allow"}


def test_distance_does_not_end_distrust(spark):
    chain = [f"h{k}.test" for k in range(20)]
    pages = [(f"https://{a}/", linking(b)) for a, b in zip(chain, [*chain[1:], "bad.test"])]
    got = judged(spark, [*pages, *pages, ("https://bad.test/", None), ("https://apart.test/", linking("good.test"))])
    assert {u for u, v in got.items() if v == "allow"} == {"https://apart.test/"}


@pytest.mark.parametrize("seeds", [["h0"], ["h1", "h5"]])
def test_scores_equal_a_plain_pagerank(spark, seeds):
    rng = np.random.default_rng(3)
    links = {(f"h{a}", f"h{b}") for a, b in rng.integers(0, 12, (25, 2)).tolist() if a != b}
    scores = hosts.spread_trust(spark.createDataFrame(sorted(links), "src string, dst string"),
                                spark.createDataFrame([(h, k) for h in seeds for k in ("trust", "distrust")], "host string, kind string"),
                                tolerance=1e-9)
    got = {(r["kind"], r["host"]): r["score"] for r in scores.collect()}
    names = [f"h{k}" for k in range(12)]
    restart = np.array([(h in seeds) / len(seeds) for h in names])
    for kind, edges in (("trust", links), ("distrust", {(b, a) for a, b in links})):
        out = [[names.index(b) for a, b in edges if a == h] for h in names]
        rank = restart
        for _ in range(300):
            new = 0.15 * restart
            for k, targets in enumerate(out):
                new = new + (0.85 * rank[k] * restart if not targets else 0.85 * rank[k] * np.bincount(targets, minlength=12) / len(targets))
            rank = new
        for k, h in enumerate(names):
            assert got.get((kind, h), 0.0) == pytest.approx(rank[k], abs=1e-6)
