"""Jobs that write: batch ingest reruns, the ingest stream across a restart,
report files round-tripping, edge JSON output, and the approximate queries."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from mailsift.functions.columns import parse_mail_date
from mailsift.operators import edges, ingest, stats
from mailsift.plans import queries as q
from mailsift.plans.ingest_job import run_ingest
from mailsift.plans.reports import email_report, read_csv, write_csv
from mailsift.sources.stores import read_store
from mailsift.sources.tables import many_files_a_task, read_json_shards, read_table, shard_rows


def _write_shards(spark, base, folder, n_files=None, rows_per_file=None):
    """Write the raw_emails table as JSON-array shard files named by source_file
    (cut into numbered pieces of ``rows_per_file`` rows when given)."""
    os.makedirs(folder, exist_ok=True)
    raw = read_table(spark, base, "raw_emails").orderBy("email_id").collect()
    by_file = {}
    for r in raw:
        d = r.asDict(recursive=True)
        by_file.setdefault(d.pop("source_file"), []).append(d)
    if rows_per_file:
        pieces = {}
        for name, rows in by_file.items():
            for k in range(0, len(rows), rows_per_file):
                pieces[f"{name}.{k // rows_per_file:04d}"] = rows[k:k + rows_per_file]
        by_file = pieces
    names = sorted(by_file)[:n_files] if n_files else sorted(by_file)
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            json.dump(by_file[name], fh, ensure_ascii=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return names


def test_batch_ingest_rerun_appends_nothing(spark, sf0001, scratch):
    shards = os.path.join(scratch, "shards")
    _write_shards(spark, sf0001, shards)
    store = os.path.join(scratch, "store")
    read_table(spark, sf0001, "email_store").write.parquet(store)
    raw = read_json_shards(spark, shards)
    first = run_ingest(raw, store, os.path.join(scratch, "run1"))
    expected = {r["email_id"]: r["outcome"] for r in
                q.ingest_email_shards(spark, sf0001).collect()}
    assert {r["email_id"]: r["outcome"] for r in first.collect()} == expected
    n_after_first = spark.read.parquet(store).count()
    second = run_ingest(read_json_shards(spark, shards), store, os.path.join(scratch, "run2"))
    assert spark.read.parquet(store).count() == n_after_first
    assert second.where(F.col("outcome") == "accepted").count() == 0
    assert spark.read.parquet(os.path.join(scratch, "run1", "rejects")).count() == sum(
        1 for v in expected.values() if v not in ("accepted", "duplicate"))


def test_report_csv_keeps_values(spark, scratch):
    # Made-up bodies with newlines, quotes and trailing spaces.
    df = spark.createDataFrame([("a\nb ", 'say "hi"'), (" lead", "tail  ")], "x string, y string")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, "x string, y string").collect()
    assert sorted(tuple(r) for r in back) == sorted([("a\nb ", 'say "hi"'), (" lead", "tail  ")])
    # Empty strings are written quoted, so they stay distinct from NULL in the file.
    path2 = os.path.join(scratch, "csv2")
    write_csv(spark.createDataFrame([("", None)], "x string, y string").coalesce(1), path2)
    text = "".join(open(os.path.join(path2, f), encoding="utf-8").read()
                   for f in os.listdir(path2) if f.endswith(".csv"))
    assert text == 'x,y\n"",\n'


def test_email_report_writes_files(spark, sf0001, scratch):
    store = read_table(spark, sf0001, "email_store")
    out = os.path.join(scratch, "report")
    figures = email_report(store, out).collect()[0]
    assert figures["total_emails"] == q.sample_bernoulli(spark, sf0001).count()
    for name in ["sender_counts", "top_words", "word_counts", "sender_attach_stats"]:
        assert os.path.isdir(os.path.join(out, name))
    wc = read_csv(spark, os.path.join(out, "word_counts"), "word_count int")
    assert wc.count() == figures["total_emails"]


def test_empty_summary(spark):
    empty = spark.createDataFrame([], "email_id bigint, body string, attachments array<string>")
    r = stats.email_summary(empty).collect()[0]
    assert r["total_emails"] == 0 and r["avg_attach"] is None and r["attachment_mode"] is None


def test_edge_json_round_trip(spark, sf0001, scratch):
    e = q.convert_edge_list(spark, sf0001)
    n = edges.write_edges_json(e, os.path.join(scratch, "edges"))
    assert n == e.count()


def test_edge_line_cases(spark):
    # Made-up edge-list lines covering the parsing rules.
    lines = ["0\t1", "  007   x ", "5 5", "1 #2", "  # note", "1 2 # note", "1", "", "3 4\r"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = {r["line_id"]: (r["from"], r["to"]) for r in edges.convert_edge_list(df).collect()}
    assert got == {0: ("user0", "user1"), 1: ("user007", "userx"), 2: ("user5", "user5"),
                   3: ("user1", "user#2"), 8: ("user3", "user4")}


def test_approximate_queries(spark, sf001):
    store = read_table(spark, sf001, "email_store")
    exact_senders = store.select("from").distinct().count()
    est = q.approx_distinct_senders(spark, sf001).collect()[0]["senders"]
    assert abs(est - exact_senders) <= 0.05 * exact_senders
    exact_pairs = q.contact_pairs(spark, sf001).count()
    est = q.approx_distinct_contacts(spark, sf001).collect()[0]["pairs"]
    assert abs(est - exact_pairs) <= 0.05 * exact_pairs
    e = q.convert_edge_list(spark, sf001)
    exact_nodes = e.select(F.explode(F.array("from", "to"))).distinct().count()
    est = q.approx_distinct_nodes(spark, sf001).collect()[0]["nodes"]
    assert abs(est - exact_nodes) <= 0.05 * exact_nodes
    ind = q.message_indicators(spark, sf001)
    exact = {r["type"]: r["n"] for r in ind.groupBy("type").agg(F.count_distinct("value").alias("n")).collect()}
    for r in q.approx_distinct_indicators(spark, sf001).collect():
        assert abs(r["values"] - exact[r["type"]]) <= 0.05 * exact[r["type"]]


def test_percentiles_are_valid_ranks(spark, sf001):
    wc = sorted(r["word_count"] for r in q.word_counts(spark, sf001).collect())
    n = len(wc)
    prev = None
    for r in q.approx_word_count_percentiles(spark, sf001).orderBy("p").collect():
        v, p = r["word_count"], r["p"]
        assert v in wc
        lo, hi = sum(1 for x in wc if x < v), sum(1 for x in wc if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
        assert prev is None or v >= prev
        prev = v


def test_approx_top_words_bounds(spark, sf001):
    tokens = [w for r in q.subject_tokens(spark, sf001).collect() for w in r["filtered_words"]]
    total = len(tokens)
    counts = {}
    for w in tokens:
        counts[w] = counts.get(w, 0) + 1
    tenth = sorted(counts.values(), reverse=True)[9]
    got = q.approx_top_subject_words(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["count"] - counts[r["word"]]) <= 0.001 * total
        assert counts[r["word"]] >= tenth - 0.002 * total
    returned = {r["word"] for r in got}
    assert all(w in returned for w, c in counts.items() if c > tenth + 0.002 * total)


def test_sample_exact_size(spark, sf001):
    n = read_table(spark, sf001, "email_store").count()
    assert q.sample_exact(spark, sf001).count() == int(n * 0.3333)


def test_late_arrivals_cross_blocks(spark, sf001):
    outcomes = ingest.ingest_outcomes(read_table(spark, sf001, "raw_emails"), read_table(spark, sf001, "email_store"))
    dated = outcomes.select("email_id", "source_file", "outcome", parse_mail_date(F.col("date")).alias("d")).where("d is not null")
    latest, late = None, set()
    for r in dated.orderBy("email_id").collect():
        if latest and (latest - r["d"]).total_seconds() > 86400:
            late.add((r["email_id"], r["source_file"], r["d"], latest, int((latest - r["d"]).total_seconds())))
        if r["outcome"] == "accepted":
            latest = max(latest or r["d"], r["d"])
    assert late
    for block_ids in (1 << 20, 97):
        assert {tuple(r) for r in ingest.late_arrivals(outcomes, block_ids=block_ids).collect()} == late


def test_components_cross_check(spark, sf001):
    comps = {r["node"]: r["component"] for r in q.edge_graph_components(spark, sf001).collect()}
    for r in q.convert_edge_list(spark, sf001).collect():
        assert comps[r["from"]] == comps[r["to"]]
    assert all(c <= n for n, c in comps.items())


def test_timing_budget(spark, sf0001):
    t = time.time()
    q.clean_top_senders(spark, sf0001).collect()
    assert time.time() - t < 120


def test_edge_files_job(spark, scratch):
    # Made-up edge-list file.
    src = os.path.join(scratch, "edges.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("# header\n0\t1\n  007 3 \n\n1 2 # note\n5 5\r\n")
    n = edges.convert_edge_files(spark, src, os.path.join(scratch, "out"))
    assert n == 3
    back = {tuple(r) for r in spark.read.json(os.path.join(scratch, "out")).select("from", "to").collect()}
    assert back == {("user0", "user1"), ("user007", "user3"), ("user5", "user5")}


def test_truncated_shard_is_reported(spark, scratch):
    # Made-up shards: one good, one truncated mid-array.
    good = [{"email_id": 1, "from": "A <a@x.example>", "to": "B <b@y.example>",
             "date": "2024-01-02", "body": "hi"}]
    with open(os.path.join(scratch, "good.json"), "w", encoding="utf-8") as fh:
        json.dump(good, fh)
    with open(os.path.join(scratch, "bad.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"email_id": 2, "from": "A <a@x.example>", "to": "B <b@y.ex')
    raw = read_json_shards(spark, [os.path.join(scratch, "good.json"), os.path.join(scratch, "bad.json")])
    store = spark.createDataFrame([], "`from` string, `to` string, `date` string")
    got = {(r["source_file"], r["outcome"]) for r in ingest.ingest_email_shards(raw, store).collect()}
    assert got == {("good.json", "accepted"), ("bad.json", "corrupt_file")}


# Emails made up for the tests below.
def _email(sender, date="2024-01-02", **more):
    return {"from": f"<{sender}@x.example>", "to": "<b@y.example>", "date": date, "subject": None, "body": "Hello", **more}


STORE_SCHEMA = ("email_id bigint, `from` string, `to` string, `date` string, subject string, body string, "
                "attachments array<string>, stored_at timestamp")


def test_files_without_ids_are_stored_once_with_all_fields(spark, scratch):
    store = os.path.join(scratch, "store")
    spark.createDataFrame([(70, "<old@x.example>", "<b@y.example>", "2024-01-02", None, "Hi", None, None)],
                          STORE_SCHEMA).write.parquet(store)
    files = [
        ("a.json", [_email("new", thread_id="t1", priority=3, labels=["x", "x"], system="mta"), _email("old"), _email("new")]),
        ("b.json", [_email("new"), _email("other", attachments=["a.txt", {"name": "b"}]), {"to": "<b@y.example>"}]),
        ("empty.json", []),
    ]
    rows = [(p, bytearray(json.dumps(c), "utf-8")) for p, c in files]
    rows += [("cut.json", bytearray(rows[0][1][:-9])), ("object.json", bytearray(b"{}")), ("mixed.json", bytearray(b'[{"from": "x"}, 1]')),
             ("nothing.json", None)]
    raw = shard_rows(spark.createDataFrame(rows, "path string, content binary"))
    order = ("source_file", "position")
    outcomes = run_ingest(raw, store, os.path.join(scratch, "run1"), order)
    places = spark.read.parquet(os.path.join(scratch, "run1", "incoming")).select("email_id", "position")
    got = {(r["source_file"], r["position"]): r["outcome"] for r in outcomes.join(places, "email_id").collect()}
    assert got == {("a.json", 0): "accepted", ("a.json", 1): "duplicate", ("a.json", 2): "duplicate",
                   ("b.json", 0): "duplicate", ("b.json", 1): "accepted", ("b.json", 2): "missing_from",
                   **{(f"{name}.json", None): "corrupt_file" for name in ("cut", "object", "mixed", "nothing")}}
    stored = {r["from"]: r for r in read_store(spark, store).collect()}
    assert len({r["email_id"] for r in stored.values()}) == 3 and "system" not in read_store(spark, store).columns
    new = stored["<new@x.example>"]
    assert (new["thread_id"], new["priority"], new["labels"]) == ("t1", 3, ["x", "x"]) and new["email_id"] > 70
    assert stored["<other@x.example>"]["attachments"] == ["a.txt", '{"name":"b"}']
    again = run_ingest(raw, store, os.path.join(scratch, "run2"), order)
    assert again.where("outcome = 'accepted'").isEmpty() and read_store(spark, store).count() == 3


def test_an_email_without_id_is_an_error(spark):
    raw = spark.createDataFrame([(None, "f", "<a@x.example>", "<b@y.example>", "2024-01-02", "Hi")],
                                "email_id bigint, source_file string, `from` string, `to` string, `date` string, body string")
    with pytest.raises(Exception, match="no email_id"):
        ingest.ingest_outcomes(raw, raw.limit(0)).collect()


def test_small_files_share_tasks(spark):
    many = many_files_a_task(spark.range(0, 3000, 1, 3000))
    assert many.rdd.getNumPartitions() == max(4 * spark.sparkContext.defaultParallelism, 93)
    assert many.count() == 3000
    assert many_files_a_task(spark.range(0, 10, 1, 2)).rdd.getNumPartitions() == 2


def test_a_rerun_adds_no_file_to_the_store(spark, sf0001, scratch):
    store = os.path.join(scratch, "store")
    read_table(spark, sf0001, "email_store").write.parquet(store)
    raw = read_table(spark, sf0001, "raw_emails")
    run_ingest(raw, store, os.path.join(scratch, "run1"))
    files = sorted(os.listdir(store))
    outcomes = run_ingest(raw, store, os.path.join(scratch, "run2"))
    assert sorted(os.listdir(store)) == files
    rejects = spark.read.parquet(os.path.join(scratch, "run2", "rejects"))
    want = {(r["email_id"], r["outcome"]) for r in outcomes.collect() if r["outcome"] not in ("accepted", "duplicate")}
    assert want and {(r["email_id"], r["reason"]) for r in rejects.collect()} == want
