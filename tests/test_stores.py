"""Reading and writing stores, shard files and edge-list files."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from mailsift.operators import edges, sentiment
from mailsift.plans import queries as q
from mailsift.plans.ingest_job import run_ingest
from mailsift.sources.stores import STORE_FIELDS, read_store, write_store
from mailsift.sources.tables import numbered_lines, read_binary_files, shard_rows, spread


@pytest.fixture()
def emails(spark):
    # Made-up emails with values that are easily lost.
    odd = ["", " ", "a\nb\r\n\tc ", 'q"u\'o\\te\\n', "é 😀   \x00 \x1f", "null", None]
    rows = [(2**63 - 1 - k, s, odd[k - 1], "Mon, 2 Jan 2023 10:00:00 +0000", s, odd[-k], [None, [], [None], ["", "a,b"], odd][k % 5],
             dt.datetime(2023, 3, 26, 1, 30, 0, 999_999 - k)) for k, s in enumerate(odd)]
    return spark.createDataFrame(rows, STORE_FIELDS)


def test_json_documents_lose_nothing(spark, emails, scratch):
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    write_store(emails, first, "json")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    write_store(read_store(spark, first, "json").select(emails.columns), second, "json")
    spark.conf.set("spark.sql.session.timeZone", zone)
    for path in (first, second):
        back = read_store(spark, path, "json").select(emails.columns)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, emails.collect()))
    documents = [json.loads(r[0]) for r in spark.read.text(first).collect()]
    assert len(documents) == 7 and all(len(d) == 8 for d in documents)


def test_ingest_into_a_store_of_documents(spark, emails, scratch):
    store = os.path.join(scratch, "store")
    write_store(emails.limit(0), store, "json")
    new = spark.createDataFrame([("f", "<a@x.example>", "<b@y.example>", "2024-01-02", "s", "Hi", ["a"], "sys", "t1")],
                                "source_file string, `from` string, `to` string, `date` string, subject string, body string, "
                                "attachments array<string>, system string, thread_id string")
    for run, outcome in enumerate(["accepted", "duplicate"]):
        done = run_ingest(new, store, os.path.join(scratch, f"run{run}"), store_format="json")
        assert [r["outcome"] for r in done.collect()] == [outcome]
    row, = read_store(spark, store, "json").collect()
    assert (row["from"], row["attachments"], row["thread_id"], row["labels"]) == ("<a@x.example>", ["a"], "t1", None)


def test_only_whole_arrays_of_objects_are_shards(spark):
    texts = {"good": '[{"from": "a", "extra": [1]}, {}]', "spaced": ' \n[ {"from": "a"} ]\n ', "none": "[]", "null": '[{"from": "x"}, null]',
             "cut": '[{"from": "x"}, {"fr', "object": '{"from": "x"}', "string": '["{}"]', "number": "[1]", "nested": "[[{}]]",
             "two": '[{"from": "x"}] [{"from": "y"}]', "list": '[{"from": "x"}], [{"from": "y"}]', "tail": '[{"from": "x"}] x', "empty": "", "missing": None}
    files = spark.createDataFrame([(k, t.encode() if t is not None else None) for k, t in texts.items()], "path string, content binary")
    found = {}
    for r in shard_rows(files).collect():
        found.setdefault(r["source_file"], []).append(None if r["_corrupt_record"] is not None else r["from"])
    assert found == {"good": ["a", None], "spaced": ["a"], **{k: [None] for k in texts if k not in ("good", "spaced", "none")}}
    assert shard_rows(files).where("_corrupt_record is not null").count() == len(texts) - 3


def test_a_large_file_is_read_whole(spark, scratch):
    email = json.dumps({"from": "a", "body": "word " * 2000})
    with open(os.path.join(scratch, "big.json"), "w", encoding="utf-8") as f:
        f.write("[" + ",".join([email] * 14_000) + "]")
    files = read_binary_files(spark, scratch, "*.json")
    assert files.first()["length"] > 140_000_000
    assert shard_rows(files).groupBy(F.length("body"), "_corrupt_record").count().collect() == [(10_000, None, 14_000)]


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_line_numbers_do_not_depend_on_splits(spark, scratch, split_bytes):
    rng = random.Random(1)
    texts = {f"edges {k}.txt": [rng.choice(["1 2", "", "# no", "7\t7\r", "1 2 3", "é a\rb", "9  10 "]) for _ in range(n)]
             for k, n in enumerate([0, 1, 40, 300])}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in old:
            spark.conf.set(k, split_bytes)
        got = {(r["file"].replace("%20", " "), r["line_number"]): r["line"] for r in numbered_lines(spark, scratch).collect()}
        out = os.path.join(scratch, "out")
        n = edges.convert_edge_files(spark, os.path.join(scratch, "*.txt"), out)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == {(name, k + 1): line for name, lines in texts.items() for k, line in enumerate(lines)}
    written = edges.read_edges_json(spark, out, "file string, line_number bigint").collect()
    kept = {"1 2": ("user1", "user2"), "7\t7\r": ("user7", "user7"), "9  10 ": ("user9", "user10")}
    expected = {(name, k + 1, *kept[line]) for name, lines in texts.items() for k, line in enumerate(lines) if line in kept}
    assert n == len(expected) and {(r[0].replace("%20", " "), *r[1:]) for r in written} == expected


def test_a_large_lexicon_gives_the_same_scores(spark, monkeypatch):
    schema = "word string, polarity double, subjectivity double, intensity double, is_modifier boolean"
    words = spark.createDataFrame([("good", 0.7, 0.6, 1.0, False), ("bad", -0.7, 0.66, 1.0, False), ("very", 0.2, 0.3, 1.3, True)], schema)
    more = spark.range(200_000).selectExpr("concat('w', id) as word", "0.1 as polarity", "0.1 as subjectivity", "1.0 as intensity", "false as is_modifier")
    emails = spark.createDataFrame([(1, "Not very good, bad GOOD"), (2, ""), (3, None), (4, "very very bad good " * 50), (5, "plain words")],
                                   "email_id long, body string")
    small = {tuple(r) for r in sentiment.email_sentiment(emails, words).collect()}
    assert {tuple(r) for r in sentiment.email_sentiment(emails, words.union(more)).collect()} == small and len(small) == 5
    none = sentiment.email_sentiment(emails, words.limit(0)).collect()
    assert {tuple(r)[1:] for r in none} == {(0.0, 0.0, 0)}


def test_cluster_document(spark, scratch):
    schema = "word string, polarity double, subjectivity double, intensity double, is_modifier boolean"
    lexicon = [("good", 0.5, 0.25, 1.0, False), ("bad", -0.5, 0.75, 1.0, False), ("odd", 0.1, 0.9, 1.0, False)]
    spark.createDataFrame(lexicon, schema).write.parquet(f"{scratch}/sentiment_lexicon.parquet")
    words = ["good"] * 25 + ["bad"] * 21 + ["odd"] * 3
    emails = [(k, f"s{k}", "t", "d", None if k % 2 else "x", f'{w} "\n ', [], None) for k, w in enumerate(words)]

    def document(rows):
        spark.createDataFrame(rows, STORE_FIELDS).write.mode("overwrite").parquet(f"{scratch}/email_store.parquet")
        row, = q.sentiment_cluster_document(spark, scratch).collect()
        return row["clusters"], json.loads(row["document"])

    clusters, found = document(emails)
    assert clusters == 2 and sorted(found["centroids"].values()) == [[-0.5, 0.75], [0.5, 0.25]]
    label = next(k for k, v in found["centroids"].items() if v[0] == 0.5)
    assert found["closest_emails"][label] == {"from": "s0", "to": "t", "subject": "x", "body": 'good "\n ', "polarity": 0.5, "subjectivity": 0.25}
    assert document(emails[-3:]) == (0, {"centroids": {}, "closest_emails": {}})


def test_mean_sentiment_of_senders(spark):
    lexicon = spark.createDataFrame([("good", 0.5, 0.5, 1.0, False)],
                                    "word string, polarity double, subjectivity double, intensity double, is_modifier boolean")
    emails = spark.createDataFrame([(1, "a", "good"), (2, "a", "none here"), (3, "A", None)], "email_id long, `from` string, body string")
    assert {tuple(r) for r in sentiment.sender_sentiment(emails, lexicon).collect()} == {("a", 2, 1, 0.25, 0.25), ("A", 1, 0, 0.0, 0.0)}


def test_one_row_group_in_many_splits_is_spread(spark, scratch):
    path, cores = f"{scratch}/one-group", spark.sparkContext.defaultParallelism
    spark.range(20_000).repartition(1).write.parquet(path)
    sizes = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() >= cores
        rows = spread(stored, "id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in rows) == 20_000
    assert max(r["count"] for r in rows) * cores <= 2 * 20_000
