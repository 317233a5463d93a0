"""Edge cases of the column rules: addresses, bodies, dates, outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mailsift.functions.columns import (
    address_ok,
    extract_address,
    is_ascii,
    parse_mail_date,
    sanitize_body,
    word_count,
)
from mailsift.operators import ingest, stats


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_addresses(spark):
    cases = [("Ann <ann@example.com>", "ann@example.com", True),
             ("\t ann@example.com\n", "ann@example.com", True),
             ("A <a@example.com>, B <b@example.org>", "a@example.com", True),
             ("ann@example.com <>", "", False),
             ("ann@localhost", "ann@localhost", False),
             ("a b@c d.e", "a b@c d.e", True),
             ("a@b.c@d", "a@b.c@d", True),
             ("@a@b.c", "@a@b.c", False),
             (" x@y.z ", "x@y.z", True)]
    got = _one(spark, [c[0] for c in cases], lambda c: F.struct(extract_address(c).alias("a"),
                                                               address_ok(extract_address(c)).alias("ok")))
    assert [(g["a"], g["ok"]) for g in got] == [(c[1], c[2]) for c in cases]
    assert _one(spark, [None], extract_address) == [None]


def test_bodies(spark):
    # Made-up bodies with links, tags, emoji and accents.
    cases = [("see https://example.com/a?b=1, now", "see  now", True, 3),
             ("www.example.com #tag @bob hi", "   hi", True, 4),
             ("a.b@one-two.test", "a.btwo.test", True, 1),
             ("it’s 3-2: ok!", "its 32 ok!", True, 3),
             ("fine \U0001F642", "fine ", True, 2),
             ("café", "café", False, 1),
             ("#café ok", " ok", True, 2),
             ("a_b\nc", "a_b\nc", True, 1),
             ("", "", True, 1),
             ("no break", "no break", False, 1)]
    got = _one(spark, [c[0] for c in cases], lambda c: F.struct(
        sanitize_body(c).alias("s"), is_ascii(sanitize_body(c)).alias("ok"), word_count(c).alias("w")))
    assert [(g["s"], g["ok"], g["w"]) for g in got] == [(c[1], c[2], c[3]) for c in cases]


def test_dates(spark):
    utc = dt.timezone.utc
    cases = [("Tue, 02 Jan 2024 23:30:00 -0500", dt.datetime(2024, 1, 3, 4, 30, tzinfo=utc)),
             ("Wed, 03 Jan 2024 04:30:00 +0000", dt.datetime(2024, 1, 3, 4, 30, tzinfo=utc)),
             ("Mon, 02 Jan 2024 23:30:00 -0500", dt.datetime(2024, 1, 3, 4, 30, tzinfo=utc)),
             ("2 Jan 2024 23:30:00 GMT", dt.datetime(2024, 1, 2, 23, 30, tzinfo=utc)),
             ("Tue, 02 Jan 2024 23:30:00 -0500 (EST)", dt.datetime(2024, 1, 3, 4, 30, tzinfo=utc)),
             ("Tue, 02 Jan 2024 10:00:00 +0530", dt.datetime(2024, 1, 2, 4, 30, tzinfo=utc)),
             ("2024-01-02T10:00:00Z", dt.datetime(2024, 1, 2, 10, 0, tzinfo=utc)),
             ("2024-01-02T10:00:00+02:00", dt.datetime(2024, 1, 2, 8, 0, tzinfo=utc)),
             ("  2024-03-01 ", dt.datetime(2024, 3, 1, tzinfo=utc)),
             ("2024-13-45", None), ("not a date", None), ("", None),
             ("32 Foo 2024 25:61:00", None), ("30 Feb 2024 10:00:00 +0000", None),
             ("01 Jan 2024 25:00:00 +0000", None)]
    got = _one(spark, [c[0] for c in cases], lambda c: F.unix_micros(parse_mail_date(c)))
    want = [None if w is None else int(w.timestamp() * 1_000_000) for _, w in cases]
    assert got == want
    assert _one(spark, [None], parse_mail_date) == [None]


RAW = ("email_id bigint, source_file string, `from` string, `to` string, `date` string, subject string, "
       "body string, attachments array<string>, system string")


def test_outcome_precedence_and_keys(spark):
    good_from, good_to, d = "A <a@x.example>", "B <b@y.example>", "Tue, 02 Jan 2024 23:30:00 -0500"
    # Made-up raw rows exercising each rule.
    rows = [(1, "s1", "bad", None, d, None, "hi", None, None),              # missing_to beats invalid_from
            (2, "s1", good_from, "bad", None, None, "hi", None, None),      # invalid_to beats missing_date
            (3, "s1", good_from, good_to, "nope", None, None, None, None),  # invalid_date beats missing_body
            (4, "s1", good_from, good_to, d, None, "café", None, None),  # non-ASCII body claims no key
            (5, "s1", good_from, good_to, d, "été", "hello", None, "x"),  # accepted
            (6, "s1", good_from, good_to, d, None, "other body", None, None),  # duplicate of 5
            (7, "s1", good_from, good_to, "Wed, 03 Jan 2024 04:30:00 +0000", None, "x", None, None),
            (8, "s1", "Other <a@x.example>", good_to, d, None, "x", None, None),
            (9, "s2", "S <s@x.example>", good_to, d, None, "x", None, None)]  # key already stored
    raw = spark.createDataFrame(rows, RAW)
    store = spark.createDataFrame([("S <s@x.example>", good_to, d)], "`from` string, `to` string, `date` string")
    got = {r["email_id"]: r["outcome"] for r in ingest.ingest_email_shards(raw, store).collect()}
    assert got == {1: "missing_to", 2: "invalid_to", 3: "invalid_date", 4: "non_ascii_body", 5: "accepted",
                   6: "duplicate", 7: "accepted", 8: "accepted", 9: "duplicate"}
    # Reordering and repartitioning change nothing.
    again = {r["email_id"]: r["outcome"] for r in
             ingest.ingest_email_shards(raw.orderBy(F.desc("email_id")).repartition(3), store).collect()}
    assert again == got
    audit = {(r["source_file"], r["outcome"]): r["count"] for r in
             ingest.ingest_audit(ingest.ingest_outcomes(raw, store)).collect()}
    assert sum(audit.values()) == len(rows)


def test_subject_tokens(spark):
    df = spark.createDataFrame([(1, "  Re: the  Plan "), (2, ""), (3, None), (4, "a b")],
                               "email_id bigint, subject string")
    got = {r["email_id"]: (r["words"], r["filtered_words"]) for r in stats.subject_tokens(df).collect()}
    assert got[1][0] == ["", "", "re:", "the", "", "plan"]
    assert got[1][1] == ["", "", "re:", "", "plan"]
    assert got[2] == ([""], [""])
    assert got[3] == ([""], [""])
    assert got[4][1] == ["b"]


def test_histogram_constant_and_bins(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c d")], "email_id bigint, body string")
    rows = stats.word_count_histogram(df).orderBy("bin").collect()
    assert len(rows) == 50 and rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2
    assert rows[0]["bin_lo"] == rows[0]["bin_hi"] == 2.0
    df2 = spark.createDataFrame([(1, "a"), (2, " ".join("x" * 51))], "email_id bigint, body string")
    rows2 = stats.word_count_histogram(df2).orderBy("bin").collect()
    assert rows2[0]["count"] == 1 and rows2[49]["count"] == 1


def test_a_date_is_matched_once_for_all_its_parts(spark):
    """Twenty matches of each date would take longer than the rest of the ingest checks."""
    plan = spark.range(1).select(parse_mail_date(F.col("id").cast("string")).alias("date"))._jdf.queryExecution().analyzed().toString()
    assert sum(plan.lower().count(word) for word in ("regexp_extract(", "regexp_replace(")) <= 3
