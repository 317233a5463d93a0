"""Message file parsing and detection features on small made-up messages."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from mailsift.operators import detect, messages
from mailsift.plans import queries as q
from mailsift.sources.tables import read_table

# All messages below are made up for the test.
PLAIN = (b"Return-Path: <b@corp.example.com>\r\n"
         b"Authentication-Results: mx.example.com;\r\n spf=pass smtp.mailfrom=corp.example.com;\r\n"
         b" dkim=fail header.d=other.example;\r\n dmarc=fail header.from=corp.example.com\r\n"
         b"From: =?utf-8?b?Wm/DqyBJdmVycw==?= <Zoe.Ivers@Corp.Example.com>\r\n"
         b"Reply-To: x@elsewhere.test\r\n"
         b"To: Someone <s@example.org>\r\n"
         b"Subject: Invoice\r\n due\r\n"
         b"Date: Mon, 16 Jan 2023 14:36:30 +0200 (LOC)\r\n"
         b"Message-ID: <abc@mx>\r\n"
         b"Content-Type: text/plain; charset=\"utf-8\"\r\n\r\n"
         b"Please pay the invoice at https://pay-portal.invalid/login?u=z. or http://192.0.2.15:8080/x).\r\n")
ATT = base64.b64encode(b"\x00\x01binary-payload")
MULTI = (b"From: \"Helena Marsh\" <ceo@lookalike.example>\r\n"
         b"To: a@b.example\r\n"
         b"Subject: wire\r\n"
         b"Content-Type: multipart/mixed; boundary=\"XX\"\r\n\r\n"
         b"--XX\r\nContent-Type: text/plain; charset=\"iso-8859-1\"\r\nContent-Transfer-Encoding: quoted-printable\r\n\r\n"
         b"Caf=E9 wire transfer today https://user:pw@Host.Example.ORG:443/p\r\n"
         b"--XX\r\nContent-Type: application/octet-stream; name=\"a.bin\"\r\n"
         b"Content-Disposition: attachment; filename=\"a.bin\"\r\nContent-Transfer-Encoding: base64\r\n\r\n"
         + ATT + b"\r\n--XX\r\nContent-Type: application/pdf\r\nContent-Disposition: attachment\r\n\r\nrawbytes\r\n--XX--\r\n")
NO_BLANK = b"From: a@b.example\r\nSubject: x\r\n"
BAD_LINE = b"From: a@b.example\r\nthis is not a header\r\n\r\nbody\r\n"
NO_FROM = b"To: a@b.example\r\n\r\nbody\r\n"


def files(spark):
    rows = [("m/plain.eml", PLAIN), ("m/multi.eml", MULTI), ("m/noblank.eml", NO_BLANK),
            ("m/badline.eml", BAD_LINE), ("m/nofrom.eml", NO_FROM), ("m/empty.eml", b""),
            ("m/copy.eml", PLAIN)]
    return spark.createDataFrame([(p, c) for p, c in rows], "path string, content binary")


def test_parse_and_quarantine(spark):
    m = {r["path"]: r for r in messages.ingest_message_files(files(spark)).collect()}
    for bad in ["m/noblank.eml", "m/badline.eml", "m/nofrom.eml", "m/empty.eml"]:
        assert m[bad]["error"] == "malformed"
        assert m[bad]["from_addr"] is None and m[bad]["body"] is None
    p = m["m/plain.eml"]
    assert p["error"] is None
    assert p["from_name"] == "Zoë Ivers"
    assert p["from_addr"] == "zoe.ivers@corp.example.com"
    assert p["from_domain"] == "corp.example.com"
    assert p["reply_to_domain"] == "elsewhere.test"
    assert p["subject"] == "Invoice due"
    assert p["message_id"] == "<abc@mx>"
    assert p["date"].isoformat().startswith("2023-01-16T12:36:30")
    mm = m["m/multi.eml"]
    assert mm["body"].startswith("Café wire transfer")
    assert mm["attachments"] == ["a.bin"]
    assert mm["from_name"] == "Helena Marsh"
    assert mm["date"] is None and mm["message_id"] is None


def test_attachment_hashes(spark):
    h = {(r["path"], r["position"]): r for r in messages.attachment_hashes(
        messages.ingest_message_files(files(spark))).collect()}
    assert set(h) == {("m/multi.eml", 0), ("m/multi.eml", 1)}
    raw = b"\x00\x01binary-payload"
    assert h[("m/multi.eml", 0)]["sha256"] == hashlib.sha256(raw).hexdigest()
    assert h[("m/multi.eml", 0)]["size"] == len(raw)
    assert h[("m/multi.eml", 1)]["filename"] is None


def test_auth_and_spoofing(spark):
    msgs = messages.ingest_message_files(files(spark))
    a = {r["path"]: r for r in messages.auth_results(msgs).collect()}
    assert (a["m/plain.eml"]["spf"], a["m/plain.eml"]["dkim"], a["m/plain.eml"]["dmarc"]) == ("pass", "fail", "fail")
    assert a["m/plain.eml"]["spf_domain"] == "corp.example.com"
    assert a["m/plain.eml"]["dkim_domain"] == "other.example"
    assert a["m/multi.eml"]["spf"] is None
    s = {r["path"]: r for r in messages.spoofing_flags(msgs).collect()}
    assert s["m/plain.eml"]["aligned"] is True and s["m/plain.eml"]["spoofed"] is True
    assert s["m/multi.eml"]["aligned"] is False and s["m/multi.eml"]["spoofed"] is True
    h = {r["path"]: r for r in messages.header_anomalies(msgs).collect()}
    assert h["m/plain.eml"]["reply_to_mismatch"] is True
    assert h["m/multi.eml"]["missing_message_id"] is True and h["m/multi.eml"]["missing_date"] is True


def test_indicators(spark):
    msgs = messages.ingest_message_files(files(spark))
    ind = {(r["path"], r["type"], r["value"]) for r in detect.message_indicators(msgs).collect()}
    assert ("m/plain.eml", "url", "https://pay-portal.invalid/login?u=z") in ind
    assert ("m/plain.eml", "url", "http://192.0.2.15:8080/x") in ind
    assert ("m/plain.eml", "domain", "pay-portal.invalid") in ind
    assert ("m/plain.eml", "ip", "192.0.2.15") in ind
    assert ("m/multi.eml", "domain", "host.example.org") in ind
    assert ("m/plain.eml", "sender", "zoe.ivers@corp.example.com") in ind
    assert ("m/copy.eml", "ip", "192.0.2.15") in ind
    assert sum(1 for k in ind if k[1] == "sha256") == 2


def test_duplicate_messages(spark):
    d = {r["path"]: r for r in messages.duplicate_messages(files(spark)).collect()}
    assert d["m/plain.eml"]["original_path"] == "m/copy.eml"
    assert d["m/plain.eml"]["is_copy"] and not d["m/copy.eml"]["is_copy"]
    assert d["m/copy.eml"]["copies"] == 2 and d["m/empty.eml"]["copies"] == 1


def test_enrichment_merges_case_and_space(spark, sf001):
    rep = read_table(spark, sf001, "reputation_list")
    e = q.enrich_reputation(spark, sf001).where(F.col("value") == "verify-acct.test").collect()
    for r in e:
        assert r["listed"] and r["severity"] == "critical"
        assert r["sources"] == ["feed_a", "internal"]
        assert r["tags"] == ["campaign-7", "phishing"]
    assert rep.count() > 0


# Messages made up for the tests below.
HEAD = b"From: a@x.example\r\nSubject: s\r\n"


def _parsed(spark, *contents):
    files = spark.createDataFrame([(str(k), bytearray(c)) for k, c in enumerate(contents)], "path string, content binary")
    return {int(r["path"]): r for r in messages.ingest_message_files(files).collect()}


def test_an_attached_email_is_one_attachment(spark):
    inner = b"From: b@y.example\r\nSubject: inner\r\n\r\nInner text\r\n"
    content = (HEAD + b"Content-Type: multipart/mixed; boundary=B\r\n\r\n--B\r\nContent-Type: message/rfc822\r\n"
               b"Content-Disposition: attachment; filename=old.eml\r\n\r\n" + inner + b"\r\n--B\r\n"
               b"Content-Type: text/plain\r\n\r\nOuter text\r\n--B--\r\n")
    row = _parsed(spark, content)[0]
    assert row["body"].strip() == "Outer text" and row["attachments"] == ["old.eml"]
    assert [p["sha256"] for p in row["parts"]] == [hashlib.sha256(inner).hexdigest()]


def test_a_message_can_be_one_attachment_cut_at_any_length(spark):
    data = b"attachment bytes"
    code = base64.b64encode(data).rstrip(b"=")
    head = HEAD + b"Content-Disposition: attachment; filename=a.bin\r\nContent-Transfer-Encoding: base64\r\n\r\n"
    rows = _parsed(spark, *[head + code[:n] for n in range(len(code) + 1)])
    for n, row in rows.items():
        part = data[:n * 6 // 8]
        assert row["body"] is None
        assert [(p["size"], p["sha256"]) for p in row["parts"]] == [(len(part), hashlib.sha256(part).hexdigest())]


def test_a_message_that_starts_with_a_space_is_malformed(spark):
    rows = _parsed(spark, b" folded: x\r\n" + HEAD + b"\r\nText", HEAD + b" folded\r\n\r\nText")
    assert [rows[k]["error"] for k in (0, 1)] == ["malformed", None]


def test_rules_beyond_one_projection_all_count(spark, monkeypatch):
    monkeypatch.setattr(detect, "RULES_PER_SCAN", 2)
    features = spark.createDataFrame([("m", 3)], "path string, n int")
    rules = spark.createDataFrame([(f"r{k}", f"n > {k}", 0.1, ["t"], True) for k in range(5)],
                                  "rule_id string, condition string, score double, tags array<string>, enabled boolean")
    assert sorted(r["rule_id"] for r in detect.rule_hits(features, rules).collect()) == ["r0", "r1", "r2"]


def test_url_flags_by_domain_and_pattern(spark):
    urls = spark.createDataFrame([("http://a.EVIL/x",), ("http://b.example/login",), (None,)], "url string")
    watchlist = spark.createDataFrame([(1, "tld", " Evil "), (2, "pattern", "log.n"), (3, "pattern", "(broken"), (4, "tld", None)],
                                      "entry_id bigint, kind string, value string")
    got = {r["url"]: (r["suspicious_tld"], r["matched_patterns"]) for r in detect.url_flags(urls, watchlist).collect()}
    assert got == {"http://a.EVIL/x": (True, []), "http://b.example/login": (False, [2]), None: (False, [])}
