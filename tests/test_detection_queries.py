"""The detection queries over a small folder of tables with made-up mail."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import random

import pytest

from mailsift.operators import detect
from mailsift.plans import queries as q

FILE = b"\x00made-up attachment"
SHA = hashlib.sha256(FILE).hexdigest()
PAY = "http://pay.evil.zip/login"


def mail(sender, body, auth=None, date=None, attachment=None, reply_to=None, message_id=None):
    """A made-up message file."""
    head = [f"From: {sender}", "To: <desk@corp.example>", "Subject: note"]
    if auth:
        spf, dkim, domain, dmarc = auth
        head.insert(0, f"Authentication-Results: mx.corp.example; spf={spf} smtp.mailfrom={domain}; "
                       f"dkim={dkim} header.d={domain}; dmarc={dmarc} header.from={domain}")
    head += [f"{k}: {v}" for k, v in (("Date", date), ("Reply-To", reply_to), ("Message-ID", message_id)) if v]
    if attachment:
        head.append('Content-Type: multipart/mixed; boundary="B"')
        body = (f"--B\r\nContent-Type: text/plain\r\n\r\n{body}\r\n--B\r\nContent-Type: application/octet-stream\r\n"
                f'Content-Disposition: attachment; filename="a.bin"\r\nContent-Transfer-Encoding: base64\r\n\r\n'
                f"{base64.b64encode(attachment).decode()}\r\n--B--\r\n")
    return ("\r\n".join(head) + "\r\n\r\n" + body).encode()


MAIL = {
    "a/1.eml": mail('"Ann Lee" <ann@corp.example>', "All fine, see https://docs.corp.example/x", ("pass", "pass", "corp.example", "pass"),
                    "Mon, 2 Jan 2023 10:00:00 +0000", message_id="<1@x>"),
    "a/2.eml": mail('"ANN  Lee" <ann@c0rp.example>', f"Please settle the INVOICE at {PAY}", ("fail", "none", "c0rp.example", "fail"),
                    "Tue, 3 Jan 2023 23:30:00 -0100", reply_to="<x@gone.test>", message_id="<2@x>"),
    "a/3.eml": mail("bob@other.test", f"Look: {PAY} and http://198.51.100.7/x", ("pass", "pass", "other.test", "pass"), attachment=FILE),
    "a/4.eml": mail("eve@third.test", "Open the file", ("fail", "fail", "third.test", "fail"),
                    "Wed, 4 Jan 2023 08:00:00 +0000", attachment=FILE, message_id="<4@x>"),
    "a/5.eml": mail("<zed@corp.example>", "Lunch?", message_id="<5@x>"),
    "a/6.eml": b"no headers",
}
TABLES = {
    "message_files": ("path string, modification_time timestamp, length bigint, content binary",
                      [(p, dt.datetime(2023, 1, 5), len(c), c) for p, c in MAIL.items()]),
    "message_labels": ("path string, is_phishing int, label_source string",
                       [("a/1.eml", 0, "analyst"), ("a/2.eml", 1, "analyst"), ("a/4.eml", 0, "sandbox")]),
    "reputation_list": ("entry_id bigint, type string, value string, source string, severity string, tags array<string>",
                        [(1, "domain", " PAY.evil.zip", "feed", "high", ["malware"]), (2, "domain", "pay.evil.zip", "other", "low", None),
                         (3, "ip", "198.51.100.7", "feed", "medium", ["scan"]), (4, "url", "http://unused.test", "feed", "low", [])]),
    "url_watchlist": ("entry_id bigint, kind string, value string",
                      [(1, "tld", " ZIP"), (2, "pattern", "/log.n$"), (3, "pattern", "(broken"), (4, "pattern", "^nothing")]),
    "protected_domains": ("domain string, max_edits int", [("corp.example", 1), ("third.tests", 1), ("other.test", 2)]),
    "known_people": ("person_id bigint, display_name string, address string, title string",
                     [(1, "Ann Lee", "Ann@corp.example", "CEO"), (2, "Bo Li", "bo@corp.example", "CFO")]),
    "detection_rules": ("rule_id string, condition string, score double, tags array<string>, enabled boolean",
                        [("auth", "spf <> 'pass'", 0.3, ["auth"], True), ("listed", "listed_indicator", 0.6, ["reputation"], True),
                         ("near", "lookalike", 0.3, ["auth", "names"], True), ("never", "size(urls) > 9", 0.1, [], True),
                         ("off", "true", 1.0, ["off"], False), ("files", "size(attachments) > 0", 0.3, ["file"], True)]),
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("mail"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df, *columns):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in (df.select(*columns) if columns else df).collect()}


def test_urls_and_senders(spark, base):
    assert rows(q.suspicious_urls(spark, base)) == {
        ("a/1.eml", "https://docs.corp.example/x", "docs.corp.example", False, (), False),
        ("a/2.eml", PAY, "pay.evil.zip", True, (2,), True), ("a/3.eml", PAY, "pay.evil.zip", True, (2,), True),
        ("a/3.eml", "http://198.51.100.7/x", "198.51.100.7", False, (), False)}
    assert rows(q.lookalike_senders(spark, base)) == {
        ("a/2.eml", "c0rp.example", "corp.example", 1), ("a/4.eml", "third.test", "third.tests", 1)}
    assert rows(q.bec_signals(spark, base)) == {("a/2.eml", 1, "ann@c0rp.example", True)}
    assert rows(q.top_indicator_domains(spark, base)) == {(1, "pay.evil.zip", 2), (2, "docs.corp.example", 1)}


def test_listed_indicators(spark, base):
    malware = {(r["path"], tuple(r["indicators"])) for r in q.malware_linked_messages(spark, base).collect()}
    assert malware == {("a/2.eml", ("pay.evil.zip",)), ("a/3.eml", ("pay.evil.zip",))}
    iocs = {r["value"]: r for r in q.aggregate_iocs(spark, base).collect()}
    domain = iocs["pay.evil.zip"]
    assert (domain["sources"], domain["severity"], domain["tags"], domain["messages"]) == (["feed", "other"], "high", ["malware"], 2)
    assert domain["first_seen"] == domain["last_seen"] == dt.datetime(2023, 1, 4, 0, 30)
    assert (iocs["198.51.100.7"]["severity"], iocs["198.51.100.7"]["first_seen"]) == ("medium", None)
    assert (iocs[SHA]["severity"], iocs[SHA]["messages"], iocs[SHA]["sources"]) == (None, 2, [])
    assert "http://unused.test" not in iocs


def test_features_and_verdicts(spark, base):
    features = rows(q.message_features(spark, base), "path", "spf", "aligned", "reply_to_mismatch", "suspicious_tld", "url_pattern",
                    "listed_indicator", "lookalike", "bec", "urls", "sha256", "attachments")
    assert features == {
        ("a/1.eml", "pass", True, False, False, False, False, False, False, ("https://docs.corp.example/x",), (), ()),
        ("a/2.eml", "fail", False, True, True, True, True, True, True, (PAY,), (), ()),
        ("a/3.eml", "pass", True, False, True, True, True, False, False, ("http://198.51.100.7/x", PAY), (SHA,), ("a.bin",)),
        ("a/4.eml", "fail", False, False, False, False, False, True, False, (), (SHA,), ("a.bin",)),
        ("a/5.eml", None, False, False, False, False, False, False, False, (), (), ())}
    verdicts = {r["path"]: (round(r["score"], 6), r["verdict"], r["categories"]) for r in q.message_verdicts(spark, base).collect()}
    assert verdicts == {"a/1.eml": (0.0, "clean", []), "a/2.eml": (1.0, "phishing", ["auth", "names", "reputation"]),
                        "a/3.eml": (0.9, "phishing", ["file", "reputation"]), "a/4.eml": (0.9, "phishing", ["auth", "file", "names"]),
                        "a/5.eml": (0.0, "clean", [])}
    day = lambda d: dt.date(2023, 1, d)
    assert {(*r[:3], round(r[3], 6)) for r in rows(q.daily_verdicts(spark, base))} == {
        (day(2), "clean", 1, 0.0), (day(4), "phishing", 2, 0.95), (None, "phishing", 1, 0.9), (None, "clean", 1, 0.0)}
    assert rows(q.sender_domain_daily(spark, base)) == {
        ("corp.example", day(2), 1, 0), ("c0rp.example", day(4), 1, 1), ("other.test", None, 1, 1), ("third.test", day(4), 1, 1),
        ("corp.example", None, 1, 0)}
    assert rows(q.rules_vs_labels(spark, base)) == {("analyst", 0, "clean", 1), ("analyst", 1, "phishing", 1), ("sandbox", 0, "phishing", 1)}


def test_alerts_name_their_rules(spark, base):
    alerts = {r["path"]: r for r in q.security_alerts(spark, base).collect()}
    assert {p: r["hits"] for p, r in alerts.items()} == {
        "a/2.eml": ["auth", "listed", "near"], "a/3.eml": ["files", "listed"], "a/4.eml": ["auth", "files", "near"]}
    # The second link of this message is harmless, but its address is listed.
    assert alerts["a/3.eml"]["evidence"] == ["domain: pay.evil.zip", "ip: 198.51.100.7", f"url: {PAY}", "attachment: a.bin", "from: bob@other.test"]
    assert f"url: {PAY}" in alerts["a/2.eml"]["evidence"] and "from: ann@c0rp.example" in alerts["a/2.eml"]["evidence"]
    assert any("INVOICE" in e for e in alerts["a/2.eml"]["evidence"]) and "attachment: a.bin" in alerts["a/4.eml"]["evidence"]


def test_sender_domains(spark, base):
    found = {r["from_domain"]: r["messages"] for r in q.sender_domain_auth(spark, base).collect()}
    assert found == {"corp.example": 2, "c0rp.example": 1, "other.test": 1, "third.test": 1}


def test_near_domains_equal_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abé", k=rng.randint(0, 6)))
    senders, names = sorted({word() for _ in range(120)}), sorted({word() for _ in range(12)})
    messages = spark.createDataFrame([(str(k), s, None) for k, s in enumerate(senders)], "path string, from_domain string, error string")
    protected = spark.createDataFrame([(n, k % 3) for k, n in enumerate(names)], "domain string, max_edits int")

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            row, old = [i + 1], row
            for j, y in enumerate(b):
                row.append(min(old[j + 1] + 1, row[j] + 1, old[j] + (x != y)))
        return row[-1]

    near = {(str(k), s, n, edits(s, n)) for k, s in enumerate(senders) for m, n in enumerate(names) if 1 <= edits(s, n) <= m % 3}
    assert near and rows(detect.lookalike_senders(messages, protected)) == near


def test_decisive_rules_equal_reruns_without_them(spark, base):
    found = {r["rule_id"]: r for r in q.rule_effectiveness(spark, base).collect()}
    figures = {k: (r["hits"], r["labelled"], r["confirmed"], r["precision"]) for k, r in found.items()}
    assert figures == {"auth": (2, 2, 1, 0.5), "listed": (2, 1, 1, 1.0), "near": (2, 2, 1, 0.5), "never": (0, 0, 0, None), "files": (2, 1, 0, 0.0)}
    features, rules = q.message_features(spark, base).persist(), spark.read.parquet(os.path.join(base, "detection_rules.parquet"))

    def phishing(some):
        hits = detect.rule_hits(features, some).groupBy("path").agg({"score": "sum"}).collect()
        return {r[0] for r in hits if round(r[1], 6) >= 0.6}

    for rule_id, r in found.items():
        assert r["decisive"] == len(phishing(rules) - phishing(rules.where(f"rule_id <> '{rule_id}'")))


def campaigns(spark, found):
    schema = "path string, `from` string, `date` timestamp, urls array<string>, sha256 array<string>, verdict string"
    return rows(detect.phishing_campaigns(spark.createDataFrame(found, schema)))


def test_campaigns(spark, base):
    when = dt.datetime(2023, 1, 4)
    assert rows(q.phishing_campaigns(spark, base), "campaign", "messages", "senders", "urls", "files") == {("a/2.eml", 3, 3, 2, 1)}
    # A chain of 40 messages, a URL in 60 messages, and lone ones; a file's hash is no URL.
    chain = [(f"c/{k:02}", "x@x.test", when + dt.timedelta(days=k), [f"u{k}", f"u{k + 1}"], [], "phishing") for k in range(40)]
    common = [(f"d/{k:02}", f"s{k % 7}", None, ["u-common"], ["h1"] * (k % 2), "phishing") for k in range(60)]
    alone = [("e/1", None, when, [], ["u0"], "phishing"), ("e/2", None, None, [], [], "phishing"), ("e/3", "x", when, ["u0"], [], "clean")]
    assert campaigns(spark, chain + common + alone) == {
        ("c/00", 40, 1, 41, 0, when, when + dt.timedelta(days=39)), ("d/00", 60, 7, 1, 1, None, None),
        ("e/1", 1, 0, 0, 1, when, when), ("e/2", 1, 0, 0, 0, None, None)}
    assert campaigns(spark, alone[2:]) == set()
