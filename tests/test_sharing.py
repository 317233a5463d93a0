"""Sender history and exported indicators, on made-up mail."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

from mailsift.operators.messages import sender_history
from mailsift.operators.stix import OBJECT_NAMESPACE, read_bundles, stix_objects, write_bundles


def test_history_equals_a_plain_loop(spark):
    rng = random.Random(8)
    names, senders = ["Ann Lee", "ANN lee", "", None, "Bo"], ["a@x.test"] * 4 + ["b@x.test", "c@x.test", None]
    rows = [(f"m{k}", "bad" if k % 50 == 9 else None, rng.choice(names), rng.choice(senders), rng.choice(["<D@x.test>", "d@x.test ", "e@x.test", None]),
             dt.datetime(2024, 1, rng.randint(1, 9))) for k in range(400)]
    expected, seen = {}, []
    for path, error, name, sender, to, _ in sorted(rows, key=lambda r: (r[5], r[0])):
        if error or sender is None:
            continue
        to = to and to.strip("<> ").lower()
        name = name and name.lower()
        expected[path] = (sum(s == sender for _, s, _ in seen),
                          None if to is None else sum((s, t) == (sender, to) for _, s, t in seen),
                          len({s for n, s, _ in seen if n == name and s != sender}) if name else 0)
        seen.append((name, sender, to))
    messages = spark.createDataFrame([r[:5] for r in rows], "path string, error string, from_name string, from_addr string, `to` string")
    files = spark.createDataFrame([(r[0], r[5]) for r in rows], "path string, modification_time timestamp")
    assert {r[0]: tuple(r)[1:] for r in sender_history(messages, files).collect()} == expected


def test_stix_bundles(spark, scratch):
    seen = dt.datetime(2024, 5, 1, 12)
    iocs = [("url", "http://a.test/it's\\x\x1f\"é", seen, seen, "high", ["malware"]), ("domain", "a.example", None, None, None, []),
            ("ip", "192.0.2.1", seen, seen, "low", []), ("sha256", "ab12", seen, seen, "low", []), ("sender", "x@a.test", seen, seen, None, [])]
    df = spark.createDataFrame(iocs, "type string, value string, first_seen timestamp, last_seen timestamp, severity string, tags array<string>")
    objects = stix_objects(df).checkpoint()
    kinds = {"url": "url", "domain": "domain-name", "ip": "ipv4-addr", "sha256": "file", "sender": "email-addr"}
    got = {r["type"]: r for r in objects.collect()}
    for kind, value, *_ in iocs:
        identity = {"hashes": {"SHA-256": value}} if kind == "sha256" else {"value": value}
        name = json.dumps(identity, separators=(",", ":"), ensure_ascii=False)
        assert got[kind].object_id == f"{kinds[kind]}--{uuid.uuid5(uuid.UUID(OBJECT_NAMESPACE), name)}"
    assert got["sha256"].pattern == "[file:hashes.'SHA-256' = 'ab12']"
    assert got["url"].pattern == "[url:value = 'http://a.test/it\\'s\\\\x\x1f\"é']"
    assert got["domain"].pattern is None and got["ip"].pattern == "[ipv4-addr:value = '192.0.2.1']"

    first, second = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    write_bundles(objects, first)
    write_bundles(objects.repartition(3), second)
    found = read_bundles(spark, first).collect()
    assert {r.id for r in found if r["type"] != "indicator"} == {r.object_id for r in got.values()}
    assert {r.pattern for r in found if r["type"] == "indicator"} == {r.pattern for r in got.values() if r.pattern}
    assert {r.id for r in found} == {r.id for r in read_bundles(spark, second).collect()} and len(found) == 8
    assert [r.valid_from for r in found if r.labels] == ["2024-05-01T12:00:00.000Z"]
