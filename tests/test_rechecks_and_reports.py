"""Verdicts that follow the reputation lists, DMARC reports, and scores of new mail."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from mailsift.operators import dmarc
from mailsift.operators.messages import ingest_message_files

FILES = "path string, content binary"
ENTRIES = "type string, value string, source string, severity string, tags array<string>"


def mail(body, sender="ann@corp.example"):
    """A made-up message file."""
    return f"From: {sender}\r\nTo: desk@corp.example\r\nSubject: note\r\n\r\n{body}".encode()


def report(name, domain, begin, records):
    """A made-up DMARC report; a record is (server, messages, dkim, spf)."""
    rows = "".join(f"<record><row><source_ip>{ip}</source_ip><count>{n}</count><policy_evaluated><dkim>{dkim}</dkim><spf>{spf}</spf>"
                   f"</policy_evaluated></row></record>\n" for ip, n, dkim, spf in records)
    return (f'<?xml version="1.0"?>\n<feedback><report_metadata><org_name>receiver</org_name><report_id>{name}</report_id><date_range>'
            f"<begin>{begin}</begin><end>{begin + 86399}</end></date_range></report_metadata><policy_published><domain>{domain}</domain>"
            f"</policy_published>{rows}</feedback>").encode()


def test_each_report_counts_once(spark, scratch):
    march, may = 1_709_251_200, 1_716_940_800  # 2024-03-01 and 2024-05-29
    first = report("1", "corp.example", march, [("192.0.2.1", 5, "pass", "fail"), ("192.0.2.1", 2, "fail", "fail"), ("192.0.2.1", 2, "fail", "fail")])
    second = report("2", "Corp.example", may, [("192.0.2.1", 1, "fail", "pass"), ("2001:db8::1", 3, "fail", "fail")])
    os.makedirs(os.path.join(scratch, "in", "later"))
    for name, content in {"a.xml.gz": gzip.compress(first), "later/copy.xml": first, "b.xml": second,
                          "other.xml.gz": gzip.compress(report("1", "third.example", march, [("192.0.2.1", 4, "pass", "pass")])),
                          "empty.xml": report("3", "corp.example", march, [])}.items():
        with open(os.path.join(scratch, "in", name), "wb") as f:
            f.write(content)
    found = {tuple(r) for r in dmarc.sending_servers(dmarc.read_reports(spark, os.path.join(scratch, "in"))).collect()}
    assert found == {("corp.example", "192.0.2.1", 10, 6, dt.date(2024, 3, 1), dt.date(2024, 5, 1)),
                     ("corp.example", "2001:db8::1", 3, 0, dt.date(2024, 5, 1), dt.date(2024, 5, 1)),
                     ("third.example", "192.0.2.1", 4, 4, dt.date(2024, 3, 1), dt.date(2024, 3, 1))}
