"""Raw RFC 822 message files to a table of parsed messages.

MIME decoding (transfer encodings, charsets, RFC 2047 words, multipart
walking) has no Spark SQL equivalent, so one ``mapInPandas`` step runs the
standard library's ``email`` package over Arrow batches of files. It returns
only decoded header text, the body and per-attachment digests; every rule that
can be a column expression — date parsing, address extraction, domains,
authentication verdicts — runs afterwards in the JVM with the same functions
used for JSON emails.

A file is malformed when it is empty, has no empty line closing the header
block, has a header line that is neither ``Name: value`` nor a folded
continuation, or has no From header. Malformed rows keep only path and error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.columns import address_domain, extract_address, parse_mail_date, strip_ws
from mailsift.operators.graph import running_totals

ATTACHMENT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("filename", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()),
])

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("date_header", T.StringType()),
    T.StructField("from_header", T.StringType()),
    T.StructField("reply_to_header", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("auth_header", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attachments", T.ArrayType(T.StringType())),
    T.StructField("parts", T.ArrayType(ATTACHMENT)),
])


def _parse_one(content: bytes) -> dict:
    """Parse one message; runs inside Python workers."""
    import base64
    import email
    import hashlib
    import re
    from email.header import decode_header, make_header
    from email.policy import compat32

    if not content:
        return {"error": "malformed"}
    m = re.search(rb"\r?\n\r?\n", content)
    if content.startswith(b"\r\n") or content.startswith(b"\n"):
        return {"error": "malformed"}
    if m is None:
        return {"error": "malformed"}
    head = content[:m.start()]
    name_re = re.compile(rb"^[!-9;-~]+:")
    headers: dict[str, str] = {}
    current = None
    for line in re.split(rb"\r?\n", head):
        if line[:1] in (b" ", b"\t"):
            if not headers:
                return {"error": "malformed"}
            if current is not None:
                headers[current[0]].append(line)
            continue
        if not name_re.match(line):
            return {"error": "malformed"}
        name, value = line.split(b":", 1)
        key = name.decode("ascii").strip().lower()
        if key not in headers:
            headers[key] = [value]
            current = (key,)
        else:
            current = None
    if "from" not in headers:
        return {"error": "malformed"}

    def text(key):
        raw = headers.get(key)
        if raw is None:
            return None
        joined = b"".join(raw)
        try:
            s = joined.decode("utf-8")
        except UnicodeDecodeError:
            s = joined.decode("latin-1")
        try:
            s = str(make_header(decode_header(s)))
        except Exception:
            pass
        return s.strip()

    msg = email.message_from_bytes(content, policy=compat32)

    def payload_of(part) -> bytes:
        """Decoded bytes; of a truncated base64 text those that are there."""
        if part.get_content_maintype() == "message" and part.is_multipart():
            line_end = "\r\n" if b"\r\n" in content else "\n"
            return part.get_payload(0).as_bytes(policy=compat32.clone(linesep=line_end, max_line_length=0))
        if str(part.get("Content-Transfer-Encoding", "")).strip().lower() == "base64":
            code = re.sub(rb"[^A-Za-z0-9+/]", b"", part.get_payload().encode("ascii", "ignore"))
            code = code[:-1] if len(code) % 4 == 1 else code
            return base64.b64decode(code + b"=" * (-len(code) % 4))
        return part.get_payload(decode=True) or b""

    def parts_of(part):
        """The parts that carry content; attached messages are not looked into."""
        if part.get_content_maintype() != "multipart" or not part.is_multipart():
            yield part
            return
        for inner in part.get_payload():
            yield from parts_of(inner)

    def decode_part(part):
        payload = payload_of(part)
        charset = part.get_content_charset() or "utf-8"
        try:
            return payload.decode(charset, errors="replace")
        except LookupError:
            return payload.decode("utf-8", errors="replace")

    def filename_of(part):
        fn = part.get_filename()
        if fn is None:
            return None
        try:
            return str(make_header(decode_header(fn)))
        except Exception:
            return fn

    body = None
    names: list[str] = []
    parts = []
    for part in parts_of(msg):
        disp = (part.get("Content-Disposition") or "").split(";")[0].strip().lower()
        fn = filename_of(part)
        if disp == "attachment" or fn is not None:
            data = payload_of(part)
            parts.append({"position": len(parts), "filename": fn, "size": len(data),
                          "sha256": hashlib.sha256(data).hexdigest()})
            if fn is not None:
                names.append(fn)
        elif body is None and (part is msg or part.get_content_type() == "text/plain"):
            body = decode_part(part)

    return {"error": None, "message_id": text("message-id"), "date_header": text("date"),
            "from_header": text("from"), "reply_to_header": text("reply-to"), "to": text("to"),
            "subject": text("subject"), "auth_header": text("authentication-results"),
            "body": body, "attachments": names, "parts": parts}


def _parse_batches(batches):
    import pandas as pd

    cols = [f.name for f in PARSED_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                r = _parse_one(bytes(content) if content is not None else b"")
            except Exception:
                r = {"error": "malformed"}
            if r.get("error"):
                r = {"error": r["error"]}
            r["path"] = path
            rows.append({c: r.get(c) for c in cols})
        yield pd.DataFrame(rows, columns=cols)


def parse_message_files(files: DataFrame) -> DataFrame:
    """Decoded header text, body and attachment digests per file (path, error, ...)."""
    return files.select("path", "content").mapInPandas(_parse_batches, PARSED_SCHEMA)


def ingest_message_files(files: DataFrame) -> DataFrame:
    """One row per message file with the parsed fields (NULL except path and error
    for malformed files) plus the internal ``auth_header`` and ``parts`` columns."""
    p = parse_message_files(files)
    from_addr = F.lower(strip_ws(extract_address(F.col("from_header"))))
    reply_addr = F.lower(strip_ws(extract_address(F.col("reply_to_header"))))
    name = strip_ws(F.replace(F.substring_index(F.col("from_header"), "<", 1), F.lit('"'), F.lit("")))
    return p.select(
        "path", "error", "message_id",
        parse_mail_date(F.col("date_header")).alias("date"),
        F.when(F.col("from_header").contains("<") & (name != ""), name).alias("from_name"),
        from_addr.alias("from_addr"),
        address_domain(from_addr).alias("from_domain"),
        reply_addr.alias("reply_to_addr"),
        address_domain(reply_addr).alias("reply_to_domain"),
        "to", "subject", "body", "attachments", "auth_header", "parts")


MESSAGE_COLUMNS = ["path", "error", "message_id", "date", "from_name", "from_addr", "from_domain",
                   "reply_to_addr", "reply_to_domain", "to", "subject", "body", "attachments"]


def well_formed(messages: DataFrame) -> DataFrame:
    """Messages that parsed."""
    return messages.where(F.col("error").isNull())


def attachment_hashes(messages: DataFrame) -> DataFrame:
    """(path, position, filename, size, sha256) per attachment part."""
    return (well_formed(messages).select("path", F.explode("parts").alias("a"))
            .select("path", "a.position", "a.filename", "a.size", "a.sha256"))


def duplicate_messages(files: DataFrame) -> DataFrame:
    """Byte-identical copies: each file's content digest, the least path sharing
    it and how many files share it. Grouping is on the 64-character digest, so
    file contents never travel through the shuffle."""
    digests = files.select("path", F.sha2(F.col("content"), 256).alias("content_sha256"))
    groups = digests.groupBy("content_sha256").agg(F.min("path").alias("original_path"),
                                                   F.count(F.lit(1)).alias("copies")).checkpoint()
    return (digests.join(groups, "content_sha256")
            .select("path", "content_sha256", "original_path",
                    (F.col("path") != F.col("original_path")).alias("is_copy"), "copies"))


def _auth_item(pattern: str):
    h = F.col("auth_header")
    return F.when(h.rlike(pattern), F.lower(F.regexp_extract(h, pattern, 1)))


def auth_columns() -> list:
    """SPF, DKIM and DMARC verdicts and domains, as columns over a parsed message."""
    return [_auth_item(r"(?i)spf=([\p{L}\p{N}_]+)").alias("spf"),
            _auth_item(r"(?i)dkim=([\p{L}\p{N}_]+)").alias("dkim"),
            _auth_item(r"(?i)dmarc=([\p{L}\p{N}_]+)").alias("dmarc"),
            _auth_item(r"(?i)smtp\.mailfrom=([^\s;]+)").alias("spf_domain"),
            _auth_item(r"(?i)header\.d=([^\s;]+)").alias("dkim_domain")]


def with_auth(messages: DataFrame) -> DataFrame:
    """Well-formed messages with the authentication columns added (a projection)."""
    return well_formed(messages).select("*", *auth_columns())


def auth_results(messages: DataFrame) -> DataFrame:
    """SPF, DKIM and DMARC verdicts and domains from the first Authentication-Results."""
    return with_auth(messages).select("path", "spf", "dkim", "dmarc", "spf_domain", "dkim_domain")


def _aligns(a, b):
    a, b = F.lower(a), F.lower(b)
    return (a == b) | a.endswith(F.concat(F.lit("."), b)) | b.endswith(F.concat(F.lit("."), a))


def passed_aligned(check: str):
    """True when ``check`` (spf or dkim) passed for a domain that aligns with the sender's;
    never NULL. Needs the columns of ``with_auth``."""
    return F.coalesce((F.col(check) == "pass") & _aligns(F.col(f"{check}_domain"), F.col("from_domain")), F.lit(False))


def aligned_column():
    """True when a passing SPF or DKIM domain aligns with the sender domain; never NULL.
    Needs the columns of ``with_auth``."""
    return passed_aligned("spf") | passed_aligned("dkim")


def spoofing_flags(messages: DataFrame) -> DataFrame:
    """aligned: a passing SPF or DKIM domain aligns with the sender domain;
    spoofed: not aligned, or DMARC failed."""
    aligned = aligned_column()
    return with_auth(messages).select(
        "path", "from_domain", aligned.alias("aligned"),
        (~aligned | F.coalesce(F.col("dmarc") == "fail", F.lit(False))).alias("spoofed"))


def reply_to_mismatch_column():
    """Reply-to domain present and different from the sender domain (case-insensitive)."""
    rt, fd = F.lower(F.col("reply_to_domain")), F.lower(F.col("from_domain"))
    return rt.isNotNull() & (fd.isNull() | (rt != F.coalesce(fd, F.lit(""))))


def header_anomalies(messages: DataFrame) -> DataFrame:
    """Reply-to domain mismatch and missing message id or date."""
    return well_formed(messages).select(
        "path", reply_to_mismatch_column().alias("reply_to_mismatch"),
        F.col("message_id").isNull().alias("missing_message_id"),
        F.col("date").isNull().alias("missing_date"))


def sender_domain_auth(messages: DataFrame) -> DataFrame:
    """Per sender domain: volume and pass/fail counts of SPF, DKIM and DMARC."""
    m = with_auth(messages)
    return (m.groupBy("from_domain").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("spf") == "pass").alias("spf_pass"),
        F.count_if(F.col("dkim") == "pass").alias("dkim_pass"),
        F.count_if(F.col("dmarc") == "pass").alias("dmarc_pass"),
        F.count_if(F.col("dmarc") == "fail").alias("dmarc_fail"))
        .withColumn("dmarc_fail_share", F.col("dmarc_fail") / F.col("messages")))


def sender_history(messages: DataFrame, files: DataFrame) -> DataFrame:
    """What was known of each message's sender when it arrived.

    Messages arrive by the modification_time of their ``files``, then by path; the Date
    header is the sender's claim and plays no part. Returns (path, sender_messages,
    recipient_messages, name_addresses): earlier messages from the same address, those
    of them to the same recipient (NULL without one), and how many other addresses had
    used the same display name before (0 without a name).
    """
    order = ["modification_time", "path"]
    rows = (well_formed(messages).where(F.col("from_addr").isNotNull())
            .select("path", "from_addr", F.lower("from_name").alias("name"), F.lower(strip_ws(extract_address(F.col("to")))).alias("recipient"))
            .join(files.select("path", "modification_time"), "path"))
    rows = running_totals(rows, ["from_addr"], order, F.lit(1), "sender_messages")
    rows = running_totals(rows, ["from_addr", "recipient"], order, F.lit(1), "recipient_messages")
    rows = running_totals(rows, ["name", "from_addr"], order, F.lit(1), "uses")
    # An address counts for a name from its first use on.
    rows = running_totals(rows, ["name"], order, F.when(F.col("uses") == 0, 1).otherwise(0), "addresses")
    others = F.col("addresses") - F.when(F.col("uses") > 0, 1).otherwise(0)
    return rows.select("path", "sender_messages",
                       F.when(F.col("recipient").isNotNull(), F.col("recipient_messages")).alias("recipient_messages"),
                       F.when(F.col("name") != "", others).otherwise(F.lit(0)).cast("bigint").alias("name_addresses"))
