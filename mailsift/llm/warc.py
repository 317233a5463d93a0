"""WARC archives of web pages: written with an index, read by byte ranges.

Each Spark task writes one archive under a name of its own and returns index
rows (archive, offset, length, url, digest). Only rows of tasks that finished
reach the index, so the archives of lost or repeated attempts are never read.
Readers sort the selected index rows and fetch neighbouring records together.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import saved

#: Records that lie this close are read together, up to the second number of bytes.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, page_id long, url string, digest string"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as Spark gives for its folders."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _record_id(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def build_record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None, revisit: bool = False) -> bytes:
    """One WARC record, compressed by itself: a response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(record: bytes) -> dict:
    """Headers of a record as written by ``build_record``, with its payload."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each of ``pages`` (page_id, url, html) and return the saved index.

    The payload is the HTML in UTF-8; NULL counts as empty. Of pages with equal
    payloads of ``least_bytes`` or more, the one with the least page_id is stored
    and the others revisit it. Rows that repeat the least id are all stored, and
    pages without an id revisit it unless no page with that payload has one.
    """
    html = F.coalesce("html", F.lit(""))
    found = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    repeated = saved(found.where(F.octet_length("html") >= least_bytes).groupBy("sha1")
                     .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    records = found.join(repeated, "sha1", "left").withColumn(
        "revisit", F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for r in batch.itertuples(index=False):
                    digest = base64.b32encode(bytes.fromhex(r.sha1)).decode()
                    record = build_record(r.page_id, r.url, r.html.encode(), digest, r.first_id, r.revisit)
                    out.write(record)
                    rows.append((name, offset, len(record), r.page_id, r.url, digest))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=["archive", "offset", "length", "page_id", "url", "digest"])

    return saved(records.mapInPandas(write, INDEX_SCHEMA), "warc-index")


def byte_ranges(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """(first, last) positions of sorted records to be read in one go."""
    first = 0
    for k in range(1, len(offsets) + 1):
        if k == len(offsets) or offsets[k] - offsets[k - 1] - lengths[k - 1] > MAX_GAP \
                or offsets[k] + lengths[k] - offsets[first] > MAX_READ:
            yield first, k - 1
            first = k


def read_records(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records that the rows of ``index`` point to, one row each: page_id, url
    (as stored, control characters escaped), record_type, refers_to, payload_digest,
    payload_bytes and, if asked for, the payload (empty for a revisit)."""
    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
              + ", payload binary" * with_payload)
    columns = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open_folder(folder)
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                offsets, lengths = rows["offset"].tolist(), rows["length"].tolist()
                with store.open_input_file(f"{path}/{archive}") as f:
                    for first, last in byte_ranges(offsets, lengths):
                        start = offsets[first]
                        data = f.read_at(offsets[last] + lengths[last] - start, start)
                        found = [parse_record(data[o - start:o - start + n])
                                 for o, n in zip(offsets[first:last + 1], lengths[first:last + 1])]
                        out = pd.DataFrame(found, columns=columns)
                        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("archive", "offset", "length").repartitionByRange(parts, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInPandas(read, schema))
