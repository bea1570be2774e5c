"""WARC archives: pages written as one gzip member per record, and a sequential reader.

Payloads that several pages share are stored once: the page with the smallest id keeps the response, the
others become revisit records that refer to it.  The reader decompresses a file piece by piece, takes each
record's extent from its content length, and verifies the block digest, and for responses the payload's.

Files are written by tasks under names of their own and listed in a table that holds the successful
attempts only, so a repeated task or a lost executor leaves no record twice.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.tables import read_table, stored
from ridegrid.session import fresh_dir

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 100
#: A file is closed once it holds this many compressed bytes.
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
RECORD = "urn:page:"


def file_system(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(url if "://" in url else "file:" + url if url.startswith("/") else url)


def sha256(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def header_value(value: str) -> str:
    """A value without line breaks, which would end the header."""
    return " ".join(value.split())


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, when: datetime) -> bytes:
    """One record as a gzip member; a revisit has the response's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD}{page_id}>",
        "WARC-Date": when.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": sha256(payload),
        "WARC-Block-Digest": sha256(block),
        "Content-Length": str(len(block)),
    }
    if url:
        head["WARC-Target-URI"] = header_value(url)
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{RECORD}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(lines.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of each gzip member of a stream, decompressed as it is read."""
    unpacker, out = zlib.decompressobj(wbits=31), []
    for chunk in chunks:
        while chunk:
            out.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(out)
                unpacker, out = zlib.decompressobj(wbits=31), []
    if out:
        raise ValueError("the archive ends inside a record")


def headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict:
    """Fields of a record whose lengths and digests hold; anything else is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = headers(head)
    length = int(fields["content-length"])
    block, tail = rest[:length], rest[length:]
    if len(block) != length or tail != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the content length does not match")
    if sha256(block) != fields["warc-block-digest"]:
        raise ValueError(f"{fields['warc-record-id']}: the block digest does not match")
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    if kind == "response" and sha256(payload) != fields["warc-payload-digest"]:
        raise ValueError(f"{fields['warc-record-id']}: the payload digest does not match")
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD)) if name in fields else None
    return {
        "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": number("warc-refers-to"), "payload_bytes": int(headers(http)["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files; returns ``path, records`` of the files.

    A null page counts as an empty payload.  Equal payloads are found by digest: the smallest page id of
    each digest comes from an aggregation that starts in every task, however many pages share it.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= LEAST_SHARED, F.sha2("payload", 256)))
    first = (pages.where(F.col("digest").isNotNull()).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("sharing"))
             .where("sharing > 1").select(F.col("digest").alias("shared_digest"), "first_id"))
    first = stored(first, "shared-payloads")
    typed = pages.join(first, F.col("digest") == F.col("shared_digest"), "left").select(
        "page_id", "url", "payload", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))
    folder = fresh_dir(spark, "archives")
    when = datetime.now(timezone.utc)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        path, out, records, size = None, None, 0, 0
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                if out is None:
                    path, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{path}", compression=None)
                record = warc_record(page_id, url, payload, None if pd.isna(refers_to) else int(refers_to), when)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{path}"], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{path}"], "records": [records]})

    return stored(typed.mapInPandas(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the listed files, each read once from start to end, with payloads if asked for."""
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string") + ", payload binary" * payloads
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, name = file_system(path)
                with system.open_input_stream(name, compression=None) as source:
                    rows, held = [], 0
                    for member in members(iter(lambda: source.read(READ_BYTES), b"")):
                        row = parse_record(member)
                        rows.append([row[n] for n in names])
                        held += len(row["payload"] or b"") if payloads else 100
                        if held >= 16 * READ_BYTES:
                            yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    spread = archives.select("path").repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism))
    return spread.mapInPandas(read, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and report each page's record."""
    archives = write_archives(read_table(spark, data_dir, "pages"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
