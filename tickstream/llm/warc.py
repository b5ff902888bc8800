"""WARC archives with an index of their records.

Writing yields an index row for each record: its file, offset, length, url and
payload digest.  Reading starts from the index: the selected records are sorted
by file and offset, neighbouring byte ranges are fetched together, and nothing
else of the archives is touched.

Pages with the same payload are stored once.  The page with the smallest id is a
``response`` record; the others are ``revisit`` records that refer to it and keep
only the headers.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.storage import open_store, publish
from tickstream.session import run_dir

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 0
JOIN_GAP = 64 * 1024
MOST_READ = 8 * 1024 * 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
INDEX = "page_id bigint, file int, offset bigint, length bigint, url string, payload_digest string, record_type string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC files name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None = None) -> bytes:
    """One gzip member with a WARC record; a revisit of ``refers_to`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    address = "".join((url or "").splitlines())
    head = ["WARC/1.1", f"WARC-Type: {RESPONSE if refers_to is None else REVISIT}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}"]
    head += [f"WARC-Target-URI: {address}"] * bool(address) + [f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = lambda text: dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write each row of ``pages`` (``page_id, url, html``) as a WARC record; returns the written index.

    NULL html is an empty payload.  Payloads under ``min_revisit_bytes`` are
    always stored in full.  Repeated rows of the page that others refer to, and rows without ``page_id``,
    are stored in full too.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("_sha", F.sha1("payload"))
    first = rows.groupBy("_sha").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1 AND _first IS NOT NULL")
    repeated = rows.join(first, "_sha", "left")
    refers = F.when((F.octet_length("payload") >= min_revisit_bytes) & (F.col("page_id") != F.col("_first")), F.col("_first"))

    def write(batches):
        part = TaskContext.get().partitionId()
        store, path = open_store(f"{folder}/{part:06d}.warc.gz")
        at = 0
        with publish(store, path) as out:
            for batch in batches:
                made = []
                for i in range(batch.num_rows):
                    page_id, url, payload, refers_to = (batch[c][i].as_py() for c in ("page_id", "url", "payload", "refers_to"))
                    digest = payload_digest(payload)
                    record = make_record(page_id, url, payload, digest, refers_to)
                    out.write(record)
                    made.append((page_id, part, at, len(record), url, digest, RESPONSE if refers_to is None else REVISIT))
                    at += len(record)
                columns = list(zip(*made)) or [()] * 7
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in INDEX.split(", ")])

    repeated.select("page_id", "url", "payload", refers.alias("refers_to")).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of the index point to.

    Returns ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload``.  Digest and size are those of the full payload; a
    revisit has them in its headers and its ``payload`` is NULL.
    """

    def read(batches):
        name, file = None, None
        for batch in batches:
            files, offsets, lengths = (batch[c].to_pylist() for c in ("file", "offset", "length"))
            start = 0
            while start < len(files):
                end = start + 1
                while (
                    end < len(files)
                    and files[end] == files[start]
                    and offsets[end] - offsets[end - 1] - lengths[end - 1] <= JOIN_GAP
                    and offsets[end] + lengths[end] - offsets[start] <= MOST_READ
                ):
                    end += 1
                if files[start] != name:
                    store, path = open_store(f"{folder}/{files[start]:06d}.warc.gz")
                    name, file = files[start], store.open_input_file(path)
                data = file.read_at(offsets[end - 1] + lengths[end - 1] - offsets[start], offsets[start])
                out = []
                for at, length in zip(offsets[start:end], lengths[start:end]):
                    at -= offsets[start]
                    warc, http, payload = parse_record(data[at : at + length])
                    full = warc["WARC-Type"] == RESPONSE
                    digest = payload_digest(payload) if full else warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = len(payload) if full else int(http["Content-Length"])
                    refers_to = _page(warc.get("WARC-Refers-To"))
                    out.append((_page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"], refers_to, digest, size, payload if full else None))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                start = end

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    return selected.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared folder and read every record back."""
    folder = run_dir(pages.sparkSession, "archives")
    return read_records(write_archives(pages, folder), folder).drop("payload")
