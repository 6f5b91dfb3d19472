"""Web archives in WARC format with a two-level index of captures.

Pages are sorted by reversed-host URL key and written as compressed WARC records, one archive per
task. Index lines go into compressed blocks in the same order; a sparse directory keeps the first
and last key of each block. A lookup searches the directory, then the block, then reads only the
record's bytes. Files are named by attempt and count only once the directory lists them, so a task
that ran twice leaves no double records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import table, written
from sensorwatch.session import run_folder

REVISIT_BYTES = 100          # smaller payloads are always stored
BLOCK_LINES = 3000           # index lines in a block
BLOCK_BYTES = 16 << 20       # compressed record bytes that a block covers
ARCHIVE_BYTES = 1 << 30      # size at which a task starts its next archive

DIRECTORY = "first_key binary, last_key binary, archive string, index string, offset long, length long, n int"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def url_key(url):
    """Sort key of a URL: host labels reversed, then the rest (``com,example)/path``)."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one uncompressed record; the digest of a response is taken from its payload."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"

    def page(name: str) -> int | None:
        text = fields.get(name, "<urn:page:>")[10:-1]
        return int(text) if text else None

    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": url and re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
            "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the block directory.

    Of equal payloads of at least ``REVISIT_BYTES``, the smallest page id is stored and the others
    refer to it; pages without an id are stored whole, as are rows repeating the smallest id. Null
    html is an empty payload, null URLs have no target. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    first = pages.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    # References travel as small rows of their own and are sorted just before the pages they belong
    # to, so payloads are shuffled once only.
    keyed = pages.withColumn("key", url_key(F.col("url")).cast("binary"))
    references = keyed.select("key", "page_id", "digest").join(first, "digest").where("first < page_id").select(
        "key", "page_id", F.lit(None).cast("string").alias("url"), F.lit(0).cast("long").alias("size"), "digest",
        F.col("first").alias("refers_to"), F.lit(None).cast("binary").alias("payload")).distinct()
    planned = references.union(keyed.select(
        "key", "page_id", "url", "size", "digest", F.lit(None).cast("long").alias("refers_to"), "payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        done: list[dict] = []
        lines: list[bytes] = []
        keys: list[bytes] = []
        archive = index = None
        name, at, index_at, block_at = "", 0, 0, 0
        owner, references = None, {}      # references of the page at hand, by digest

        def close_block() -> None:
            nonlocal index_at, block_at
            if lines:
                block = _member(b"\n".join(lines))
                index.write(block)
                done.append({"first_key": keys[0], "last_key": keys[-1], "archive": f"{name}.warc.gz", "index": f"{name}.cdx.gz",
                             "offset": index_at, "length": len(block), "n": len(lines)})
                index_at += len(block)
            lines.clear()
            keys.clear()
            block_at = at

        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if (row["key"], row["page_id"]) != owner:
                    owner, references = (row["key"], row["page_id"]), {}
                if row["refers_to"] is not None:
                    references[row["digest"]] = row["refers_to"]
                    continue
                if archive is None or at >= ARCHIVE_BYTES:
                    if archive is not None:
                        close_block()
                        archive.close()
                        index.close()
                    name, at, index_at, block_at = uuid.uuid4().hex, 0, 0, 0
                    archive = store.open_output_stream(f"{root}/{name}.warc.gz", compression=None)
                    index = store.open_output_stream(f"{root}/{name}.cdx.gz", compression=None)
                data = _member(record(row["page_id"], row["url"], row["payload"] or b"", row["size"], row["digest"], references.get(row["digest"]), date))
                archive.write(data)
                # Keys are percent-free text without line breaks or tabs once written in hex.
                lines.append(b"%s\t%d\t%d" % (row["key"].hex().encode(), at, len(data)))
                keys.append(row["key"])
                at += len(data)
                if len(lines) >= BLOCK_LINES or at - block_at >= BLOCK_BYTES:
                    close_block()
        if archive is not None:
            close_block()
            archive.close()
            index.close()
            columns = {c: [d[c] for d in done] for c in done[0]}
            columns["n"] = pa.array(columns["n"], pa.int32())
            yield pa.record_batch({c: v if isinstance(v, pa.Array) else pa.array(v, pa.binary() if c.endswith("key") else None) for c, v in columns.items()})

    return written(planned.repartitionByRange("key", "page_id").sortWithinPartitions(
        "key", "page_id", F.col("refers_to").asc_nulls_last()).mapInArrow(run, DIRECTORY), "directory")


def read_records(directory: DataFrame, folder: str, keys: list[bytes] | None = None) -> DataFrame:
    """Records behind the blocks of ``directory``: all, or those whose URL key is in ``keys``."""
    wanted = None if keys is None else sorted(set(keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for block in batch.to_pylist():
                with store.open_input_file(f"{root}/{block['index']}") as file:
                    file.seek(block["offset"])
                    lines = [line.split(b"\t") for line in zlib.decompress(file.read(block["length"]), 31).split(b"\n")]
                if wanted is not None:
                    hexed = [line[0] for line in lines]
                    picked = []
                    for key in wanted:
                        at = bisect_left(hexed, key.hex().encode())
                        while at < len(hexed) and hexed[at] == key.hex().encode():
                            picked.append(lines[at])
                            at += 1
                    lines = picked
                held, size = [], 0
                with store.open_input_file(f"{root}/{block['archive']}") as file:
                    for _, offset, length in lines:
                        file.seek(int(offset))
                        held.append(parse_record(zlib.decompress(file.read(int(length)), 31)))
                        size += held[-1]["payload_bytes"]
                        if size > 8 << 20:
                            yield pa.record_batch({c: pa.array([h[c] for h in held], types.get(c, pa.string())) for c in names})
                            held, size = [], 0
                if held:
                    yield pa.record_batch({c: pa.array([h[c] for h in held], types.get(c, pa.string())) for c in names})

    return directory.mapInArrow(run, RECORDS)


def lookup(directory: DataFrame, folder: str, urls: list[str]) -> DataFrame:
    """Captures of the given URLs, reading only the index blocks and records that hold them."""
    spark = directory.sparkSession
    keys = [bytes(r[0]) for r in spark.createDataFrame([(u,) for u in urls], "url string").select(
        url_key(F.col("url")).cast("binary")).collect()] if urls else []
    near = F.exists(F.array(*map(F.lit, keys)), lambda k: (F.col("first_key") <= k) & (k <= F.col("last_key"))) if keys else F.lit(False)
    return read_records(directory.where(near), folder, keys)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back through the index."""
    folder = run_folder(spark, "archives")
    directory = write_archives(table(spark, tables_dir, "pages"), folder)
    return read_records(directory.repartition("archive", "offset"), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
