"""Write web pages as WARC archives, and read them back.

Pages are dealt to shards by ranges of their id that hold about equal payload, and
written in order of id.  A shard's file closes once its compressed size reaches a limit.  Ranges, names,
headers and digests depend on the pages and parameters alone, so a second run
writes the same bytes.

Of pages with the same payload one is stored; the others become revisit records
that name it.  Tasks write under temporary names; only files of tasks that
succeeded are listed, moved to their final names, and then named in a manifest,
whose presence says that the archive is whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.settle import settle

SHARD_BYTES = 64 * 2**20  # payload per shard, before compression
FILE_BYTES = 8 * 2**20  # compressed size at which a file closes; a shard usually has more
RANGE_MARKS = 200  # per shard, set along the pages' bytes to find the ranges
MIN_REVISIT_BYTES = 1000
DATE = "2000-01-01T00:00:00Z"  # of pages without a crawl time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "file string, staged string, records long, bytes long"
RECORDS = "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _record(id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
            date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else f"urn:page:{id}"
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*head, "", ""]).encode("utf-8") + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline().decode("utf-8").rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))


def _revisits(pages: DataFrame) -> DataFrame:
    """(``id``, ``digest``, ``refers_to``) of pages whose payload another page stores."""
    large = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("id", "digest")
    large = settle(large, "payload-digests")
    stored = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("id").alias("n"))
    return large.join(stored.where("n > 1"), "digest").where("id < refers_to").select(
        "id", "digest", "refers_to").distinct()


def _bounds(pages: DataFrame, shards: int, mark_bytes: float) -> np.ndarray:
    """Ids that end the ranges of all shards but the last.

    A page gets a mark for every ``mark_bytes`` of its ``size``, and one for the rest
    with the chance that its share gives, decided by its id; shards get equal marks.
    """
    if shards == 1:
        return np.array([])
    chance = F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6
    marks = pages.select("id", F.floor(F.col("size") / mark_bytes + chance).cast("int").alias("n")).where("n > 0")
    steps = [k / shards for k in range(1, shards)]
    return np.array(marks.select("id", F.explode(F.sequence(F.lit(1), "n"))).agg(
        F.percentile_approx("id", steps, 100 * shards)).first()[0] or [])


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url",
                   payload: str = "html", date: str = DATE, shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` to WARC files in ``folder``.

    ``folder`` must be reachable from every executor; ids are integers.  Returns
    the manifest, also stored as ``folder``/manifest: (``file``, ``records``,
    ``bytes``).  Of equal payloads of at least 1000 bytes the page with the
    largest id holds the response.  A null payload is an empty one; rows that
    repeat an id each get a record.  Without rows the manifest is empty.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(
        F.col(payload), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    total = pages.agg(F.sum(F.octet_length(payload))).first()[0] or 0
    shards = -(-total // shard_bytes) or 1
    bounds = _bounds(pages.select(F.col(id).alias("id"), F.octet_length(payload).alias("size")),
                     shards, max(total / shards / RANGE_MARKS, 1))

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(-2**63), "left") if shards > 1 else 0,
                         index=ids.index, dtype="int32")

    # A note of what a page refers to sorts just before the page, so payloads
    # are shuffled once and never joined.
    notes = _revisits(rows).select("id", F.lit(None).cast("string").alias("url"),
                                   F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    every = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)
    dealt = every.withColumn("shard", shard("id")).repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "id", "digest", F.col("payload").isNotNull(), "url")
    staging = f"{folder}/staging-{uuid.uuid4().hex}"
    staged = settle(dealt.mapInPandas(
        lambda batches: _write_shards(batches, staging, date, file_bytes), FILES), "warc-files")
    moved = staged.repartition(max(1, staged.count())).mapInPandas(
        lambda batches: _publish(batches, folder), "file string, records long, bytes long")
    moved.write.parquet(f"{folder}/manifest")
    store, path = fs.FileSystem.from_uri(staging)
    if store.get_file_info(path).type != fs.FileType.NotFound:
        store.delete_dir(path)  # files of failed attempts
    return spark.read.parquet(f"{folder}/manifest")


def _write_shards(batches: Iterator[pd.DataFrame], staging: str, date: str,
                  file_bytes: int) -> Iterator[pd.DataFrame]:
    store, path = fs.FileSystem.from_uri(f"{staging}/{uuid.uuid4().hex}")
    store.create_dir(path, recursive=True)
    out, shard, part, records, size, note = None, None, 0, 0, 0, None
    done = []

    def close() -> None:
        out.close()
        name = f"shard-{shard:06d}-{part:04d}.warc.gz"
        done.append((name, f"{path}/{name}", records, size))

    for batch in batches:
        for row in batch.itertuples(index=False):
            id = "" if pd.isna(row.id) else str(int(row.id))
            if row.payload is None:
                note = id, row.digest, str(int(row.refers_to))
                continue
            if out and (row.shard != shard or size >= file_bytes):
                close()
                out, part = None, part + 1 if row.shard == shard else 0
            if not out:
                shard, records, size = row.shard, 0, 0
                out = store.open_output_stream(
                    f"{path}/shard-{shard:06d}-{part:04d}.warc.gz", compression=None)
            refers_to = note[2] if note and note[:2] == (id, row.digest) else None
            member = zlib.compressobj(6, zlib.DEFLATED, 31)  # its gzip header has no time
            raw = member.compress(_record(id, row.url, row.payload, row.digest, refers_to, date))
            raw += member.flush()
            out.write(raw)
            records, size = records + 1, size + len(raw)
    if out:
        close()
    yield pd.DataFrame(done, columns=["file", "staged", "records", "bytes"])


def _publish(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.itertuples():
            # A retried task finds what it has moved before.
            if store.get_file_info(row.staged).type != fs.FileType.NotFound:
                store.move(row.staged, f"{path}/{row.file}")
        yield batch[["file", "records", "bytes"]]


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row of ``RECORDS`` per record of the files that ``manifest`` lists.

    Size and digest are those of the full payload, also for a revisit, which
    holds none.  A stored payload that doesn't match its digest raises an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b["file"]):
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as file:
                rows = []
                for head, block in read_records(file):
                    rows.append(_described(head, block))
                    if len(rows) == 10_000:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    files = manifest.select("file")
    return files.repartition(max(1, files.count())).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype(object)


def _described(head: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = head["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{head['WARC-Record-ID']}: the payload doesn't match its digest")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = [head[k].removeprefix("<urn:page:").rstrip(">") or None if k in head else None
              for k in ("WARC-Record-ID", "WARC-Refers-To")]
    return number[0], head["WARC-Target-URI"], size, digest, kind, number[1]
