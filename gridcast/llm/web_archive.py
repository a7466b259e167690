"""Web archives (WARC) written in shards that come out the same on every run, and read back.

Records are dealt to shards by ranges of page ids, with limits taken from exact
byte counts, and sorted by id within each shard. A shard rolls over to a new
file when the compressed size is reached. Files are written under a temporary
name and renamed when complete; a manifest of the finished files is written
last, and readers open only what it lists. A task that is run again replaces
its files by equal ones.

Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with
the smallest page id holds the payload, the others refer to it.

Edge cases: a null html is an empty payload; a null url becomes an empty target;
pages without an id come last; of repeated rows the first is the response and
the others revisit it; an empty table gives an empty manifest and no records.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.shared_files import open_folder
from gridcast.session import scratch_dir

MIN_REVISIT_BYTES = 100
FILE_BYTES = 64_000_000
SHARD_BYTES = 32_000_000
NO_ID = 2**63 - 1
CAPTURE_DATE = "1970-01-01T00:00:00Z"

MANIFEST = "shard int, file string, records long, bytes long, sha256 string, first_id long, last_id long"
RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")


def _shard_starts(pages: DataFrame, shard_bytes: int) -> list[int]:
    """The first page id of every shard but the first, from byte counts over equal ranges of ids."""
    sized = pages.select("key", F.octet_length("html").alias("size")).filter(F.col("key") < NO_ID)
    low, high, total = sized.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if low is None:
        return []
    pieces = max(1000, 8 * total // shard_bytes)
    starts, todo = [], [(low, high)]
    while todo:
        low, high = todo.pop()
        step = (high - low) // pieces + 1
        part = F.floor((F.col("key") - low) / step) if step > 1 else F.col("key") - low
        rows = (sized.filter(F.col("key").between(low, high)).groupBy(part.cast("long").alias("part"))
                .agg(F.sum("size").alias("size")).collect())
        filled = 0
        for part, size in sorted(map(tuple, rows)):
            first = low + part * step
            if filled + size > shard_bytes and filled:
                starts.append(first)
                filled = 0
            filled += size
            if size > 2 * shard_bytes and step > 1:  # ids lie close together here: look again, more finely
                todo.append((first, min(high, first + step - 1)))
    return sorted(set(starts))


def _record_id(page_id: int, digest: str, number: int = 0) -> str:
    return f"<urn:page:{'none' if page_id == NO_ID else page_id}:{digest[:16]}:{number}>"


def _record(row, number: int, first_id: int | None) -> bytes:
    """One record as a gzip member. ``first_id``: the page that holds the payload, for revisits."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.html)}\r\n\r\n".encode()
    block = http if first_id is not None else http + row.html
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": _record_id(row.key, row.digest, number),
        "WARC-Date": CAPTURE_DATE,
        "WARC-Target-URI": quote(row.url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first_id is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(first_id, row.digest)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class _ShardFile:
    """One archive file under a temporary name until it is complete."""

    def __init__(self, folder: str, shard: int, number: int):
        self.fs, self.folder = open_folder(folder)
        self.shard, self.name = shard, f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}.tmp"
        self.out = self.fs.open_output_stream(self.temporary, compression=None)
        self.hash, self.records, self.bytes, self.ids = hashlib.sha256(), 0, 0, []

    def add(self, page_id: int, data: bytes) -> None:
        self.out.write(data)
        self.hash.update(data)
        self.records, self.bytes = self.records + 1, self.bytes + len(data)
        self.ids = [self.ids[0] if self.ids else page_id, page_id]

    def commit(self) -> tuple:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        return self.shard, self.name, self.records, self.bytes, self.hash.hexdigest(), *self.ids


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write every page as a record below ``folder`` and return the manifest of the files."""
    pages = pages.select(F.coalesce("page_id", F.lit(NO_ID)).alias("key"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    starts = _shard_starts(pages, shard_bytes)
    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(starts, k) for k in keys], dtype="int32")

    pages = pages.withColumn("digest", F.sha2("html", 256))
    light = pages.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).select("key", "digest")
    firsts = light.groupBy("digest").agg(F.min("key").alias("first_key"), F.count("*").alias("n")).filter("n > 1")
    # The first page of a repeated payload travels to the other pages as rows without html, so html moves only once.
    notes = light.join(firsts, "digest").select("key", "digest", "first_key").distinct()
    rows = (pages.select("key", "digest", F.lit(None).cast("long").alias("first_key"), "url", "html")
            .unionByName(notes, allowMissingColumns=True).withColumn("shard", shard_of("key"))
            .repartition("shard").sortWithinPartitions("shard", "key", "digest", F.col("first_key").isNull(), "url"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, number, note, seen = None, 0, (None, None, None), (None, None, 0)
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.html is None:
                    note = (row.key, row.digest, int(row.first_key))
                    continue
                seen = (row.key, row.digest, seen[2] + 1 if seen[:2] == (row.key, row.digest) else 0)
                first = note[2] if note[:2] == seen[:2] else None
                if first == row.key and not seen[2]:
                    first = None
                if file and (file.shard != row.shard or file.bytes >= file_bytes):
                    done.append(file.commit())
                    number, file = (number + 1 if file.shard == row.shard else 0), None
                file = file or _ShardFile(folder, row.shard, number)
                file.add(row.key, _record(row, seen[2], first))
            if done:
                yield pd.DataFrame(done, columns=names)
        if file:
            yield pd.DataFrame([file.commit()], columns=names)

    names = [c.split()[0] for c in MANIFEST.split(", ")]
    rows.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _parsed(stream) -> Iterator[tuple]:
    """The records of one uncompressed archive stream; digests are checked."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"a record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        page, refers = (fields.get(k, ":::").split(":")[2] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (int(page) if page != "none" else None, fields["WARC-Target-URI"],
               payload if fields["WARC-Type"] == "response" else None, size,
               fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"],
               int(refers) if refers and refers != "none" else None)


def read_archives(manifest: DataFrame, folder: str, batch_bytes: int = 16_000_000) -> DataFrame:
    """All records of the files that the manifest lists, one task per group of files."""
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def frame(rows: list) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = open_folder(folder)
        for name in (n for b in batches for n in b["file"]):
            rows, size = [], 0
            with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for record in _parsed(stream):
                    rows.append(record)
                    size += 500 + len(record[2] or b"")
                    if size > batch_bytes:
                        yield frame(rows)
                        rows, size = [], 0
            if rows:
                yield frame(rows)

    # A stated number of tasks: the short list of names would otherwise be read as one.
    files = max(1, manifest.count())
    return manifest.select("file").repartition(files, "file").mapInPandas(read, RECORDS)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table in the shared scratch folder and list the records read back from the files."""
    folder = scratch_dir(spark, "web-archive")
    manifest = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
