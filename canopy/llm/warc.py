"""WARC archives of captured pages, and their capture history in global order.

Each task writes one archive (a gzip member for each record) and, beside it, an index run
sorted by URL key, time and page. Runs are merged without a global sort: key ranges, taken
from the runs' own sparse samples, are dealt to tasks, and a task merges its slice of every
run with a loser tree. A URL with very many captures is split by time.

Payloads seen more than once are stored once, in the capture with the largest page id; the
others are revisit records that refer to it.

Defined results: a null payload is empty; a null URL sorts first, as an empty key; captures
without a page id refer to the response and are responses only among themselves; rows that
repeat the largest page id are all responses; an empty table gives no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.files import open_store
from canopy.session import ship_package

_KEY = ["url_key", "captured", "page"]
RUN = pa.schema([("url_key", pa.string()), ("captured", pa.int64()), ("page", pa.int64()),
                 ("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
HISTORY = "url_key string, captured long, page long, archive string, start long, length long"
RECORD = ("page_id long, url string, captured timestamp, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string, payload binary")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top down, then path and query, lower-cased."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d+))?([^#]*)",
                     (url or "").strip(), re.IGNORECASE | re.DOTALL)
    if not found:
        return (url or "").strip().lower()
    host, port, rest = found.groups()
    port = f":{port}" if port and port not in ("80", "443") else ""
    return f"{','.join(reversed(host.lower().strip('.').split('.')))}{port}){rest.lower() or '/'}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, captured: int, payload: bytes,
           refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit holds the response's header but not its payload."""
    name = lambda i: f"<urn:capture:{'' if i is None else i}>"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    when = datetime.fromtimestamp(captured / 1e6, timezone.utc)
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page)),
            ("WARC-Date", when.strftime("%Y-%m-%dT%H:%M:%S.%fZ")),
            ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        head.insert(3, ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", name(refers_to))]
    return b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % (
        "\r\n".join(f"{k}: {v}" for k, v in head).encode(), block)


def parse(raw: bytes) -> dict:
    """Fields of one record; the payload is null for a revisit."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda k: int(n) if (n := fields[k][13:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "captured": datetime.fromisoformat(fields["WARC-Date"]),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To") if revisit else None,
            "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"][5:],
            "payload": None if revisit else payload}


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` and ``revisit`` by equal payloads of at least ``least_bytes`` bytes."""
    marked = pages.withColumn("sha", F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary")))
    long_enough = F.octet_length(F.coalesce(F.col(payload), F.lit(""))) >= least_bytes
    # partial sums come first, so a payload that many pages share costs a row for each task
    groups = (marked.where(long_enough).groupBy("sha")
              .agg(F.max(key).alias("newest"), F.count("*").alias("copies"))
              .where("copies > 1 and newest is not null").drop("copies"))
    return (marked.join(groups, "sha", "left")
            .withColumn("revisit", F.coalesce(~F.col(key).eqNullSafe(F.col("newest")), F.lit(False))
                        & F.col("newest").isNotNull())
            .withColumn("refers_to", F.when(F.col("revisit"), F.col("newest"))))


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url",
                   payload: str = "html", captured: Column | None = None,
                   least_revisit_bytes: int = 0, sample_every: int = 1000) -> None:
    """Write archives and index runs below ``folder``, a new folder all executors reach.

    ``captured`` is the capture time; without one, every capture counts as of 1970-01-01.
    """
    ship_package(pages.sparkSession)
    to_key = F.arrow_udf(lambda urls: pa.array([url_key(u) for u in urls.to_pylist()], pa.string()), "string")
    when = F.lit(0).cast("timestamp") if captured is None else captured
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"),
                        F.col(payload).alias("payload"),
                        F.coalesce(F.unix_micros(when.cast("timestamp")), F.lit(0)).alias("captured"))
    rows = mark_revisits(rows, "page", "payload", least_revisit_bytes)
    rows = rows.withColumn("url_key", to_key("url")).sortWithinPartitions(*_KEY)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root)
        name = uuid.uuid4().hex
        at = count = 0
        samples = []
        with store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out, \
                store.open_output_stream(f"{root}/{name}.run") as run_file, \
                pq.ParquetWriter(run_file, RUN) as run:
            for batch in batches:
                entries = []
                for r in batch.to_pylist():
                    member = gzip.compress(record(r["page"], r["url"], r["captured"], (r["payload"] or "").encode(),
                                                  r["refers_to"], r["revisit"]), 6, mtime=0)
                    out.write(member)
                    entries.append({k: r[k] for k in _KEY} | {
                        "archive": f"{name}.warc.gz", "start": at, "length": len(member)})
                    if count % sample_every == 0:
                        samples.append({k: r[k] for k in _KEY})
                    at, count = at + len(member), count + 1
                run.write_table(pa.Table.from_pylist(entries, RUN), row_group_size=sample_every)
        if count:
            yield pa.RecordBatch.from_pylist(
                [{"run": f"{name}.run", "captures": count, "samples": samples}],
                pa.schema([("run", pa.string()), ("captures", pa.int64()),
                           ("samples", pa.list_(pa.struct([RUN.field(k) for k in _KEY])))]))

    (rows.mapInArrow(write, "run string, captures long, samples array<struct<url_key:string,"
                            "captured:long,page:long>>")
     .write.parquet(os.path.join(folder, "manifest")))


class LoserTree:
    """Merges sorted iterators: each match's loser stays in its node, the winner moves on."""

    def __init__(self, sources: list[Iterator], key: Callable):
        self.sources, self.key = sources, key
        self.size = max(len(sources), 1)
        self.heads: list = [next(s, None) for s in sources]
        self.ranks = [self._rank(i) for i in range(len(sources))] or [(True,)]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.ranks[a] <= self.ranks[b] else (b, a)
        self.winner = winners[1] if self.size > 1 else 0

    def _rank(self, i: int) -> tuple:
        return (True,) if self.heads[i] is None else (False, self.key(self.heads[i]), i)

    def __iter__(self) -> Iterator:
        while not self.ranks[self.winner][0]:
            i = self.winner
            yield self.heads[i]
            self.heads[i] = next(self.sources[i], None)
            self.ranks[i] = self._rank(i)
            node = (i + self.size) // 2
            while node:
                other = self.losers[node]
                if self.ranks[other] < self.ranks[i]:
                    self.losers[node], i = i, other
                node //= 2
            self.winner = i


def _sort_key(row: dict) -> tuple:
    page = row["page"]
    return row["url_key"], row["captured"], page is not None, page or 0


def _slice(folder: str, run: str, low: tuple | None, high: tuple | None) -> Iterator[dict]:
    """Entries of one run from ``low`` on and below ``high``; other row groups are not read."""
    store, root = open_store(folder)
    with store.open_input_file(f"{root}/{run}") as source:
        file = pq.ParquetFile(source)
        for group in range(file.num_row_groups):
            bounds = file.metadata.row_group(group).column(0).statistics
            if bounds is not None and bounds.has_min_max and (
                    low and bounds.max < low[0] or high and bounds.min > high[0]):
                continue
            for row in file.read_row_group(group).to_pylist():
                if (low is None or _sort_key(row) >= low) and (high is None or _sort_key(row) < high):
                    yield row


def capture_history(spark: SparkSession, folder: str, range_captures: int = 20_000) -> DataFrame:
    """All captures by URL key, time and page: partitions follow each other in that order."""
    ship_package(spark)
    # the manifest has a row for each archive and a key for every thousandth capture
    manifest = spark.read.parquet(os.path.join(folder, "manifest")).toPandas()
    runs = manifest.run.tolist()
    keys = sorted({_sort_key(s.asDict() if hasattr(s, "asDict") else s) for row in manifest.samples for s in row})
    ranges = max(1, min(len(keys), -(-int(manifest.captures.sum()) // range_captures)))
    cuts = [keys[len(keys) * i // ranges] for i in range(1, ranges)]
    bounds = list(zip([None, *cuts], [*cuts, None]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                merged, block = LoserTree([_slice(folder, r, *bounds[i]) for r in runs], _sort_key), []
                for row in merged:
                    block.append(row)
                    if len(block) == 5000:
                        yield pa.RecordBatch.from_pylist(block, RUN)
                        block = []
                yield pa.RecordBatch.from_pylist(block, RUN)

    return spark.range(0, ranges, 1, ranges).mapInArrow(merge, HISTORY)


def read_captures(history: DataFrame, folder: str) -> DataFrame:
    """The records at the places that a history names, archive by archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                            ("captured", pa.timestamp("us", "UTC")), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary())])
        name, source = None, None
        for batch in batches:
            found = []
            for archive, start, length in zip(*(batch[c].to_pylist() for c in ("archive", "start", "length"))):
                if archive != name:
                    name, source = archive, store.open_input_file(f"{root}/{archive}")
                found.append(parse(gzip.decompress(source.read_at(length, start))))
            yield pa.RecordBatch.from_pylist(found, schema)

    places = history.select("archive", "start", "length").repartition("archive")
    return places.sortWithinPartitions("archive", "start").mapInArrow(read, RECORD)
