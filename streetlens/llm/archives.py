"""Web pages as WARC archives, and one ordered index over all captures.

Archives are gzipped WARC 1.1 files that Spark writes like any other output: a record
ends with two line breaks, which is the separator given to the text writer.  A page
with the payload of an earlier one becomes a revisit record without a payload.

Reading an archive checks every payload against its digest and gives one run of
captures per file, sorted by URL key and time.  To merge the runs, their captures are
dealt to ranges of that order, and each task merges its part of every run with a loser
tree.  Place in the archive ends the sort key, so even a URL that holds most captures
is split over many ranges.

Results for odd input: a null payload is an empty one; rows that repeat the id and the
payload of a response are responses too; rows without an id never serve as the response
of others that have one; a null URL is an empty one; an empty table gives an empty
index; further columns are passed over.
"""

from __future__ import annotations

import gzip
import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.rows import stored

BREAK = "\r\n"
LEAST_REVISIT_BYTES = 100
FILE_BYTES = 16 << 20

CAPTURES = (
    "url_key string, captured string, file string, offset long, url string, page_id long, "
    "payload_bytes long, payload_digest string, record_type string, refers_to long"
)
ORDER = ["url_key", "captured", "file", "offset"]


def _fields(**values: Column) -> Column:
    """Header lines; fields without a value are left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string")) for name, value in values.items()]
    return F.concat_ws(BREAK, *lines)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _with_responses(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the id of the response that a page repeats, else null."""
    equal = F.when(F.col("payload_bytes") >= least_bytes, F.col("payload_digest"))
    first = pages.groupBy(equal.alias("equal")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("equal is not null and n > 1").drop("n")
    joined = pages.join(first, equal == F.col("equal"), "left")
    return joined.withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))).drop("equal", "first")


def _utc_text(time: Column) -> Column:
    """A time as the archives write it, the same in every session time zone."""
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(time))
    return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))


def write_archives(pages: DataFrame, path: str, captured: Column, least_revisit_bytes: int = LEAST_REVISIT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files of about ``file_bytes`` before compression.

    ``captured`` is the time of each capture.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        # A line break inside a URL would end its header line.
        F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
        _utc_text(captured).alias("captured"),
    )
    size = rows.agg(F.avg("payload_bytes")).first()[0] or 0

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), _fields(Content_Type=F.lit("text/html; charset=utf-8"), Content_Length=F.col("payload_bytes")), F.lit(BREAK * 2))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    head = _fields(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=_record_id(F.col("page_id")),
        WARC_Refers_To=F.when(revisit, _record_id(F.col("refers_to"))),
        WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Target_URI=F.col("url"),
        WARC_Date=F.col("captured"),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("payload_digest")),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=block_bytes,
    )
    record = F.concat(F.lit(f"WARC/1.1{BREAK}"), head, F.lit(BREAK * 2), http, F.when(revisit, "").otherwise(F.col("payload")))
    (
        _with_responses(rows, least_revisit_bytes).select(record.alias("value")).write
        .option("compression", "gzip").option("lineSep", BREAK * 2).option("maxRecordsPerFile", max(1, int(file_bytes / (size + 500)))).text(path)
    )


def url_key(url: str) -> str:
    """The URL with its host turned round, so that pages of a domain sort together: com,example)/path."""
    rest = url.split("://", 1)[-1]
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + (rest[cut:] or "/")


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and payload of each record of a gzipped WARC file; offsets count unpacked bytes."""
    archive = gzip.decompress(archive)
    end = (BREAK * 2).encode()
    at = 0
    while at < len(archive):
        block = archive.index(end, at) + len(end)
        fields = dict(line.split(": ", 1) for line in archive[at:block - len(end)].decode().split(BREAK)[1:])
        stop = block + int(fields["Content-Length"])
        payload = archive.index(end, block) + len(end)
        http = dict(line.split(": ", 1) for line in archive[block:payload - len(end)].decode().split(BREAK)[1:])
        yield at, fields | {"Payload-Length": http["Content-Length"]}, archive[payload:stop]
        at = stop + len(end)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _captures(file: str, archive: bytes) -> list[tuple]:
    """The sorted run of captures of one file."""
    run = []
    for offset, fields, payload in records(archive):
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{file}: payload at {offset} does not match its digest")
        url = fields["WARC-Target-URI"]
        run.append((
            url_key(url), fields.get("WARC-Date", ""), file, offset, url, _page(fields["WARC-Record-ID"]),
            int(fields["Payload-Length"]), digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
        ))
    return sorted(run, key=lambda capture: capture[:4])


class LoserTree:
    """Merges sorted runs with one comparison per level: each inner node keeps the run that lost there."""

    def __init__(self, runs: list[list[tuple]]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        size = len(runs)
        self._losers = [0] * size
        winners = [0] * size + list(range(size))
        for node in range(size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self._losers[node] = (a, b) if self._before(a, b) else (b, a)
        self._winner = winners[1] if size > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return y is None or (x is not None and x[:4] <= y[:4])

    def __iter__(self) -> Iterator[tuple]:
        while self._heads and (head := self._heads[self._winner]) is not None:
            yield head
            run = self._winner
            self._heads[run] = next(self._runs[run], None)
            node = (run + len(self._runs)) // 2
            while node:
                if self._before(self._losers[node], run):
                    run, self._losers[node] = self._losers[node], run
                node //= 2
            self._winner = run


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives under ``path``, sorted within each file."""
    schema = _arrow_schema()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, archive in zip(batch["path"], batch["content"]):
                yield from _batches(_captures(file.as_py(), archive.as_py()), schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, CAPTURES)


def _arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in CAPTURES.split(", "))])


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key and time, over partitions that follow each other in that order.

    ``range`` numbers the partitions and ``place`` the captures of each, so the order
    survives writing.  Ranges hold about ten times the square root of all captures.
    """
    runs = stored(runs, "capture_runs")
    ranges = math.isqrt(runs.count()) // 10 + 1
    schema = _arrow_schema()
    merged_schema = schema.append(pa.field("place", pa.int64()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for batch in batches:
            for capture in zip(*(c.to_pylist() for c in batch.columns)):
                parts[capture[2]].append(capture)
        for part in parts.values():
            part.sort(key=lambda capture: capture[:4])  # linear: shuffles keep a run's order, though they don't promise it
        yield from _batches([(*capture, n) for n, capture in enumerate(LoserTree(list(parts.values())))], merged_schema)

    dealt = runs.repartitionByRange(ranges, *ORDER)
    return dealt.mapInArrow(merge, f"{CAPTURES}, place long").withColumn("range", F.spark_partition_id())
