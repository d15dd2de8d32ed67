"""WARC archives of captured pages, and their globally ordered capture index.

Pages become WARC 1.1 records in gzipped part files that Spark writes, so archives can
lie in any store.  Payloads seen before are written as revisits of one response.

Reading an archive back gives a run of captures sorted by URL key and time.  Runs are
dealt into key ranges, and within a range a loser tree merges them, so the index is
ordered from the first task to the last without one place that holds all of it.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.tables import map_batches, read_table, stored, text_or_empty
from revbridge.session import new_work_dir

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: An archive is read as a whole, so this bounds a reading task's memory.
RECORDS_PER_FILE = 4000
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_SCHEMA = (
    "url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string"
)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top domain down, then path and query."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?:]*", 0)
    rest = F.regexp_replace(bare, r"^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _headers(fields: dict[str, Column]) -> Column:
    """Header lines; a NULL value leaves its line out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``page_id, url, captured, html`` as gzipped WARC files under ``path``.

    Of records with equal payloads of at least ``REVISIT_BYTES``, the one with the largest
    page id is the response and the others refer to it.  NULL html is an empty payload.
    """
    rows = pages.select("page_id", "url", "captured", text_or_empty("html").alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    repeated = stored(
        rows.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "response_id"),
        "warc-repeated-payloads",
    )
    joined = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("response_id"), F.lit(False))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    head = _headers(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
            "WARC-Date": F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("response_id").cast("string"), F.lit(">"))),
            "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
            "Payload-Length": F.col("size"),
            "URL-Key": F.regexp_replace(url_key(F.col("url")), r"[\x00-\x20\x7F]+", "%20"),
            "Content-Type": F.lit("application/http;msgtype=response"),
            "Content-Length": F.octet_length(payload) + len(HTTP_HEAD),
        }
    )
    records = joined.select(F.concat(head, F.lit(HTTP_HEAD), payload).alias("value"))
    options = {"lineSep": RECORD_END, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    records.write.options(**options).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and payload of every record of an uncompressed archive."""
    view, at, end = memoryview(content), 0, RECORD_END.encode()
    while at < len(content):
        block = content.index(end, at) + len(end)
        lines = content[at : block - len(end)].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        stop = block + int(headers["Content-Length"])
        yield headers, view[content.index(end, block, stop) + len(end) : stop]
        at = stop + len(end)


def _page(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted capture run of each archive; payloads of responses are measured anew and checked."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            captures = []
            for headers, payload in parse_archive(gzip.decompress(content.as_buffer())):
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                size = int(headers["Payload-Length"])
                if headers["WARC-Type"] == "response":
                    size = len(payload)
                    if hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {headers['WARC-Record-ID']} in {path} is damaged")
                captures.append(
                    (headers["URL-Key"], headers.get("WARC-Date", ""), _page(headers["WARC-Record-ID"]), size, digest,
                     headers["WARC-Type"], _page(headers.get("WARC-Refers-To")), path)
                )
            captures.sort(key=lambda c: (c[0], c[1], -1 if c[2] is None else c[2]))
            if captures:
                names = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
                types = [pa.int64() if field.endswith("long") else pa.string() for field in CAPTURE_SCHEMA.split(", ")]
                columns = zip(zip(*captures, strict=True), types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=names)


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root.

    An inner node keeps the loser of its match, so the next winner is found in as many
    comparisons as the tree has levels.
    """
    width = max(1, len(runs))
    sources = [iter(run) for run in runs] or [iter(())]
    heads = [next(source, None) for source in sources]

    def before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))

    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if width > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + width) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key range: rows arrive run by run, each run sorted, and leave in one order."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not rows:
        return
    keys = zip(
        rows["url_key"].to_pylist(),
        rows["captured"].to_pylist(),
        rows["page_id"].fill_null(-1).to_pylist(),
        range(len(rows)),
        strict=True,
    )
    runs: dict[str, list[tuple]] = {}
    for archive, key in zip(rows["archive"].to_pylist(), keys, strict=True):
        runs.setdefault(archive, []).append(key)
    yield from rows.take([key[-1] for key in merge_runs(list(runs.values()))]).combine_chunks().to_batches()


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture index of all archives under ``path``, ordered by URL key, time and page id.

    Range bounds include time and page id, so one URL with very many captures is spread.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    order = ["url_key", "captured", "page_id"]
    runs = stored(files.select("path", "content").transform(map_batches, _runs, CAPTURE_SCHEMA), "warc-capture-runs")
    ranges = runs.repartitionByRange(*order).sortWithinPartitions("archive", *order)
    return ranges.transform(map_batches, _merged, CAPTURE_SCHEMA)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and return their capture index.

    The table has no capture times; pages count as captured one second apart, by page id.
    A NULL page id stays NULL, and such a record is always a response.
    """
    pages = read_table(spark, folder, "pages")
    captured = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) + 1_700_000_000)
    path = new_work_dir(spark, "warc-archives")
    write_archives(pages.select("page_id", "url", "html", captured.alias("captured")), path)
    return read_captures(spark, path)
