"""WARC archives of captured pages, and their merged index.

Pages are written as WARC 1.1 records, a capture run per file, each sorted by
URL key and time.  A payload that an earlier page already has is written as a
revisit record without a body.  The index of the runs is merged into one order
by URL and time, so that all captures of a URL form one history.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000

INDEX = ("run string, url_key string, captured_at string, page_id {id}, offset long, record_type string,"
         " payload_bytes long, payload_digest string, refers_to {id}")


def url_key(url: Column) -> Column:
    """A sort key that keeps a host's pages together: `com,example,www)/path?query`."""
    parts = F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*://)?([^/?#]*)", 1)
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(F.lower(parts), r"\.")), ","), F.lit(")"), rest),
                      F.lit(""))


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload an earlier page has: (page_id, payload_digest, refers_to)."""
    long_ones = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    first = long_ones.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (long_ones.join(first.where("n > 1").drop("n"), "payload_digest")
            .where("page_id > refers_to or page_id is null").distinct())


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> None:
    """Write (page_id, url, html, captured_at) as gzipped WARC files to a new folder.

    Among equal payloads of at least `least_bytes` bytes, the page with the
    smallest page_id is a response and the others are revisits.  A missing
    payload counts as empty, a missing URL is left out of the record, and rows
    with the same page_id and payload count as one page captured twice.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), "captured_at",
                         html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                         F.sha2(F.encode(html, "UTF-8"), 256).alias("payload_digest"))
    seen = _revisits(pages.drop("html"), least_bytes).withColumnsRenamed(
        {"page_id": "_page", "payload_digest": "_digest"}).withColumn("_again", F.lit(True))
    typed = pages.join(seen, F.expr("page_id <=> _page and payload_digest = _digest"), "left")
    block = F.when(F.col("_again"), F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(F.col("_again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                        F.lit(">"))),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("X-Payload-Length", F.col("payload_bytes")),
        line("WARC-Profile", F.when(F.col("_again"), REVISIT_PROFILE)),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n\r\n"), block)
    # The text writer ends each row with the blank lines that end a WARC record.
    (typed.select(record.alias("value"), url_key(F.col("url")).alias("key"), "captured_at", "page_id")
     .sortWithinPartitions("key", "captured_at", "page_id").select("value")
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record, found by the stated lengths."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode("utf-8").split("\r\n")
        headers = dict(x.split(": ", 1) for x in lines[1:])
        length = int(headers["Content-Length"])
        yield at, headers, data[body:body + length]
        at = body + length + len(RECORD_END)


def _index_rows(schema: pa.Schema, is_number: bool):
    def page(value: str | None) -> int | str | None:
        inner = value[len("<urn:page:"):-1] if value else ""
        return (int(inner) if is_number else inner) if inner else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for offset, head, block in parse_records(zlib.decompress(content.as_buffer(), wbits=31)):
                    payload = block[block.index(b"\r\n\r\n") + 4:] if block else None
                    rows.append((path.as_py(), head.get("WARC-Target-URI"), head.get("WARC-Date"),
                                 page(head["WARC-Record-ID"]), offset, head["WARC-Type"],
                                 int(head["X-Payload-Length"]) if payload is None else len(payload),
                                 head["WARC-Payload-Digest"].removeprefix("sha256:") if payload is None
                                 else hashlib.sha256(payload).hexdigest(), page(head.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else (
                        pa.RecordBatch.from_pylist([], schema=schema))
    return run


def read_index(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """One row per record of the archives, lengths and digests taken from the bodies found."""
    ids = pa.string() if id_type == "string" else pa.int64()
    schema = pa.schema([("run", pa.string()), ("url_key", pa.string()), ("captured_at", pa.string()),
                        ("page_id", ids), ("offset", pa.int64()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", ids)])
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    rows = files.mapInArrow(_index_rows(schema, id_type != "string"),
                            INDEX.format(id="string" if id_type == "string" else "long"))
    return rows.withColumn("url_key", url_key(F.col("url_key")))


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser, so one path is replayed per row."""

    def __init__(self, runs: list[list[tuple]]) -> None:
        self.runs, self.heads, self.size = runs, [0] * len(runs), max(1, len(runs))
        self.losers = [-1] * self.size
        for run in range(len(runs)):
            self._replay(run, filling=True)

    def _key(self, run: int) -> tuple:
        rows = self.runs[run]
        return (0, *rows[self.heads[run]]) if self.heads[run] < len(rows) else (1,)

    def _replay(self, winner: int, filling: bool = False) -> None:
        node = (winner + self.size) // 2
        while node > 0:
            if self.losers[node] < 0 and filling:
                self.losers[node] = winner
                return
            if self._key(self.losers[node]) < self._key(winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        for _ in range(sum(map(len, self.runs))):
            run = self.losers[0]
            yield self.runs[run][self.heads[run]]
            self.heads[run] += 1
            self._replay(run)


def _merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = list(batches)
    if not parts or not sum(map(len, parts)):
        return
    rows = pd.concat(parts, ignore_index=True)
    keys = list(zip(rows["url_key"], rows["captured_at"].fillna(""), rows["order"], range(len(rows))))
    runs = [[keys[i] for i in places] for places in rows.groupby("run", sort=False).indices.values()]
    yield rows.iloc[[key[-1] for key in LoserTree(runs)]]


def capture_histories(index: DataFrame) -> DataFrame:
    """Merge the runs of an index into one order by URL key, time and page.

    Spark samples splitters over the full sort key, so that the captures of one
    busy URL may span several tasks.  Each task receives its piece of every run,
    still sorted, and merges them.
    """
    order = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    keyed = index.withColumn("order", F.lpad(order, 20, "0"))
    merged = (keyed.repartitionByRange("url_key", "captured_at", "order")
              .sortWithinPartitions("run", "url_key", "captured_at", "order"))
    return merged.mapInPandas(_merge_runs, merged.schema).drop("order")
