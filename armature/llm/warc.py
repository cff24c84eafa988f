"""Write web pages as WARC archives, read them back and merge their indexes.

Pages are written as records of gzipped archives by Spark's text writer, so any
file system it knows will do.  A page whose payload was captured before becomes
a revisit record that names the first capture.  Reading an archive back gives a
run of index entries, sorted by URL key and time.  Sampled entries split the
key space into ranges; each range merges its slices of all runs with a loser
tree, which yields every URL's captures in order over the whole crawl.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.tables import drawn, stored
from armature.plans.workspace import run_folder

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
ENTRY = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_NAMES = [c.split()[0] for c in ENTRY.split(", ")]


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the text's UTF-8 bytes in upper-case base32."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    fives = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*fives)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(column: str) -> Column:
    return F.format_string("<urn:page:%s>", F.coalesce(F.col(column).cast("string"), F.lit("")))


def records(pages: DataFrame, captured_at: Column, min_bytes: int = 0) -> DataFrame:
    """One column ``value``: the WARC record of each row of ``page_id``, ``url`` and ``html``.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    id is a response and the others revisit it.  A null payload is empty; white
    space in a URL is left out; a null id counts after all others.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"), payload.alias("payload"), captured_at.alias("at"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce((F.col("bytes") >= min_bytes) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False))
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "payload"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn("first_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Payload-Length: "), F.col("bytes").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return rows.select(F.concat(header, F.lit(END), block).alias("value"))


def write_archives(lines: DataFrame, path: str, records_per_file: int = 50_000) -> None:
    """Write records as gzipped WARC files of at most ``records_per_file`` records."""
    lines.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def url_key(url: str) -> str:
    """The URL with its host reversed, without scheme, ``www`` and fragment, so that a site's pages sort together."""
    rest = url.split("://", 1)[-1].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().removeprefix("www.").split("."))) + ")" + (slash or "/") + path


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and HTTP payload of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        stop = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:stop].decode("utf-8").split("\r\n")[1:])
        start, size = stop + 4, int(fields["Content-Length"])
        body = archive.index(b"\r\n\r\n", start) + 4
        yield fields, archive[body : start + size]
        at = start + size + 4


def _number(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def index_run(archive: bytes) -> list[tuple]:
    """The archive's index entries, sorted by URL key, time and id.  Digests of responses are taken anew from the payload."""
    entries = []
    for fields, payload in read_records(archive):
        kind = fields["WARC-Type"]
        if kind == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        else:
            size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        target = _number(fields["WARC-Refers-To"]) if kind == "revisit" else None
        entries.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], _number(fields["WARC-Record-ID"]), size, digest, kind, target))
    return sorted(entries, key=_order)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2]


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the winner goes up."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [-1] * max(len(runs), 1)
        for i in range(len(runs)):
            self._play(i)

    def _next(self, run: int) -> tuple:
        entry = next(self.runs[run], None)
        return (1,) if entry is None else (0, _order(entry), run, entry)

    def _play(self, run: int) -> None:
        """Replay the matches from a leaf to the root; an empty node waits for its second player."""
        node = (run + len(self.runs)) // 2
        while node > 0:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self.heads[self.losers[node]][:3] < self.heads[run][:3]:
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and len(self.heads[winner := self.losers[0]]) > 1:
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def merged_index(spark, path: str) -> DataFrame:
    """Index entries of all archives under ``path``, each range of URL keys in order; ``key_range`` orders the ranges."""
    entry_rows = f"array<struct<{', '.join(f'{n}:{t}' for n, t in (c.split() for c in ENTRY.split(', ')))}>>"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                if entries := index_run(gzip.decompress(content)):
                    yield pd.DataFrame({"run": [name], "entries": [[dict(zip(_NAMES, e, strict=True)) for e in entries]]})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = stored(archives.mapInPandas(read, f"run string, entries {entry_rows}"), "index-runs")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = runs.select(F.explode("entries").alias("e")).select("e.url_key", "e.captured_at", F.coalesce("e.page_id", F.lit(-1)).alias("page_id"))
    total = runs.agg(F.sum(F.size("entries"))).first()[0] or 0
    sample = sorted(tuple(r) for r in entries.where(drawn(50 * parts, total, "url_key", "captured_at", "page_id")).collect())
    cuts = sample[len(sample) // parts :: max(len(sample) // parts, 1)] if sample else []

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, run in zip(batch["run"], batch["entries"], strict=True):
                by_range: dict[int, list] = {}
                for e in run:
                    own = (e["url_key"], e["captured_at"], -1 if e["page_id"] is None else e["page_id"])
                    by_range.setdefault(bisect_right(cuts, own), []).append(e)
                if by_range:
                    yield pd.DataFrame({"key_range": list(by_range), "run": name, "entries": list(by_range.values())})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_range: dict[int, list] = {}
        for batch in batches:
            for key_range, run in zip(batch["key_range"], batch["entries"], strict=True):
                by_range.setdefault(key_range, []).append([tuple(e[n] for n in _NAMES) for e in run])
        for key_range in sorted(by_range):
            out = pd.DataFrame(list(LoserTree(by_range.pop(key_range))), columns=_NAMES)
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"}).assign(key_range=key_range)

    dealt = runs.mapInPandas(slices, f"key_range int, run string, entries {entry_rows}").repartition(parts, "key_range")
    return dealt.select("key_range", "entries").mapInPandas(merge, f"{ENTRY}, key_range int")


def archive_pages(pages: DataFrame, captured_at: Column, min_bytes: int = 0) -> DataFrame:
    """Write all pages to archives in a new folder and return the merged index read back from them."""
    spark = pages.sparkSession
    path = run_folder(spark, "warc")
    write_archives(records(pages, captured_at, min_bytes), path)
    return merged_index(spark, path)
