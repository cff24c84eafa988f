"""Remove every byte that lies in a long string which also occurs elsewhere in the corpus.

Sorting a suffix for every byte would move hundreds of bytes for each byte of
text.  This operator reaches the same result from far fewer positions.  In each
window of 400 bytes the smallest of its leading hashes marks an anchor.
Equal windows have equal anchors, wherever they are, so only anchors whose
surroundings occur twice can lie in repeated windows.

1. Consecutive windows with one anchor form a stretch.  A stretch is sent as a
   hash of the 256 bytes that all its windows share and one of all its bytes.
2. A stretch that occurs twice as a whole is repeated.  One whose core alone
   occurs twice is looked at again window by window; these lie where a repeat
   begins or ends.
3. The repeated windows of a document are merged to spans of bytes.

Fifty words take about 300 bytes in one language and 700 in another.  So the
same steps also run over words in place of bytes, with windows of 50 words;
white space between words makes no difference there.

All counts are grouped sums, combined before they are shuffled, so a passage
that a third of all documents share is never gathered in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.tables import stored

#: Texts are hashed together up to about this many bytes or words, and longer ones in pieces of this many windows.
CHUNK = 1 << 18
_WORD = re.compile(rb"\S+")
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    out = a * _MIX[0]
    out ^= out >> np.uint64(29)
    out += b
    out *= _MIX[1]
    out ^= out >> np.uint64(32)
    return out


def byte_units(raw: bytes) -> np.ndarray:
    """The bytes of a text as numbers."""
    return np.frombuffer(raw, np.uint8)


def word_units(raw: bytes) -> np.ndarray:
    """A hash of each word of a text."""
    return np.fromiter((xxhash.xxh64_intdigest(m[0]) for m in _WORD.finditer(raw)), np.uint64)


class Measure(NamedTuple):
    """How long a string must be to count as repeated, and in which units.

    ``core`` and ``short`` are powers of two; a core is longer than half a window.
    """

    units: Callable[[bytes], np.ndarray]
    window: int
    core: int
    short: int

    @property
    def reach(self) -> int:
        """How far a core can lie behind the start of its window."""
        return self.window - self.core


BYTES, WORDS = Measure(byte_units, 400, 256, 16), Measure(word_units, 50, 32, 4)


def run_hashes(data: np.ndarray, measure: Measure) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``short`` and of the ``core`` units that start at each position, by doubling."""
    hashes, size, short = data, 1, None
    if data.dtype == np.uint8:
        pairs = data[:-1] | data[1:].astype(np.uint16) << np.uint16(8)
        fours = pairs[:-2] | pairs[2:].astype(np.uint32) << np.uint32(16)
        hashes, size = fours[:-4] | fours[4:].astype(np.uint64) << np.uint64(32), 8
    while size < measure.core:
        hashes = _joined(hashes[:-size], hashes[size:])
        size *= 2
        short = hashes if size == measure.short else short
    return short, hashes


def window_hashes(cores: np.ndarray, at: np.ndarray, measure: Measure) -> np.ndarray:
    """Hashes of the windows at positions ``at``: two overlapping cores cover a window."""
    return _joined(cores[at], cores[at + measure.reach])


def stretches(texts: list[np.ndarray], measure: Measure) -> tuple[np.ndarray, ...]:
    """Of every stretch: its text's index, first and last window, core hash and whole hash."""
    data, window, reach = np.concatenate(texts), measure.window, measure.reach
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    short, cores = run_hashes(data, measure)
    count = len(data) - window + 1
    marks = (short[: len(cores)] >> np.uint64(32) << np.uint64(32)) | np.arange(len(cores), dtype=np.uint64)
    size = 1
    while 2 * size <= reach + 1:
        marks = np.minimum(marks[:-size], marks[size:])
        size *= 2
    rest = reach + 1 - size
    marks = np.minimum(marks[: len(marks) - rest], marks[rest:])[:count]  # the smallest hash of each window, then its place
    anchors = (marks & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), ends - starts)[:count]
    inside = np.arange(count) + window <= ends[owner]
    change = np.flatnonzero((anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])) + 1
    first, last = np.concatenate([[0], change]), np.concatenate([change, [count]]) - 1
    valid = inside[first]
    first, last = first[valid], last[valid]
    anchor, own = anchors[first], owner[first]
    shape = ((last - first) * window + anchor - first).astype(np.uint64)
    whole = _joined(_joined(window_hashes(cores, first, measure), window_hashes(cores, last, measure)), shape * _MIX[2])
    return own, first - starts[own], last - starts[own], cores[anchor], whole


def _pieces(text: str | None, measure: Measure) -> Iterator[tuple[int, np.ndarray]]:
    """The text's units from every ``CHUNK``-th window on, with the windows that start before the next piece."""
    units = measure.units((text or "").encode("utf-8", "replace"))
    for at in range(0, len(units) - measure.window + 1, CHUNK):
        yield at, units[at : at + CHUNK + measure.window - 1]


def _chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows whose last field is a piece of text, together up to about ``CHUNK`` units."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _find_stretches(batches: Iterator[pd.DataFrame], measure: Measure = BYTES) -> Iterator[pd.DataFrame]:
    """Every stretch of every text; one that crosses two pieces comes in two parts."""
    for batch in batches:
        pieces = ((key, at, units) for key, text in zip(batch["row_key"].tolist(), batch["text"], strict=True) for at, units in _pieces(text, measure))
        for rows in _chunks(pieces):
            own, first, last, core, whole = stretches([r[-1] for r in rows], measure)
            keys, shift = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])[own]
            yield pd.DataFrame({"row_key": keys[own], "first": first + shift, "last": last + shift, "core": core.view(np.int64), "whole": whole.view(np.int64)})


def _open_windows(batches: Iterator[pd.DataFrame], measure: Measure = BYTES) -> Iterator[pd.DataFrame]:
    """Every window of the listed stretches, with its hash."""
    for batch in batches:
        pieces = (
            (key, at, inside, units)
            for key, spans, text in zip(batch["row_key"].tolist(), batch["spans"], batch["text"], strict=True)
            for at, units in _pieces(text, measure)
            if (inside := [s for s in spans if at <= s["first"] < at + CHUNK])
        )
        for rows in _chunks(pieces):
            _, cores = run_hashes(np.concatenate([r[-1] for r in rows]), measure)
            start, found = 0, []
            for key, at, spans, units in rows:
                for span in spans:
                    own = np.arange(span["first"], span["last"] + 1)
                    found.append((np.full(len(own), key), own, np.full(len(own), span["core"]), own - at + start))
                start += len(units)
            keys, first, core, places = map(np.concatenate, zip(*found, strict=True))
            yield pd.DataFrame({"row_key": keys, "first": first, "core": core, "whole": window_hashes(cores, places, measure).view(np.int64)})


def merged_spans(windows: np.ndarray, size: int) -> list[dict[str, int]]:
    """Maximal runs of units covered by windows of ``size``, given as ``first << 32 | last`` for each row of them."""
    windows = np.sort(windows)
    starts, ends = windows >> 32, np.maximum.accumulate((windows & 0xFFFFFFFF) + size)
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return [{"start": a, "end": b} for a, b in zip(starts[[0, *breaks]].tolist(), ends[[*(breaks - 1), -1]].tolist(), strict=True)]


def repeated_windows(docs: DataFrame, measure: Measure) -> DataFrame:
    """``row_key``, ``first``, ``last``: runs of windows that occur at two places or more.

    ``docs`` has ``row_key``, a hash of the row, and ``text``.  Rows with one
    key have the same text, so they share their result.
    """
    found = stored(docs.mapInPandas(lambda batches: _find_stretches(batches, measure), "row_key long, first int, last int, core long, whole long"), "stretches")
    cores = found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    cores = stored(cores.select("core", (F.col("low") == F.col("high")).alias("alike")), "shared-cores")  # read back plain, so that a hot core can be split
    shared = stored(found.join(cores, "core"), "shared-stretches")
    mixed = shared.where("not alike")
    kinds = mixed.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "first", "last")).alias("sample"))
    kinds = stored(kinds, "stretch-kinds")
    known = mixed.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    # one sample of each kind is opened: a window may also repeat between kinds
    opened = kinds.groupBy("sample.row_key").agg(F.collect_list(F.struct("core", "sample.first", "sample.last")).alias("spans"))
    opened = docs.dropDuplicates(["row_key"]).join(opened, "row_key")
    windows = stored(opened.mapInPandas(lambda batches: _open_windows(batches, measure), "row_key long, first int, core long, whole long"), "open-windows")
    twice = windows.groupBy("core", "whole").count().where("count > 1").select("core", "whole")
    edges = windows.join(twice, ["core", "whole"], "left_semi").select("row_key", "first", F.col("first").alias("last"))
    return shared.where("alike").select("row_key", "first", "last").union(known.select("row_key", "first", "last")).union(edges)


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its ``row_key``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))


def _spans(keyed: DataFrame, measure: Measure, name: str) -> DataFrame:
    """``row_key`` and, as column ``name``, the repeated spans of each row that has any."""
    found = repeated_windows(keyed.select("row_key", "row.text"), measure)
    size = measure.window
    join_up = F.pandas_udf(lambda windows: windows.map(lambda w: merged_spans(w, size)), "array<struct<start:int,end:int>>")
    # plain numbers reach Python as arrays, structs as an object for each field
    windows = F.collect_list(F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("last").cast("long")))
    spans = found.groupBy("row_key").agg(windows.alias("windows")).select("row_key", join_up("windows").alias(name))
    return stored(spans, "repeated-spans")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``spans``, the byte ranges to remove.

    A byte is removed if a string of 400 bytes that covers it also starts
    anywhere else, in the same text or another one, judged on the input.
    Null texts count as empty; texts shorter than 400 bytes keep all.
    Copies of a row are repeats of each other.  Other columns stay as they are,
    whatever their names.
    """
    keyed = _keyed(docs)
    return keyed.join(_spans(keyed, BYTES, "spans"), "row_key", "left").drop("row_key")


def without_spans(raw: bytes, spans: list | None) -> bytes:
    """The bytes outside ``spans``, which come in order and may overlap."""
    kept, at = [], 0
    for span in spans if spans is not None else []:
        kept.append(raw[at : span["start"]])
        at = max(at, span["end"])
    return b"".join([*kept, raw[at:]])


def removal_digests(spans: DataFrame) -> DataFrame:
    """Per row of ``repeated_spans``: sizes and the SHA-256 of what stays."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
            kept = [without_spans(t, s) for t, s in zip(raw, batch["spans"], strict=True)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n_bytes": [len(t) for t in raw],
                "n_removed": [len(t) - len(k) for t, k in zip(raw, kept, strict=True)],
                "n_spans": [0 if s is None else len(s) for s in batch["spans"]],
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
            })

    return spans.select("row.doc_id", "row.text", "spans").mapInPandas(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def word_places(raw: bytes, spans: list | None) -> list[dict[str, int]]:
    """Spans of words as spans of bytes."""
    if spans is None:
        return []
    places = np.fromiter((m.span() for m in _WORD.finditer(raw)), np.dtype((np.int64, 2)))
    return [{"start": int(places[s["start"], 0]), "end": int(places[s["end"] - 1, 1])} for s in spans]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the strings of 400 bytes and the passages of 50 words in ``text`` that occur more than once.

    Both are judged on the input.  Bytes of a character cut in half are
    dropped.  A null text stays null.
    """

    def without(text: str | None, strings: list | None, passages: list | None) -> str | None:
        if text is None or (strings is None and passages is None):
            return text
        raw = text.encode("utf-8", "replace")
        spans = [*(strings if strings is not None else []), *word_places(raw, passages)]
        return without_spans(raw, sorted(spans, key=lambda s: s["start"])).decode("utf-8", "ignore")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, strings: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([without(*row) for row in zip(texts, strings, passages, strict=True)], dtype=object)

    keyed = _keyed(docs)
    found = keyed.join(_spans(keyed, BYTES, "strings"), "row_key", "left").join(_spans(keyed, WORDS, "passages"), "row_key", "left")
    return found.select(*[cut("row.text", "strings", "passages").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
