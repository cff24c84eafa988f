"""Document fingerprints that add up over paragraphs.

Each paragraph (a line of the text) is hashed to a wide vector of 32-bit
numbers, and a document's fingerprint is the sum of its paragraphs' vectors
modulo 2**32.  The order of paragraphs does not matter, and a paragraph is
inserted or deleted by adding or subtracting its vector.

The first ``EXACT`` numbers of a paragraph's vector come from a cryptographic
hash of the whole paragraph, so sums are equal only for equal multisets of
paragraphs.  The other ``SKETCH`` numbers count the paragraph's byte runs into
hashed places with hashed signs; their inner product estimates how much text
two documents share, also within paragraphs that were edited.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT, SKETCH = 32, 256
#: A byte run: the byte and the 15 before it in its paragraph.
RUN = 16
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def fingerprint(text: str) -> np.ndarray:
    """The sum of the vectors of the text's paragraphs, modulo 2**32."""
    raw = text.encode("utf-8", "replace")
    paragraphs = raw.split(b"\n")
    digests = b"".join([hashlib.shake_128(p).digest(4 * EXACT) for p in paragraphs])
    exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT).sum(axis=0, dtype=np.uint32)
    # runs start in the zeros before each paragraph, so that short paragraphs have runs as well
    padding = bytes(RUN - 1)
    data = np.frombuffer(padding + raw.replace(b"\n", b"\n" + padding), np.uint8)
    pairs = data[:-1] | data[1:].astype(np.uint16) << np.uint16(8)
    fours = pairs[:-2] | pairs[2:].astype(np.uint32) << np.uint32(16)
    eights = fours[:-4] | fours[4:].astype(np.uint64) << np.uint64(32)
    last = data[RUN - 1 :]
    keep = (last != 0) & (last != 10)
    hashes = (eights[:-8][keep] * _MIX[0]) ^ eights[8:][keep]
    hashes = (hashes ^ hashes >> np.uint64(31)) * _MIX[1]
    places = np.bincount((hashes >> np.uint64(55)).astype(np.int64), minlength=2 * SKETCH)
    return np.concatenate([exact, (places[:SKETCH] - places[SKETCH:]).astype(np.uint32)])


def replaced(whole: np.ndarray, removed: str, added: str) -> np.ndarray:
    """The fingerprint after the paragraphs of ``removed`` gave way to those of ``added``."""
    return whole - fingerprint(removed) + fingerprint(added)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, else the estimated share of text in common, from 0 to 1."""
    if (a == b).all():
        return 1.0
    x, y = (v[EXACT:].view(np.int32).astype(float) for v in (a, b))
    size = x @ x + y @ y
    return float(min(1.0, max(0.0, 2 * (x @ y) / size))) if size else 0.0


def encoded(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """Rows dealt to ranges of ``doc_id``, each range followed by the first row of the next one.

    Adds ``part`` and ``borrowed``, which marks those extra rows.  The last
    range borrows the first row of all.  The range bounds are ``parts`` ids.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("key"))
    cuts = docs.select(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    dealt = docs.withColumn("part", F.aggregate(bounds, F.lit(0), lambda n, c: n + (F.col("key") > c).cast("int")))
    firsts = [(r["part"], r["key"]) for r in dealt.groupBy("part").agg(F.min("key").alias("key")).orderBy("part").collect()]
    lenders = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    if not lenders:
        return dealt.withColumn("borrowed", F.lit(False))
    lenders = F.broadcast(docs.sparkSession.createDataFrame(lenders, "key long, lent_to int"))
    copies = F.array(F.struct("part", F.lit(False).alias("borrowed")), F.struct(F.col("lent_to").alias("part"), F.lit(True).alias("borrowed")))
    return (
        dealt.join(lenders, "key", "left")
        .withColumn("copy", F.explode(F.when(F.col("lent_to").isNull(), F.slice(copies, 1, 1)).otherwise(copies)))
        .select("doc_id", "text", "key", "copy.*")
    )


def edited_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text edited, and compare both with the next document.

    The edit replaces the last quarter of the code points by the first as many
    of the next document by ``doc_id``; the last document is followed by the
    first.  Its fingerprint is updated from the original's, paragraph by
    paragraph.  Null texts count as empty.  Rows with a null id come first;
    rows with the same id follow each other in the order of their texts.
    Reads ``doc_id`` and ``text`` only; an empty table gives an empty table.
    """
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, part, borrowed in zip(batch["doc_id"].astype("Int64").tolist(), batch["text"], batch["part"], batch["borrowed"], strict=True):
                if borrowed and before is None:
                    continue  # a second row with the borrowed id
                text = text or ""
                own = fingerprint(text)
                if before is not None:
                    old_id, old, vector = before
                    keep = len(old) - len(old) // 4
                    head = text[: len(old) - keep]
                    line = old.rfind("\n", 0, keep) + 1
                    changed = replaced(vector, old[line:], old[line:keep] + head)
                    digest = hashlib.sha256((old[:keep] + head).encode("utf-8", "replace")).hexdigest()
                    rows.append((old_id, len(old), digest, encoded(vector), encoded(changed), likeness(vector, changed), likeness(vector, own)))
                before = None if borrowed else (None if doc_id is pd.NA else doc_id, text, own)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")]).astype({"doc_id": "Int64"})

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = with_successors(docs, parts).repartition(parts, "part").sortWithinPartitions("part", "borrowed", "key", "text")
    return dealt.select("doc_id", "text", "part", "borrowed").mapInPandas(compare, RESULT)
