"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Equal fingerprints are merged first, so a text copied a million times is one
row.  Two fingerprints that differ in at most ``max_bits`` bits agree on one of
``max_bits + 1`` blocks of bits.  The distinct fingerprints are dealt out by
each block in turn, with that block rotated to the front; fingerprints that
share it form a subtree of a binary trie.  Each subtree is joined with itself:
node pairs are followed downwards together, a bit on which they differ uses up
the budget, and a pair over budget is dropped with all below it.  A task
reports each fingerprint's link to the smallest one it is connected with there;
connected components over these links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.components import connected_components
from armature.llm.tables import stored

BITS = 64
#: Node pairs followed at once; more wait on a stack.
FRONT = 1 << 20


def text_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles: a bit is 1 if it is set in over half of their hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return fingerprints(text)


def trie_links(keys: np.ndarray, depth: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct ``keys`` that agree on their leading ``depth`` bits and differ in 1 to ``max_bits`` others.

    A trie node is a range of the sorted keys.  Pairs of nodes are followed
    from the roots down, level by level.
    """
    if not len(keys):
        return
    prefix = keys >> (BITS - depth).astype(np.uint64)
    edges = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (depth[1:] != depth[:-1]), [True]]))
    low, high = edges[:-1], edges[1:]
    big = high - low > 1
    low, high = low[big], high[big]
    stack = [(low, high, low, high, np.zeros(len(low), int), depth[low])]
    while stack:
        a, a_end, b, b_end, used, level = stack.pop()
        if len(a) > FRONT:
            half = len(a) // 2
            stack += [tuple(x[:half] for x in (a, a_end, b, b_end, used, level)), tuple(x[half:] for x in (a, a_end, b, b_end, used, level))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single], b[single]
        near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
        if near.any():
            yield i[near], j[near]
        a, a_end, b, b_end, used, level = (x[~single] for x in (a, a_end, b, b_end, used, level))
        if not len(a):
            continue
        bit = np.uint64(1) << (BITS - 1 - level).astype(np.uint64)
        middle = [np.clip(np.searchsorted(keys, (keys[x] & ~(bit | (bit - np.uint64(1)))) | bit), x, end) for x, end in ((a, a_end), (b, b_end))]
        same = a == b
        children = []
        for left, right in ((0, 0), (1, 1), (0, 1), (1, 0)):
            lo_a, hi_a = (a, middle[0]) if left == 0 else (middle[0], a_end)
            lo_b, hi_b = (b, middle[1]) if right == 0 else (middle[1], b_end)
            cost = used + (left != right)
            live = (hi_a > lo_a) & (hi_b > lo_b) & (cost <= max_bits)
            if (left, right) == (1, 0):
                live &= ~same  # a node with itself: the mirrored pair is the same pair
            children.append(tuple(x[live] for x in (lo_a, hi_a, lo_b, hi_b, cost, level + 1)))
        stack.append(tuple(np.concatenate(x) for x in zip(*children, strict=True)))


def local_roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items the smallest index it is connected with."""
    root = np.arange(n)
    for i, j in links:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root != root[root]).any():
                root = root[root]
    return root


def _rotated(value: str, width: int, by: int) -> str:
    """SQL: the low ``width`` bits of ``value`` rotated left by ``by``; the bits above stay."""
    if by == 0:
        return value
    low = (1 << width) - 1
    if width == BITS:
        return f"(shiftleft({value}, {by}) | shiftrightunsigned({value}, {width - by}))"
    return f"(({value} & {~low}L) | (shiftleft({value}, {by}) & {low}L) | shiftrightunsigned({value} & {low}L, {width - by}))"


def _dealt(rows: DataFrame, fixed: int, max_bits: int) -> DataFrame:
    """Rows once for each block of the bits below the leading ``fixed``, with the block rotated up behind those."""
    width, turns, at = BITS - fixed, [], 0
    for k in range(max_bits + 1):
        size = (width + k) // (max_bits + 1)
        turns.append(f"struct(turn * {max_bits + 1} + {k} as turn, {_rotated('key', width, at)} as key, {fixed + size} as depth)")
        at += size
    return rows.select("fingerprint", F.explode(F.expr(f"array({', '.join(turns)})")).alias("t")).select("fingerprint", "t.*").withColumn(
        "node", F.expr(f"shiftrightunsigned(key, {BITS} - depth)")
    )


def fingerprint_links(distinct: DataFrame, max_bits: int, node_limit: int = 200_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits, directly or in steps.

    A subtree of more than ``node_limit`` fingerprints is dealt out again by
    blocks of the remaining bits, which loses no pair.  The list of such
    subtrees has at most ``(max_bits + 1) / node_limit`` rows a fingerprint.
    """
    first = _dealt(distinct.select("fingerprint", F.lit(0).alias("turn"), F.col("fingerprint").alias("key")), 0, max_bits)
    large = first.groupBy("turn", "node").count().where(F.col("count") > node_limit).select("turn", "node")
    large = stored(large, "large-trie-nodes")
    if large.isEmpty():
        dealt = first
    else:
        again = first.join(large, ["turn", "node"], "left_semi")
        parts = [_dealt(again.where(F.col("depth") == d).drop("depth", "node").withColumn("turn", F.col("turn") + 1), d, max_bits) for d in {BITS // (max_bits + 1), -(-BITS // (max_bits + 1))}]
        dealt = first.join(large, ["turn", "node"], "left_anti")
        for part in parts:
            dealt = dealt.unionByName(part)

    def join_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        for _, rows in pd.concat(parts).groupby("turn"):
            keys = rows["key"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(keys)
            own = rows["fingerprint"].to_numpy()[order]
            root = local_roots(len(own), trie_links(keys[order], rows["depth"].to_numpy(np.int64)[order], max_bits))
            linked = root != np.arange(len(root))
            yield pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    return dealt.repartition("turn", "node").select("turn", "key", "depth", "fingerprint").mapInPandas(join_tries, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``, ``group_key`` and ``text_key``.

    ``fingerprint`` is a signed integer, ``component_id`` the smallest id among
    the documents connected by links of at most ``max_bits`` differing bits,
    ``group_key`` a fingerprint of the group that tells groups apart where ids repeat,
    and ``text_key`` a 64-bit hash of the text that tells rows with one id apart.
    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other.  Null ids are ignored for ``component_id``, which is null if
    a group has no other.  Reads ``doc_id`` and ``text`` only.
    """
    signed = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint"), F.xxhash64("text").alias("text_key")), "fingerprints")
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(stored(fingerprint_links(distinct, max_bits), "fingerprint-links"))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    named = stored(named, "fingerprint-groups")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = stored(named.join(smallest, "root").select("fingerprint", "component_id", F.col("root").alias("group_key")), "fingerprint-ids")
    return signed.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id", "group_key", "text_key")
