"""Find documents that hold passages of a benchmark.

Every document is cut into overlapping windows, each longer than the passage it
is compared with.  A window is a candidate if the passage's words in it weigh
enough for a copy; rare words weigh more.  Candidates are then checked word by
word: the longest common subsequence with the passage, and whether the
passage's answer, its closing words, is there as well.  A reworded copy passes
with a shorter subsequence if it has the answer.

The benchmark is the stated query set: it is searched in blocks of
``BLOCK`` passages, and only blocks are sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256
#: Words in a block; windows are runs of whole blocks.
HALF = 24
ANSWER_WORDS = 6
#: So many of the closing words are looked up to find where a reworded copy may end.
CLOSING = 3
#: Words of a document whose scores are held at once; a multiple of ``HALF``.
PIECE = 512 * HALF
MATCHES = "array<struct<item_id:long,cosine:double,common:double,answer:boolean>>"
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The text's words in lower case without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def common_share(passage: list[bytes], words: list[bytes]) -> float:
    """Length of the longest common subsequence as a share of the passage, by bit-parallel rows."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in words:
        if hit := places.get(word):
            both = row & hit
            row = (row + both | row - both) & full
    return (len(passage) - row.bit_count()) / max(len(passage), 1)


class PassageIndex:
    """The word scores of a block of passages, and the search of one document.

    A text that holds ``copied`` of a passage's words weighs at least as much as
    that share of the passage's lightest words.  No window below this weight can
    hold a copy, whatever the weights are; all others are checked word by word.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], weights: dict[bytes, float], copied: float, reworded: float):
        # passages of one window length stand side by side
        self.items = sorted(items, key=lambda item: len(item[1]))
        self.copied, self.reworded = copied, reworded
        self.places = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in self.items for w in words))}
        self.weights = np.array([*(weights[w] for w in self.places), 0.0])
        # whole numbers, so that sums are exact
        heavy = np.maximum(1, np.round(8 * self.weights))
        self.scores = np.zeros((len(self.places), len(items)), np.float32)
        self.needed, self.needed_reworded = np.zeros(len(items)), np.zeros(len(items))
        self.steps, self.closings, self.counts = np.zeros(len(items), int), {}, []
        for i, (_, words) in enumerate(self.items):
            own = np.array([self.places[w] for w in words])
            self.scores[own, i] = heavy[own]
            self.counts.append(np.unique(own, return_counts=True))
            lightest, shares = np.append(0, np.cumsum(np.sort(heavy[own]))), np.arange(len(own) + 1) / len(own)
            self.needed[i], self.needed_reworded[i] = (lightest[min(np.searchsorted(shares, x), len(own))] for x in (copied, reworded))
            if len(own) >= CLOSING + 2:
                # the first and last closing word may be glued to a neighbour
                first = max(0, len(own) - ANSWER_WORDS) + 1
                self.closings.setdefault(int(self._keys(own[first : first + CLOSING])[0]), []).append(i)
            else:
                self.needed[i] = min(self.needed[i], self.needed_reworded[i])
            step = -(-len(own) // HALF)
            coarse = 1 << max(0, step.bit_length() - 2)
            self.steps[i] = -(-step // coarse) * coarse
        self.closing_keys = np.array(sorted(self.closings), np.int64)

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        """One number for each run of ``CLOSING`` words."""
        size = len(self.places) + 1
        return (ids[:-2] * size + ids[1:-1]) * size + ids[2:]

    def _candidates(self, ids: np.ndarray) -> set[tuple[int, int]]:
        """Passage and first block of every window that may hold a copy."""
        blocks = -(-len(ids) // HALF)
        sums = np.zeros((blocks + 1, len(self.items)))
        for start in range(0, len(ids), PIECE):
            part = ids[start : start + PIECE]
            at = np.flatnonzero(part < len(self.places))
            if len(at):
                own, first = np.unique(at // HALF, return_index=True)
                sums[1 + start // HALF + own] = np.add.reduceat(self.scores[part[at]], first, axis=0)
        np.cumsum(sums, axis=0, out=sums)
        found = set()
        lengths, begins = np.unique(self.steps, return_index=True)
        for step, low, high in zip(lengths.tolist(), begins, [*begins[1:], len(self.items)], strict=True):
            starts = np.arange(0, blocks, step)
            held = sums[np.minimum(starts + 3 * step + 2, blocks), low:high] - sums[starts, low:high]
            windows, items = np.nonzero(held >= self.needed[low:high])
            found.update(zip((items + low).tolist(), (windows * step).tolist(), strict=True))
        if len(ids) >= CLOSING and len(self.closing_keys):
            keys = self._keys(ids)
            near = np.minimum(np.searchsorted(self.closing_keys, keys), len(self.closing_keys) - 1)
            for at in np.flatnonzero(self.closing_keys[near] == keys).tolist():
                for i in self.closings[int(keys[at])]:
                    step, block = int(self.steps[i]), at // HALF
                    for start in range(max(0, -(-(block - 3 * step - 1) // step) * step), block + 1, step):
                        if sums[min(start + 3 * step + 2, blocks), i] - sums[start, i] >= self.needed_reworded[i]:
                            found.add((i, start))
        return found

    def _cosine(self, item: int, ids: np.ndarray) -> float:
        """TF-IDF cosine of the passage with the stretch of its length that shares most with it."""
        own = np.array([self.places[w] for w in self.items[item][1]])
        counts, squares, size = np.bincount(own, minlength=len(self.weights)), self.weights**2, min(len(own), len(ids))
        sums = np.append(0, np.cumsum(counts[ids] * squares[ids]))
        at = int((sums[size:] - sums[:-size]).argmax())
        there = np.bincount(ids[at : at + size], minlength=len(self.weights))
        norms = (counts**2 * squares).sum() * (there**2 * squares).sum()
        return float((counts * there * squares).sum() / np.sqrt(norms)) if norms else 0.0

    def search(self, words: list[bytes]) -> dict[int, tuple[float, bool, float]]:
        """Passages held by the document: common share, answer, cosine, by index."""
        ids = np.fromiter(map(self.places.get, words, repeat(len(self.places))), np.int64, len(words))
        found: dict[int, tuple[float, bool, float]] = {}
        for item, block in sorted(self._candidates(ids)) if len(ids) else ():
            if found.get(item, (0.0, False))[:2] == (1.0, True):
                continue
            passage = self.items[item][1]
            part = slice(block * HALF, (block + 3 * int(self.steps[item]) + 2) * HALF)
            own, counts = self.counts[item]
            # no subsequence is longer than the words in common, in any order
            most = np.minimum(np.bincount(ids[part], minlength=len(self.weights))[own], counts).sum() / len(passage)
            if most < min(self.copied, self.reworded):
                continue
            answer = b" ".join(passage[-ANSWER_WORDS:]) in b" ".join(words[part])
            if most < self.copied and not answer:
                continue
            share = common_share(passage, words[part])
            if share >= self.copied or (share >= self.reworded and answer):
                found[item] = max(found.get(item, (0.0, False, 0.0)), (share, answer, self._cosine(item, ids[part])))
        return found


def document_frequencies(docs: DataFrame, words: set[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many of all documents each of ``words`` occurs, and the number of documents."""
    listed = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bytes, int] = {}
        rows = 0
        for batch in batches:
            for text in batch["text"]:
                rows += 1
                for word in listed.value.intersection(plain_words(text)):
                    counts[word] = counts.get(word, 0) + 1
        yield pd.DataFrame({"word": [b"", *counts], "n": [rows, *counts.values()]})

    totals = docs.select(F.col("text").cast("string")).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in totals.collect()}
    return found, found.pop(b"", 0)


def passage_indexes(docs: DataFrame, benchmark: DataFrame, copied: float, reworded: float) -> list[PassageIndex]:
    """One index for each block of up to ``BLOCK`` passages; passages without words are left out."""
    passages = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    items = sorted((r["item_id"], r["text"]) for r in passages.collect())
    items = [(i, words, text) for i, text in items if (words := plain_words(text))]
    counts, total = document_frequencies(docs, {w for _, words, _ in items for w in words}) if items else ({}, 0)
    indexes = []
    for at in range(0, len(items), BLOCK):
        block = items[at : at + BLOCK]
        weights = {w: float(np.log((total + 2) / (counts.get(w, 0) + 1))) for _, words, _ in block for w in words}
        indexes.append(PassageIndex([(i, words) for i, words, _ in block], weights, copied, reworded))
    return indexes


def _matcher(shared: Broadcast):
    @F.pandas_udf(MATCHES)
    def match(texts: pd.Series) -> pd.Series:
        index, out = shared.value, []
        for text in texts:
            hits = index.search(plain_words(text))
            out.append([
                {"item_id": index.items[i][0], "cosine": cosine, "common": share, "answer": answer}
                for i, (share, answer, cosine) in sorted(hits.items())
            ])
        return pd.Series(out, dtype=object)

    return match


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, copied: float = 0.8, reworded: float = 0.55) -> Column:
    """An array column over ``docs``: the benchmark passages found in each whole text.

    A passage counts as found if ``copied`` of its words occur in order, or
    ``reworded`` of them and its closing words.  Null and empty texts hold none.
    """
    found = [F.array().cast(MATCHES)]
    for index in passage_indexes(docs, benchmark, copied, reworded):
        found.append(_matcher(docs.sparkSession.sparkContext.broadcast(index))(F.col("text").cast("string")))
    return F.concat(*found)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark passage found in it: ``doc_id``, ``item_id`` and the measures of the match."""
    return docs.select("doc_id", F.explode(benchmark_matches(docs, benchmark)).alias("m")).select("doc_id", "m.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    return docs.where(F.size(benchmark_matches(docs, benchmark)) == 0)
