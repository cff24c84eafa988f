"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence.  The histogram of piece
lengths, in classes of ``STEP`` tokens, states a cutting-stock problem: cover
all pieces with as few sequences as possible.  Its linear program is solved by
column generation: a knapsack over the dual prices proposes the next pattern
of classes until none improves.  Rounded-down patterns are then assigned to the
pieces by their rank in their class; what rounding leaves is packed largest first.
The program sees only the histogram, which has at most ``capacity / STEP`` rows.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.llm.tables import numbered, stored

STEP = 8
END_ID = 1
PLAN = "size_class int, low long, high long, sequence long, each int"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

#: Words and parts of words remembered by each worker; forgotten ones are encoded again when they return.
REMEMBERED = 1_000_000
#: Lower-cased Latin text splits into these units under the vocabulary's own pattern.
_LATIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
_LATIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")


class WordEncoder:
    """Token ids of whole texts, encoded word by word and remembered.

    The vocabulary never merges across white space, so a text's ids are those
    of its words in turn.  ``encode`` returns them as little-endian 32-bit
    bytes, equal to what the tokenizer gives for the whole text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        plain = json.loads(definition)
        plain["normalizer"] = None
        plain["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.unit = Tokenizer.from_str(json.dumps(plain))
        self.special = re.compile("|".join(re.escape(x["content"]) for x in plain["added_tokens"]) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        """Start without remembered words."""
        self.ids: dict[str, bytes] = {"": b""}

    @staticmethod
    def _encoded(tokenizer, texts: list[str]) -> zip:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return zip(texts, [struct.pack(f"<{len(e)}I", *e.ids) for e in encodings], strict=True)

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, and of the units that Latin ones consist of."""
        units = {w: [w.lower()] for w in words if w.isascii() and w.isalpha()}
        rest = words.difference(units)
        special = self.special.search(" ".join(rest))
        units.update({w: _LATIN.findall(w.lower()) for w in rest if _LATIN_WORD.fullmatch(w) and not (special and self.special.search(w))})
        self.ids.update(self._encoded(self.unit, list({u for own in units.values() for u in own}.difference(self.ids))))
        self.ids.update([(w, b"".join(map(self.ids.__getitem__, own))) for w, own in units.items()])
        self.ids.update(self._encoded(self.whole, list(rest.difference(units))))

    def encode(self, text: str, remembered: int = REMEMBERED) -> bytes:
        if len(self.ids) > remembered:
            self.forget()
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self.ids):
            self._learn(new)
        return b"".join(map(self.ids.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, which lives on from task to task.

    Tasks must reach it through this function: a global that a task's own
    function names is copied into every task.
    """
    return WordEncoder(definition)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, remembered: int = REMEMBERED) -> DataFrame:
    """One row per piece: each document's ids and the end id, cut every ``capacity`` ids.

    A null text counts as empty and gives one piece that holds the end id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(definition.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64").tolist(), batch["text"], strict=True):
                ids = encoder.encode(text or "", remembered) + end
                n = len(ids) // 4
                rows += [(None if doc_id is pd.NA else doc_id, at, min(capacity, n - at), zlib.crc32(ids[4 * at : 4 * (at + capacity)]), n) for at in range(0, n, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})
        encoder.forget()  # idle workers would keep the words while others need the memory

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECES)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of ``sizes`` within ``capacity``: a knapsack by dynamic programming."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.searchsorted(sizes, room, "right")
        if fits:
            gains = prices[:fits] + value[room - sizes[:fits]]
            best = int(gains.argmax())
            if gains[best] > value[room] + 1e-12:
                value[room], choice[room] = gains[best], best
    pattern, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def solve_patterns(counts: dict[int, int], capacity: int, gap: float = 0.002) -> list[tuple[dict[int, int], int]]:
    """Patterns of size classes and how often to use each, covering ``counts`` exactly.

    Columns are generated until the linear program is within ``gap`` of its
    optimum.
    """
    sizes = np.array(sorted(k for k, n in counts.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([counts[k] for k in sizes], float)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    centre, bound = np.zeros(len(sizes)), 0.0
    for step in itertools.count():
        prices = inverse.sum(axis=0)
        total = float(prices @ need)
        # prices swing widely between steps; near those of the best bound so far, knapsacks give lasting columns
        for tried in (0.8 * centre + 0.2 * prices, prices):
            pattern = best_pattern(tried, sizes, capacity)
            if (lower := float(tried @ need) / max(1.0, tried @ pattern)) > bound:
                centre, bound = tried / max(1.0, tried @ pattern), lower
            if prices @ pattern > 1 + 1e-9:
                break
        if total - bound <= gap * total or prices @ pattern <= 1 + 1e-9:
            break
        uses, entering = inverse @ need, inverse @ pattern
        ratios = np.where(entering > 1e-9, np.maximum(uses, 0) / np.where(entering > 1e-9, entering, 1), np.inf)
        leaving = int(ratios.argmin())
        columns[:, leaving] = pattern
        if step % 50 == 49:
            inverse = np.linalg.inv(columns)
        else:
            row = inverse[leaving] / entering[leaving]
            inverse -= np.outer(entering, row)
            inverse[leaving] = row
    chosen, left = [], need.astype(int)
    for column, uses in sorted(zip(columns.T.astype(int), np.linalg.inv(columns) @ need, strict=True), key=lambda x: -x[1]):
        times = min(int(uses + 1e-6), *(int(left[i] // column[i]) for i in np.flatnonzero(column)))
        if times > 0:
            chosen.append((column, times))
            left = left - times * column
    while left.any():
        pattern, room = np.zeros(len(sizes), int), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int(min(left[i] // pattern[i] for i in np.flatnonzero(pattern)))
        chosen.append((pattern, times))
        left = left - times * pattern
    return [({int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}, times) for p, times in chosen]


def _plan(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Which ranks of each size class go to which sequences, from the histogram of classes."""
    counts = {int(k): int(n) for batch in batches for k, n in zip(batch["size_class"], batch["count"], strict=True)}
    entries, first_rank, first_sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in solve_patterns(counts, capacity):
        for size, per_sequence in pattern.items():
            rank = first_rank[size]
            first_rank[size] += per_sequence * times
            entries.append((size, rank, first_rank[size], first_sequence, per_sequence))
        first_sequence += times
    yield pd.DataFrame(entries, columns=[c.split()[0] for c in PLAN.split(", ")])


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, remembered: int = REMEMBERED) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Rows with a
    null or repeated id are packed like any other.  An empty table packs to
    an empty table.  ``remembered`` bounds the words each worker keeps: fewer
    save memory and cost time.
    """
    classes = capacity // STEP
    pieces = stored(tokenised_pieces(docs, tokenizer_file, capacity, remembered), "token-pieces")
    sized = pieces.withColumn("size_class", F.ceil(F.col("length") / STEP).cast("int"))
    plan = stored(sized.groupBy("size_class").count().coalesce(1).mapInPandas(lambda rows: _plan(rows, classes), PLAN), "packing-plan")
    ranked = numbered(sized, "size_class", [F.col("doc_id"), F.col("start"), F.col("ids_crc32"), F.col("doc_tokens")], "rank")
    # the plan has a few rows for each of at most capacity / STEP classes
    dealt = ranked.join(F.broadcast(plan), "size_class").where("rank >= low and rank < high")
    dealt = dealt.withColumn("sequence_id", F.expr("sequence + (rank - low) div each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
