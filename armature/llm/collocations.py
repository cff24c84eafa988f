"""Mine fixed phrases from a corpus by joining sorted occurrences of words.

The table of occurrences says in reading order which frequent words stand in
each document, with a break where a piece of text or a run of such words ends.
It is stored once.  Phrases of each length come from those one word shorter.

1. Occurrences are merged by piece and position: each phrase meets the one that
   starts a word later.  They share all but their outer words, so together they
   are a phrase that is one word longer.
2. Before that, only occurrences of frequent phrases are kept, as a phrase can
   only be frequent if both its shorter parts are.
3. The longer phrases are counted, with partial counts before the shuffle.

Step 2 asks a table of ``BITS`` bits that is as large for any corpus.  An
infrequent phrase that shares a frequent one's bit is counted for nothing; the
result stays exact, as the counts decide.

Words are numbered by hashes.  The counted words show whether two of them share
a number; if so, all are numbered anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.llm.tables import stored

COUNT = "decimal(18,0)"
BITS = 1 << 26
#: Texts are read together up to about this many bytes, and occurrences counted together up to this many.
CHUNK = 1 << 23
#: Lower-cases A-Z, ends a line where a piece ends and makes every tab a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
_SPACE, _END = b" \n"


def _chunks(lengths: np.ndarray) -> Iterator[slice]:
    """Consecutive rows, together up to about ``CHUNK`` long."""
    parts = np.cumsum(lengths) // CHUNK
    starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(lengths)]
    return (slice(i, k) for i, k in zip(starts, starts[1:], strict=False) if i < k)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes]]]:
    """Texts of one language at a time."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            own = batch.column("text").filter(pc.equal(langs, lang))
            for part in _chunks(pc.binary_length(own).to_numpy()):
                yield lang.as_py().encode(), [t.encode() for t in own[part.start : part.stop].to_pylist()]


def words_in(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words in reading order, with the number of the line and of the text that each stands in."""
    joined = b"\n".join(texts)
    raw = np.frombuffer(joined.translate(_PLAIN), np.uint8)
    inside = (raw != _SPACE) & (raw != _END)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return words.dictionary_encode(), np.cumsum(raw == _END, dtype=np.int32)[starts], np.searchsorted(text_ends, starts, "right")


def word_ids(lang: bytes, words: pa.Array, seed: int) -> np.ndarray:
    """A number other than 0 for each word of a language."""
    return np.array([xxhash.xxh3_64_intdigest(lang + b"\n" + w, seed) or 1 for w in words.to_pylist()], np.uint64).view(np.int64)


def word_counts(docs: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``phrase``, ``w0`` and ``f``: every word, its number and how often it occurs."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _texts(batches):
            words = words_in(texts)[0]
            found = words.dictionary
            columns = [pa.array([lang.decode()] * len(found), pa.string()), found.cast(pa.large_string()).cast(pa.string())]
            counts = np.bincount(words.indices.to_numpy(), minlength=len(found))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(word_ids(lang, found, seed)), pa.array(counts, pa.int64())], names=["lang", "phrase", "w0", "f"])

    parts = docs.mapInArrow(tally, "lang string, phrase string, w0 long, f long")
    return parts.groupBy("lang", "phrase", "w0").agg(F.sum("f").alias("f"))


def slots(ids: list[np.ndarray]) -> np.ndarray:
    """The bit that stands for each phrase, given the numbers of its first words, second words and so on."""
    mixed = np.zeros(len(ids[0]), np.uint64)
    for own in ids:
        mixed = (mixed ^ own.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(BITS)).view(np.int64)


def bit_table(phrases: DataFrame, length: int) -> np.ndarray:
    """The bits of ``phrases``, 64 to a row."""
    names = [f"w{i}" for i in range(length)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slots([batch.column(n).to_numpy() for n in names]))], names=["slot"])

    placed = phrases.select(*names).mapInArrow(place, "slot long")
    rows = placed.groupBy(F.expr("slot div 64").alias("row")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[rows["row"].to_numpy()] = rows["bits"].to_numpy()
    return table


def marked(table: np.ndarray, ids: list[np.ndarray]) -> np.ndarray:
    """Which phrases have their bit set."""
    at = slots(ids)
    return (table[at >> 6] >> (at & 63) & 1).astype(bool)


def word_occurrences(docs: DataFrame, frequent: DataFrame, seed: int) -> DataFrame:
    """``ids`` of each document: the numbers of its frequent words in reading order, and 0 for every break."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(frequent, 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _texts(batches):
            words, line, text = words_in(texts)
            known = word_ids(lang, words.dictionary, seed)
            ids = np.where(marked(table.value, [known]), known, 0)[words.indices.to_numpy()] if len(known) else known
            first = np.flatnonzero(np.diff(line, prepend=-1))
            ids, text = np.insert(ids, first, 0), np.insert(text, first, text[first])
            ends = np.cumsum(np.bincount(text, minlength=len(texts)))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))], names=["ids"])

    return docs.mapInArrow(find, "ids array<long>")


def phrase_counts(occurrences: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """How often each phrase of ``length`` words occurs whose two parts are among the ``shorter`` ones."""
    table = occurrences.sparkSession.sparkContext.broadcast(bit_table(shorter, length - 1))
    names = [f"w{i}" for i in range(length)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(8 * pc.list_value_length(batch.column("ids")).to_numpy()):
                ids = np.concatenate([batch.column("ids")[part.start : part.stop].flatten().to_numpy(), np.zeros(length, np.int64)])
                at = np.flatnonzero(ids)
                for step in range(1, length):
                    at = at[ids[at + step] != 0]
                for start in (0, 1):
                    at = at[marked(table.value, [ids[at + start + i] for i in range(length - 1)])]
                group = np.zeros(len(at), np.int64)
                for step in range(length):
                    number = np.unique(ids[at + step], return_inverse=True)[1]
                    _, sample, group, times = np.unique(group << 32 | number, return_index=True, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(ids[at[sample] + i]) for i in range(length)), pa.array(times)], names=[*names, "f"])

    parts = occurrences.mapInArrow(tally, ", ".join(f"{n} long" for n in [*names, "f"]))
    return parts.groupBy(*names).agg(F.sum("f").alias("f"))


def numbered_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """The counts of all words, with the seed under which each word has a number of its own."""
    for seed in count():
        counts = stored(word_counts(docs, seed), "word-counts")
        if counts.groupBy("w0").count().where("count > 1").isEmpty():
            return counts, seed


def frequent_phrases(docs: DataFrame, longest: int, at_least: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases with their counts, and the number of all words of each language.

    The first table has ``lang``, ``phrase``, ``words`` (how many) and ``f``.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts, seed = numbered_words(docs)
    words = stored(counts.where(F.col("f") >= at_least), "frequent-words")
    every = words.select("lang", "phrase", F.lit(1).alias("words"), "f")
    found = words
    if longest > 1:
        occurrences = stored(word_occurrences(docs, words, seed), "occurrences")
    for length in range(2, longest + 1):
        found = stored(phrase_counts(occurrences, found, length).where(F.col("f") >= at_least), "phrase-counts")
        named = found
        for i in range(length):
            named = named.join(words.select(F.col("w0").alias(f"w{i}"), F.col("phrase").alias(f"_{i}"), *["lang"][i:]), f"w{i}")
        phrase = F.concat_ws(" ", *[f"_{i}" for i in range(length)])
        every = every.unionByName(named.select("lang", phrase.alias("phrase"), F.lit(length).alias("words"), "f"))
    return every, counts.groupBy("lang").agg(F.sum("f").alias("n"))


def lowest_cuts(phrases: DataFrame, longest: int) -> DataFrame:
    """Each phrase of several words with ``a``, and ``l``, ``r`` and ``score`` of its lowest-scoring cut.

    Scores are exact: ``floor(1000000 * a * a / (l * r))`` in decimals of 38 digits.
    """
    several = phrases.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    cuts = several.select(
        "*", F.explode(F.filter(F.array(*[F.lit(k) for k in range(1, longest)]), lambda k: k < F.col("words"))).alias("k")
    ).selectExpr("*", "substring_index(phrase, ' ', k) as left_part", "substring_index(phrase, ' ', k - words) as right_part")
    parts = phrases.select("lang", "phrase", "f")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left_part"), F.col("f").alias("l")), ["lang", "left_part"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right_part"), F.col("f").alias("r")), ["lang", "right_part"])
    scored = cuts.withColumn("score", F.expr(f"(cast(a as {COUNT}) * cast(a as {COUNT}) * 1000000) div (cast(l as {COUNT}) * cast(r as {COUNT}))"))
    return scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"
    )


def without_fragments(candidates: DataFrame, share: int) -> DataFrame:
    """Drop candidates that stand inside a longer one at least ``share`` percent of the time.

    A longer phrase that holds the candidate holds one that is only a word
    longer and at least as frequent, so one more word is all there is to check.
    """
    longer = candidates.where("words > 2").select(
        "lang", F.col("a").alias("longer"), F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase")
    )
    holders = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    joined = candidates.join(holders, ["lang", "phrase"], "left")
    return joined.where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer")


def best_of_each(rows: DataFrame, group: str, order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each group with their ``rank``; blocks are cut first, so no task sorts a whole group."""
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64("phrase"), F.lit(blocks)))
    dealt = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))).where(F.col("_rank") <= count)
    ranked = dealt.drop("_block", "_rank").withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= count)


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of every language whose words belong together most.

    Reads ``lang`` and ``text``; other columns are ignored.  Null languages
    count as ``und``, null texts as empty.  Repeated rows count each time.  An
    empty table, or one without a phrase that occurs ``at_least`` times, gives
    no rows.  Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (how often it
    occurs), ``l`` and ``r`` (its parts), ``n`` (all words) and ``score``.
    """
    phrases, totals = frequent_phrases(docs, longest, at_least)
    candidates = stored(lowest_cuts(phrases, longest), "candidates")
    kept = without_fragments(candidates, share)
    ranked = best_of_each(kept, "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
