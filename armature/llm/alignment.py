"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences cover the same bytes.  Every token points to the token of
the other sequence that overlaps it and reaches farthest to the right; one that
ends where its counterpart ends closes a group.  Doubling these pointers until
they rest gives each token the last token of its group, which labels the group.

Neither tokenizer merges across a single space or line break between two words,
so texts are aligned word by word, many words at once, and each worker remembers
common words.  What belongs to a text is the sum over its words.

How many texts link a pair of ids is counted over the whole corpus.  The links
are then matched with these counts as a join: its smaller side has one row for
each pair of ids and is broadcast only if it has few rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.llm.tables import stored

#: Characters of group texts that each worker remembers; forgotten words are aligned again when they return.
REMEMBERED = 12_000_000
#: Texts are aligned together up to about this many characters.
CHUNK = 1 << 22
#: Pairs of ids that are sent to every executor whole, about 40 bytes each; more are joined by a shuffle.
FEW_PAIRS = 4_000_000
#: A link holds two ids of up to ``ID_BITS`` bits each and, above them, how often it occurs in its text.
ID_BITS = 17
ROWS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"
_BREAK = re.compile(r"(?<=\S)(?=[ \n]\S)")


def words_of(text: str) -> list[str]:
    """The parts of ``text``, each from a single space or line break on to before the next one."""
    words = text.split()
    plain = text[:1] in (" ", "\n") and "\0" not in text and text.count(" ") + text.count("\n") == len(words)
    if plain and len(text) - sum(map(len, words)) == len(words):
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]
    return _BREAK.split(text)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For all tokens of A, then of B, the number of the last B token of their group, by pointer doubling."""
    to_b = np.searchsorted(b_ends, a_ends) + len(a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends)) + len(a_ends)
    pointer = np.concatenate([to_b, np.where(a_ends[to_a] > b_ends, to_a, own)])
    while not np.array_equal(farther := pointer[pointer], pointer):
        pointer = farther
    return pointer - len(a_ends)


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it prints, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairedTokenizers:
    """A byte-level tokenizer A and a piece tokenizer B, with the aligned words seen so far."""

    def __init__(self, a_definition: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_definition), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        byte = _bytes_of_characters()
        self.a_bytes = [bytes(byte[c] for c in self.a.id_to_token(i)) if set(self.a.id_to_token(i)) <= byte.keys() else b"" for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_space = self.b.piece_to_id("▁")
        self.a_length, self.b_length = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        """Start without remembered words."""
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.remembered = 0
        self.sizes = np.zeros((0, 5), np.int64)  # tokens of A, of B, groups, links, and whether the bytes differ
        self.first_link = np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def _b_ids(self, words: list[str]) -> list[list[int]]:
        """B puts a space before what it encodes: it stands for that of a word, and is dropped before a line break."""
        encoded = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [ids if w[0] == " " else ids[1:] for w, ids in zip(words, encoded, strict=True)]

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once."""
        a_ids = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b_ids = self._b_ids(words)
        raw = [w.encode() for w in words]
        same = [
            b"".join(map(self.a_bytes.__getitem__, a)) == r == b"".join(map(self.b_bytes.__getitem__, b))
            for r, a, b in zip(raw, a_ids, b_ids, strict=True)
        ]
        a_ids, b_ids = ([ids if ok else [] for ids, ok in zip(own, same, strict=True)] for own in (a_ids, b_ids))
        a_count, b_count = (np.array([len(ids) for ids in own]) for own in (a_ids, b_ids))
        a, b = (np.array([i for ids in own for i in ids], np.int64) for own in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        sizes = np.zeros((len(words), 5), np.int64)
        sizes[:, 0], sizes[:, 1], sizes[:, 4] = a_count, b_count, ~np.array(same, bool)
        if len(a):
            last = last_of_group(a_ends, b_ends)
            closes_a, closes_b = (np.flatnonzero(np.diff(own, append=-1)) + 1 for own in (last[: len(a)], last[len(a) :]))
            first = np.searchsorted(b_ends, a_ends - self.a_length[a], "right")
            overlaps = np.searchsorted(b_ends, a_ends) - first + 1
            links_before = np.concatenate([[0], np.cumsum(overlaps)])
            b_place = np.arange(links_before[-1]) - np.repeat(links_before[:-1] - first, overlaps)
            pairs = np.repeat(a, overlaps) << ID_BITS | b[b_place]
            a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
            texts, i, j = [], 0, 0
            for k, m in zip(closes_a.tolist(), closes_b.tolist(), strict=True):
                texts.append(",".join(a_text[i:k]) + "|" + ",".join(b_text[j:m]))
                i, j = k, m
            group_ends = np.searchsorted(closes_a, np.cumsum(a_count), "right")
            link_ends = links_before[np.cumsum(a_count)]
        else:
            texts, pairs = [], np.zeros(0, np.int64)
            group_ends = link_ends = np.zeros(len(words), np.int64)
        sizes[:, 2], sizes[:, 3] = np.diff(group_ends, prepend=0), np.diff(link_ends, prepend=0)
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        starts = [0, *group_ends.tolist()]
        self.groups += [";".join(texts[i:k]) for i, k in zip(starts, starts[1:], strict=False)]
        self.remembered += sum(map(len, texts))
        self.first_link = np.concatenate([self.first_link, link_ends - sizes[:, 3] + len(self.pairs)])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.sizes = np.concatenate([self.sizes, sizes])

    def _text(self, words: list[str]) -> tuple[list[int], str, np.ndarray]:
        """Sizes, digest and links of a text of known words."""
        places = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[places]
        *totals, differing = sizes.sum(axis=0).tolist()
        if differing or not words:
            return [0] * 4, "", self.pairs[:0]
        digest = hashlib.sha256(";".join(map(self.groups.__getitem__, places.tolist())).encode()).hexdigest()
        count = sizes[:, 3]
        every = self.pairs[np.arange(totals[3]) + np.repeat(self.first_link[places] - np.cumsum(count) + count, count)]
        pairs, times = np.unique(every, return_counts=True)
        return totals, digest, times << 2 * ID_BITS | pairs

    def align(self, texts: list[str | None]) -> list[tuple[list[int], str, np.ndarray]]:
        """For each text, with a space before it: tokens of A and B, groups and links; the digest of its groups; its links.

        Without tokens these are zeros, an empty text and no links.
        """
        words = [words_of(" " + text) if text else [] for text in texts]
        if self.remembered > REMEMBERED:
            self.forget()
        if new := set().union(*words).difference(self.number):
            self.learn(list(new))
        return list(map(self._text, words))


@lru_cache(maxsize=1)
def paired_tokenizers(a_definition: str, b_model: bytes) -> PairedTokenizers:
    """The worker's tokenizers, which live on from task to task."""
    return PairedTokenizers(a_definition, b_model)


def aligned_texts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Sizes, digest and links of every text, with a number for its row."""
    with open(a_file, encoding="utf-8") as f, open(b_file, "rb") as g:
        definitions = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizers = paired_tokenizers(*definitions.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            chunks = np.cumsum([len(t or "") for t in texts]) // CHUNK
            starts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(texts)]
            for i, k in zip(starts, starts[1:], strict=False):
                sizes, digests, links = zip(*tokenizers.align(texts[i:k]), strict=True)
                ends = np.cumsum([0, *map(len, links)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(i, k - i) for c in ("row", "doc_id")),
                        *(pa.array(column, pa.int64()) for column in zip(*sizes, strict=True)),
                        pa.array(digests),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(links))),
                    ],
                    names=[c.split()[0] for c in ROWS.split(", ")],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(align, ROWS)


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, few_pairs: int = FEW_PAIRS) -> DataFrame:
    """How the tokens of a byte-level tokenizer A and a piece tokenizer B line up in every document.

    ``a_file`` and ``b_file`` define the tokenizers.  B puts a space before a
    text, so A reads one there, too.  Columns: ``doc_id``; ``n_a`` and ``n_b``
    tokens; ``n_groups``, the smallest runs that both cut alike; ``n_links``,
    pairs of tokens that overlap; ``n_best``, links to the token of B that is
    linked to the token of A in the most documents; ``count_sum``, those numbers
    of documents over all links; and ``groups_sha256`` of the ids of all groups.

    Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and an empty digest.  Repeated rows count each.
    An empty table gives no rows.  Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    texts = stored(aligned_texts(docs, a_file, b_file), "aligned-texts")
    links = texts.select("row", F.explode("links").alias("link"))
    links = links.select("row", F.expr(f"link & {2 ** (2 * ID_BITS) - 1}").alias("pair"), F.shiftright("link", 2 * ID_BITS).alias("times"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    of_a = Window.partitionBy(F.shiftright("pair", ID_BITS))  # at most one row for each id of B
    counts = stored(counts.withColumn("best", (F.col("texts") == F.max("texts").over(of_a)).cast("int")), "pair-counts")
    if counts.count() <= few_pairs:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum")
    )
    return texts.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )
