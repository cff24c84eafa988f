"""Language identification from averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed 3- and 4-byte subwords.
Embeddings and softmax are trained together by stochastic gradient descent.
Because everything after the average is linear, the trained model folds into
one table of class scores per subword, which makes whole long texts cheap.
Scores are calibrated on labelled texts that were not trained on, and texts
scored below the calibrated threshold are rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PREDICTION = "lang_pred string, score double, rejected boolean"
_BUCKET_BITS = 15
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII bytes that are no letters separate words.
_WORDS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """Hashed places of the text's 3- and 4-byte subwords; word ends are part of them."""
    raw = b"  " + b" ".join(text.lower().encode("utf-8", "replace").translate(_WORDS).split()) + b"  "
    data = np.frombuffer(raw, np.uint8)
    pairs = data[:-1] | data[1:].astype(np.uint16) << np.uint16(8)
    fours = pairs[:-2] | pairs[2:].astype(np.uint32) << np.uint32(16)
    both = np.concatenate([fours, fours & np.uint32(0xFFFFFF)])
    return (both * np.uint32(2654435769)) >> np.uint32(32 - _BUCKET_BITS)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Class scores per subword, their scale, and the score below which a text is rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    threshold: float = 0.0

    def scores(self, text: str) -> np.ndarray:
        return self.table[subwords(text)].mean(axis=0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is rejected; ``und`` without a letter."""
        if not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        chances = _softmax(self.scores(text) * self.scale)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.threshold)


def train(texts: list[str], labels: list[str], dims: int = 16, rounds: int = 3, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on labelled texts and calibrate on every fourth of them.

    Short snippets of each text are trained on as well, so that short texts
    are recognised.  A single language gives a model that always answers it.
    """
    languages = sorted(set(labels))
    place, rng = {k: i for i, k in enumerate(languages)}, np.random.default_rng(seed)
    rows = [(t, place[k]) for t, k in zip(texts, labels, strict=True) if t and _LETTER.search(t)]
    held, used = rows[::4], [r for i, r in enumerate(rows) if i % 4]
    samples = []
    for text, label in used or held:
        samples.append((text, label))
        for _ in range(3):
            at, size = rng.integers(0, len(text)), rng.integers(10, 200)
            samples.append((text[at : at + size], label))
    places = [(*np.unique(subwords(t), return_counts=True), k) for t, k in samples]
    inner = rng.normal(0, 0.1, (1 << _BUCKET_BITS, dims)).astype(np.float32)
    outer, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = rounds * len(places), 0
    for _ in range(rounds):
        for i in rng.permutation(len(places)):
            at, counts, label = places[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ inner[at]
            error = _softmax(mean @ outer + bias)
            error[label] -= 1
            step = rate * (1 - done / steps)
            back = outer @ error
            outer -= step * np.outer(mean, error)
            bias -= step * error
            inner[at] -= (step * 20 * share)[:, None] * back
            done += 1
    model = LanguageModel(languages, inner @ outer, bias)
    _calibrate(model, held)
    return model


def _calibrate(model: LanguageModel, held: list[tuple[str, int]], lost: float = 0.001) -> None:
    """Choose the scale of least log loss, and a threshold that rejects at most ``lost`` of the right answers.

    Answers above one half are never rejected.
    """
    if not held:
        return
    scores, labels = np.array([model.scores(t) for t, _ in held]), np.array([k for _, k in held])
    own = np.arange(len(labels))
    model.scale = min((0.25 * 1.3**i for i in range(16)), key=lambda s: -np.log(_softmax(scores * s)[own, labels] + 1e-9).mean())
    chances = _softmax(scores * model.scale)
    right = chances.max(axis=1)[chances.argmax(axis=1) == labels]
    model.threshold = float(min(0.5, np.quantile(right, lost))) if len(right) else 0.0


def training_rows(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each ``lang``, chosen by a hash of ``doc_id``; rarer languages give all they have."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw = F.xxhash64("doc_id", F.lit("language"))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw <= min(2**64, 2**64 * per_language // n) - 2**63 - 1))
    return labelled.where(chosen)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Train on labelled documents outside the held-out fifth; ``None`` if there are none.

    ``per_language`` bounds the sample that reaches the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = sorted(training_rows(labelled, per_language).select("doc_id", "text", "lang").collect())
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def prediction(model: LanguageModel | None, docs: DataFrame, text: str = "text") -> Column:
    """A struct column: ``lang_pred``, ``score`` and ``rejected`` for each whole text.

    Without a model every text is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        rows = [known.predict(t) if known else (UNKNOWN, 0.0, True) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return predicted(F.col(text).cast("string"))
