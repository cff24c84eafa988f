"""Quality and toxicity of documents by hierarchical empirical Bayes.

A classifier turns each text into evidence: the odds that it is of low quality
and that it is toxic.  Evidence is summed over each host and each path of a
host.  A host's rate is its mean shrunk towards the rate of all documents, a
path's rate its mean shrunk towards its host's, so that a site with few
documents says little.  The path's rate then replaces the overall rate as the
prior of each document's odds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.tables import drawn, stored

_WORD = re.compile(r"[^\W\d_]+")
TARGETS = ("poor", "toxic")


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Shares of symbols, capitals, repeated words and repeated word triples, and the weight of listed words."""
    text = text or ""
    words, size = text.split(), max(len(text), 1)
    symbols = sum(map(text.count, "#$%&*|!<>{}=~^"))
    capitals = sum(w.isupper() for w in words) / max(len(words), 1)
    triples = len(words) - 2
    repeated = 1 - len(set(zip(words, words[1:], words[2:], strict=False))) / triples if triples > 20 else 0.0
    own = set(words)
    listed = sum(lexicon.get(w, 0.0) for w in set(_WORD.findall(" ".join(own).lower())))
    return [min(1.0, 20 * symbols / size), capitals, 1 - len(own) / max(len(words), 1), repeated, min(listed, 10.0) / 2]


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 400) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression by gradient descent with momentum."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(x * weights).sum(axis=1)))
        slope = (x * (chance - y)[:, None]).mean(axis=0) + penalty * np.append(weights[:-1], 0) / 10
        speed = 0.9 * speed - 2.0 * slope
        weights = weights + speed
    return weights


@dataclass
class EvidenceModel:
    """Words that mark toxic texts, and one weight vector for each of ``TARGETS``."""

    lexicon: dict[str, float]
    weights: np.ndarray

    def log_odds(self, text: str | None) -> np.ndarray:
        return np.clip((self.weights * np.array([*features(text, self.lexicon), 1.0])).sum(axis=1), -12, 12)


def toxic_words(sample: DataFrame, at_least: int = 5) -> dict[str, float]:
    """Words far more frequent in toxic than in other texts, with their log ratio of document frequencies.

    Copies count as one text, split by their labels.  A listed word is in a
    fiftieth of the toxic texts, which bounds the list by their length.
    """
    sample = sample.groupBy("text").agg(F.avg("toxic").alias("toxic"))
    sizes = sample.agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    toxic, other = max(sizes["t"] or 0, 1), max((sizes["n"] or 0) - (sizes["t"] or 0), 1)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = sample.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    weight = F.log((F.col("t") + 0.5) / toxic) - F.log((F.col("o") + 0.5) / other)
    listed = counts.where((F.col("t") >= at_least) & (F.col("t") >= 0.02 * toxic)).select("word", weight.alias("weight")).where("weight > 3")
    return {r["word"]: r["weight"] for r in listed.orderBy("word").collect()}


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> EvidenceModel:
    """Train on about ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    Rows without a text or a label are left out.  Without any, all odds are even.
    """
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic").dropna()
    chosen = marks.where(drawn(sample_rows, marks.count(), "doc_id", F.lit("quality")))
    # the chosen labels are bounded by sample_rows
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "labelled-sample")
    lexicon = toxic_words(sample)
    measure = F.pandas_udf(lambda texts: pd.Series([features(t, lexicon) for t in texts]), "array<double>")
    rows = sample.select(measure("text").alias("x"), *TARGETS).toPandas()
    if rows.empty:
        return EvidenceModel(lexicon, np.zeros((2, 6)))
    x = np.array(rows["x"].tolist())
    return EvidenceModel(lexicon, np.array([logistic(x, rows[t].to_numpy(float)) for t in TARGETS]))


def _logit(rate):
    return F.log(rate / (1 - rate))


def site_posteriors(docs: DataFrame, model: EvidenceModel, host: str, path: str, strength: float = 50.0) -> DataFrame:
    """Per document: ``doc_id``, ``poor`` and ``toxic`` (posteriors from 0 to 1) and ``keep``.

    ``host`` and ``path`` name columns of ``docs``; null sites form a site of
    their own.  ``strength`` is the number of documents whose weight the prior
    of a site has.  ``keep`` is true if both posteriors are below one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("poor double, toxic double")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.log_odds(t) for t in texts], columns=list(TARGETS))

    site = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for c, k in ((host, "host"), (path, "path"))]
    odds = stored(docs.select("doc_id", *site, evidence(F.col("text").cast("string")).alias("e")).select("doc_id", "host", "path", "e.*"), "document-evidence")
    chance = {t: 1 / (1 + F.exp(-F.col(t))) for t in TARGETS}
    paths = odds.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), *[F.sum(chance[t]).alias(t) for t in TARGETS])
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), *[F.sum(t).alias(f"host_{t}") for t in TARGETS])
    total = hosts.agg(F.sum("host_n").alias("n"), *[F.sum(f"host_{t}").alias(t) for t in TARGETS]).first()
    rates = paths.join(hosts, "host")
    for t in TARGETS:
        overall = min(max((total[t] or 0) / max(total["n"] or 0, 1), 1e-4), 1 - 1e-4)
        own_host = (F.col(f"host_{t}") + strength * overall) / (F.col("host_n") + strength)
        own_path = (F.col(t) + strength * own_host) / (F.col("n") + strength)
        rates = rates.withColumn(f"shift_{t}", _logit(own_path) - _logit(F.lit(overall)))
    placed = odds.join(rates.select("host", "path", *[f"shift_{t}" for t in TARGETS]), ["host", "path"])
    posterior = placed.select("doc_id", *[(1 / (1 + F.exp(-(F.col(t) + F.col(f"shift_{t}"))))).alias(t) for t in TARGETS])
    return posterior.withColumn("keep", (F.col("poor") < 0.5) & (F.col("toxic") < 0.5))
