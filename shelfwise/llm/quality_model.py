"""Document quality learned from trusted good documents and unlabelled web text.

Bad documents are never labelled as such. The risk of calling documents good or
bad is estimated from good examples and from unlabelled ones, which hold a known
share of good documents (the class prior). What the good ones among them would
add is subtracted, and the part of the risk that is left for bad documents is
kept from falling below zero, where a model would only learn its sample by heart.

A text is described by how kinds of characters follow each other and by how much
it repeats itself, so the model works for any language. The prior is estimated
from the same examples: where a model tells both samples apart, the least ratio
of unlabelled to good documents above any score bounds the share of good ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents

# Most documents of each kind that the model is fitted on, which bounds the fitting on the driver.
FIT_DOCUMENTS = 8000
THRESHOLD = 0.3
_PLACES = 1 << 40
# Kinds of bytes: blank, line end, small letter, capital, digit, stop or comma, other
# punctuation, symbol, byte of a character beyond ASCII, control character.
_KINDS = 10
_KIND = np.full(256, _KINDS - 1, np.uint8)
for _kind, _bytes in enumerate([
    b" \t\r\v\f", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,",
    b"!?;:'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)),
]):
    _KIND[list(_bytes)] = _kind
_FEATURES = _KINDS * _KINDS + 9


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of pairs of character kinds, and measures of length and repetition; zeros for no text."""
    found = np.zeros(_FEATURES)
    if not text:
        return found
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(_KINDS) + kinds[1:], minlength=_KINDS * _KINDS)
    found[: _KINDS * _KINDS] = np.sqrt(pairs / len(text))
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    if words:
        distinct, n = len(set(words)), len(words)
        found[_KINDS * _KINDS :] = [
            distinct / n,
            np.log1p(distinct) / np.log1p(n),
            len(set(zip(words, words[1:]))) / max(1, n - 1),
            sum(map(bytes.__eq__, words, words[1:])) / n,
            min(3.0, len(text) / n / 10),
            np.log1p(n) / 5,
            len(set(lines)) / len(lines),
            np.log1p(len(lines)) / 5,
            len(zlib.compress(text, 1)) / len(text),
        ]
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _separated(good: np.ndarray, other: np.ndarray, ridge: float = 10.0) -> np.ndarray:
    """Weights that tell two samples apart, each counting the same, by Newton steps."""
    x = np.vstack([good, other])
    y = np.repeat([1.0, 0.0], [len(good), len(other)])
    weight = np.repeat([0.5 / len(good), 0.5 / len(other)], [len(good), len(other)]) * len(x)
    beta = np.zeros(x.shape[1])
    for _ in range(20):
        p = _sigmoid(x @ beta)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(curve, x.T @ (weight * (y - p)) - ridge * beta)
    return beta


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled, from features of both samples.

    Every document is scored by a model fitted on the other half. Above a score
    that hardly any bad document reaches, the shares of the two samples are in the
    ratio of the prior; the least such ratio, with its standard error added, is
    taken. With fewer than 20 documents of a kind it is 0.5.
    """
    if min(len(good), len(unlabelled)) < 20:
        return 0.5
    scores = [np.zeros(len(good)), np.zeros(len(unlabelled))]
    for half in (0, 1):
        beta = _separated(good[half::2], unlabelled[half::2])
        for score, x in zip(scores, (good, unlabelled), strict=True):
            score[1 - half :: 2] = x[1 - half :: 2] @ beta
    bounds = []
    for at in np.quantile(scores[0], np.linspace(0.02, 0.7, 60)):
        above = [max(np.mean(score >= at), 1 / len(score)) for score in scores]
        # The fewer documents lie above a score, the less sure its ratio is.
        error = sum((1 - share) / (share * len(score)) for share, score in zip(above, scores, strict=True)) ** 0.5
        bounds.append(above[1] / above[0] * (1 + error))
    return float(np.clip(min(bounds), 0.02, 0.98))


def fit_weights(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, ridge: float = 1e-3
) -> np.ndarray:
    """Weights with the least non-negative risk, by Adam steps on both samples."""
    theta = np.zeros(good.shape[1])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        on_good, on_all = good @ theta, unlabelled @ theta
        # Logistic loss of calling a document bad: over all, less what the good ones add to it.
        bad_risk = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        bad_slope = unlabelled.T @ _sigmoid(on_all) / len(unlabelled) - prior * good.T @ _sigmoid(on_good) / len(good)
        good_slope = -prior * good.T @ _sigmoid(-on_good) / len(good)
        slope = good_slope + bad_slope + ridge * theta if bad_risk >= 0 else -bad_slope
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return theta


@dataclass
class QualityModel:
    """Scaling of the features, their weights, and the prior that the model was fitted with."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.center) / self.spread, -5, 5)
        return np.hstack([scaled, np.ones((len(scaled), 1))])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability that documents with these features are good."""
        return _sigmoid(self.inputs(features) @ self.weights)


def fit_features(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit on features of good and unlabelled documents.

    Without any document of one kind nothing can be told, and all score 0.5.
    """
    model = QualityModel(np.zeros(_FEATURES), np.ones(_FEATURES), np.zeros(_FEATURES + 1), 0.5)
    if len(good) and len(unlabelled):
        model.center, model.spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02
        own, other = model.inputs(good), model.inputs(unlabelled)
        model.prior = class_prior(own, other)
        model.weights = fit_weights(own, other, model.prior)
    return model


def _with_features(docs: DataFrame) -> DataFrame:
    """``place`` and the features of each text, as bytes of 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["place", "features"])

    return docs.select("place", F.col("text").cast("binary")).mapInArrow(run, "place long, features binary")


def _place(salt: int) -> Column:
    """A number spread evenly over ``_PLACES``, which picks samples that do not depend on partitions."""
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(_PLACES))


def _features_of(docs: DataFrame, most: int) -> np.ndarray:
    rows = _with_features(docs).orderBy("place").limit(most).collect()
    return np.frombuffer(b"".join(r["features"] for r in rows)).reshape(-1, _FEATURES)


def fit_quality(docs: DataFrame, good_ids: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> QualityModel:
    """Fit on the documents named in ``good_ids`` and on unlabelled ones.

    At most ``fit_documents`` of each kind are used, chosen by the hash of their
    ``doc_id``. Unlabelled ones are taken from all documents.
    """
    known = good_ids.select("doc_id", _place(1).alias("place")).where("doc_id is not null")
    # At most ``fit_documents`` ids go to every task, so that no text moves to meet them.
    chosen = known.orderBy("place").limit(fit_documents).distinct().toPandas()
    session = docs.sparkSession
    picked = session.createDataFrame(chosen, known.schema) if len(chosen) else known.limit(0)
    good = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    share = int(_PLACES * min(1.0, fit_documents / max(1, docs.count())))
    unlabelled = docs.select(_place(2).alias("place"), "text").where(F.col("place") <= share)
    return fit_features(_features_of(good, fit_documents), _features_of(unlabelled, fit_documents))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of a good document, of every row.

    NULL and empty texts share one score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py()) for t in batch.column(1)]).reshape(-1, _FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.scores(features))], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {id_type}, score double")


def is_held_out() -> Column:
    """Documents whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each document is good, and the decision to keep it."""
    docs = documents(spark, location)
    labels = spark.read.parquet(f"{location}/labels.parquet")
    model = fit_quality(docs, labels.where((F.col("quality") == 1) & ~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
