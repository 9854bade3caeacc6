"""Toxic spans and document scores from a linear-chain conditional random field.

The chain tags every word as clean or toxic. Its word potentials add up learned
weights of the word and of its beginnings, so that unseen forms of a toxic stem
count too. Labels exist for documents only: words (and beginnings) that occur
almost only in toxic documents give the word labels to learn from. Marginals
from the forward-backward recursion mark the offending spans, and their sum and
maximum, calibrated on documents held back from the chain, give the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, plain_words

# Labelled documents that the model is fitted on, for each label, and the
# longest text among them; both bound the fitting on the driver.
FIT_DOCUMENTS = 1500
FIT_CHARS = 20_000
THRESHOLD = 0.7
_STEMS = range(3, 10)
_FAR = 40.0
_PLACES = 1 << 30
_CACHED_WORDS = 500_000
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def word_features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings (of bytes), as keys of weights."""
    return [b"=" + word[:64], *(word[:n] for n in _STEMS if n <= len(word))]


def _passed_on(x: np.ndarray, into: tuple[float, float, float, float]) -> np.ndarray:
    """Log odds after one transition; ``into``: weights clean-clean, toxic-clean, clean-toxic, toxic-toxic."""
    cc, tc, ct, tt = into
    odds = np.exp(np.clip(x, -_FAR, _FAR))
    return np.log((ct + tt * odds) / (cc + tc * odds))


def _messages(unary: np.ndarray, first: np.ndarray, start: float, into: tuple) -> np.ndarray:
    """Log odds of every position given what comes before it and itself.

    All positions start from their own potential. A position is computed again
    only while its predecessor still changes; as a transition shrinks
    differences, this ends after a few passes, at the values of the recursion.
    """
    odds = unary + np.where(first, start, 0.0)
    active = np.flatnonzero(~first)
    while len(active):
        new = unary[active] + _passed_on(odds[active - 1], into)
        changed = np.abs(new - odds[active]) > 1e-6
        odds[active] = new
        after = active[changed] + 1
        after = after[after < len(odds)]
        active = after[~first[after]]
    return odds


@dataclass
class Chain:
    """Weights of the field and of the calibration of document scores."""

    weights: dict[bytes, float]
    bias: float
    transitions: np.ndarray  # log weights: start, clean to toxic, toxic to clean, toxic to toxic
    calibration: np.ndarray

    def potential(self, word: bytes) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))

    def marginals(self, unary: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of the toxic tag for each word of texts laid end to end."""
        return chain_marginals(unary, lengths, self.transitions)[0]


def chain_marginals(
    unary: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Toxic marginals, and the forward and backward log odds behind them."""
    start, ct, tc, tt = transitions
    first = np.zeros(len(unary), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    forward = _messages(unary, first, start, (1.0, np.exp(tc), np.exp(ct), np.exp(tt)))
    last = np.zeros(len(unary), bool)
    last[(np.cumsum(lengths) - 1)[lengths > 0]] = True
    backward = _messages(unary[::-1], last[::-1], 0.0, (1.0, np.exp(ct), np.exp(tc), np.exp(tt)))[::-1]
    return 1 / (1 + np.exp(np.clip(unary - forward - backward, -_FAR, _FAR))), forward, backward


def summary(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a document's score rests on: expected toxic words, their share and the surest one."""
    out = np.zeros((len(lengths), 4))
    out[:, 0] = 1
    some = np.flatnonzero(lengths)
    if len(some):
        starts = (np.cumsum(lengths) - lengths)[some]
        total = np.add.reduceat(marginals, starts)
        out[some, 1] = np.log1p(total)
        out[some, 2] = np.minimum(100 * total / lengths[some], 10)
        out[some, 3] = np.maximum.reduceat(marginals, starts)
    return out


def _stem_labels(texts: list[list[bytes]], toxic: np.ndarray) -> set[bytes]:
    """Features that occur in toxic documents and hardly in others."""
    bad, good = Counter(), Counter()
    for words, label in zip(texts, toxic, strict=True):
        (bad if label else good).update({f for w in set(words) for f in word_features(w)})
    n_bad, n_good = toxic.sum() + 1, (~toxic).sum() + 1
    return {f for f, n in bad.items() if n >= 3 and n / n_bad >= 25 * (good[f] + 0.3) / n_good}


def _fit_chain(texts: list[list[bytes]], toxic: np.ndarray, steps: int) -> Chain:
    """Maximum-likelihood weights by Adam steps on the whole sample."""
    telling = _stem_labels(texts, toxic)
    lengths = np.array([len(t) for t in texts])
    vocabulary: dict[bytes, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for t in texts for w in t], np.int64)
    features: dict[bytes, int] = {f: i for i, f in enumerate(sorted(telling))}
    rows, columns, seed = [], [], np.zeros(len(vocabulary), bool)
    for word, i in vocabulary.items():
        own = [features[f] for f in word_features(word) if f in features]
        rows += [i] * len(own)
        columns += own
        seed[i] = bool(own)
    rows, columns = np.array(rows, np.int64), np.array(columns, np.int64)
    tags = seed[ids] & np.repeat(toxic, lengths)
    inner = np.ones(len(ids), bool)
    begins = (np.cumsum(lengths) - lengths)[lengths > 0]
    inner[begins] = False
    inner = np.flatnonzero(inner)
    seen = np.array([
        tags[begins].sum(), (~tags[inner - 1] & tags[inner]).sum(),
        (tags[inner - 1] & ~tags[inner]).sum(), (tags[inner - 1] & tags[inner]).sum()], float)
    k = len(features)
    theta = np.zeros(k + 5)
    theta[k] = -4.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        by_word = theta[k] + np.bincount(rows, theta[columns], len(vocabulary))
        unary = by_word[ids]
        moves = theta[k + 1 :]
        marginal, forward, backward = chain_marginals(unary, lengths, moves)
        # Expected transitions from the messages on both sides of each pair.
        left, right = np.clip(forward[inner - 1], -_FAR, _FAR), np.clip(backward[inner], -_FAR, _FAR)
        pairs = np.exp([right + moves[1], left + moves[2], left + right + moves[3]])
        pairs /= 1 + pairs.sum(axis=0)
        slack = np.bincount(ids, tags - marginal, len(vocabulary))
        slope = np.concatenate([
            np.bincount(columns, slack[rows], k), [slack.sum()],
            seen - [marginal[begins].sum(), *pairs.sum(axis=1)]]) - 0.05 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights = {f: float(theta[i]) for f, i in features.items()}
    return Chain(weights, float(theta[k]), theta[k + 1 :].copy(), np.zeros(4))


def _calibrate(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a ridge."""
    beta, ridge = np.zeros(x.shape[1]), np.diag([0.01, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -_FAR, _FAR)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        beta += np.linalg.solve(curve, x.T @ (weight * (toxic - p)) - ridge @ beta)
    return beta


def fit_chain(
    labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS, fit_chars: int = FIT_CHARS, steps: int = 40
) -> Chain:
    """Fit on a bounded sample of documents with ``text`` and ``toxic``.

    At most ``fit_documents`` documents of each label with texts of at most
    ``fit_chars`` characters are used, chosen by the hash of the row. A
    quarter of them is kept for the calibration, weighted back to the labels'
    shares in all rows. Rows without a label or text are ignored. Without any
    toxic example every document scores close to 0.
    """
    usable = labelled.where(
        F.col("toxic").isin(0, 1) & (F.length("text") <= fit_chars)
    ).select(F.col("text").cast("binary"), "toxic", F.pmod(F.xxhash64(*labelled.columns), F.lit(_PLACES)).alias("place"))
    share = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    # Hashes are spread evenly, so this share of them brings about as many rows as wanted.
    chosen = [
        usable.where((F.col("toxic") == label) & (F.col("place") <= int(_PLACES * min(1, fit_documents / n))))
        for label, n in sorted(share.items())]
    rows = [r for own in chosen for r in sorted(own.collect(), key=lambda r: r["place"])[:fit_documents]]
    texts = [plain_words(r["text"]) for r in rows]
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    if not toxic.any():
        return Chain({}, -_FAR, np.zeros(4), np.array([-5.0, 0, 0, 0]))
    taken = Counter(r["toxic"] for r in rows)
    weight = np.array([share[r["toxic"]] / taken[r["toxic"]] for r in rows])
    held = np.arange(len(rows)) % 4 == 3
    if not toxic[held].any():
        held[:] = True
    chain = _fit_chain([t for t, h in zip(texts, held) if not h or held.all()], toxic[~held | held.all()], steps)
    own = [t for t, h in zip(texts, held) if h]
    lengths = np.array([len(t) for t in own])
    unary = np.array([chain.potential(w) for t in own for w in t])
    chain.calibration = _calibrate(
        summary(chain.marginals(unary, lengths), lengths), toxic[held], weight[held] / weight[held].mean())
    return chain


class _Potentials(dict):
    """Potentials of the words met so far."""

    def __init__(self, chain: Chain):
        super().__init__()
        self.chain = chain

    def __missing__(self, word: bytes) -> float:
        if len(self) > _CACHED_WORDS:
            self.clear()
        value = self[word] = self.chain.potential(word)
        return value


def _scored(
    chain: Chain, potentials: _Potentials, texts: list[bytes | None]
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    words = [plain_words(t) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    unary = np.fromiter((potentials[w] for t in words for w in t), float, int(lengths.sum()))
    marginals = chain.marginals(unary, lengths)
    logit = summary(marginals, lengths) @ chain.calibration
    return 1 / (1 + np.exp(-np.clip(logit, -_FAR, _FAR))), np.split(marginals, np.cumsum(lengths)[:-1]), lengths


def toxic_spans(text: str, marginals: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of words that are more likely toxic than not."""
    bad = marginals > 0.5
    if not bad.any():
        return []
    spans: list[dict[str, int]] = []
    for i, found in enumerate(_WORD.finditer(text)):
        if bad[i] and i and bad[i - 1]:
            spans[-1]["end"] = found.end()
        elif bad[i]:
            spans.append({"start": found.start(), "end": found.end()})
    return spans


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and toxic ``spans`` (character offsets) of every row.

    NULL and empty texts have no spans and get the score of a text without
    toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = _Potentials(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t.as_py() for t in batch.column(1)]
                scores, marginals, _ = _scored(shared.value, potentials, texts)
                spans = [
                    toxic_spans(t.decode(), m) if len(m) and m.max() > 0.5 else []
                    for t, m in zip(texts, marginals)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(scores), pa.array(spans, kind)], names=["doc_id", "score", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")


def without_toxic_documents(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score stays below the threshold, unchanged."""
    shared, at = docs.sparkSession.sparkContext.broadcast(chain), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = _Potentials(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [t and t.encode() for t in batch.column(at).to_pylist()]
                scores, _, _ = _scored(shared.value, potentials, texts)
                yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)


def is_held_out() -> Column:
    """Documents whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents with the labels that may be learned from."""
    labels = spark.read.parquet(f"{location}/labels.parquet").where(~is_held_out()).select("doc_id", "toxic")
    return documents(spark, location).select("doc_id", "text").join(labels.dropDuplicates(["doc_id"]), "doc_id")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    chain = fit_chain(labelled_documents(spark, location))
    return score_toxicity(documents(spark, location), chain).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
