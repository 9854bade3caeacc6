"""Quality scores by held-out accuracy, on made-up clean and broken texts."""

from __future__ import annotations

import random

import numpy as np

from shelfwise.llm import quality_model

_PARTS = ["ra", "ten", "mo", "li", "sur", "ek", "vo", "pa", "nis", "do"]


def _text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices(_PARTS, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w + rng.choice("#$%&") * 3 for w in words)
    return " ".join(words[:2] * 60) if kind == 1 else " ".join(words).upper() + "!!"


def _sample(seed: int, n: int, prior: float) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    good = np.array([rng.random() < prior for _ in range(n)])
    return [_text(rng, g) for g in good], good


def test_held_out_documents_are_told_apart_without_bad_examples(spark):
    texts, good = _sample(1, 3000, 0.7)
    rows = [(i, t, "x", 0.5) for i, t in enumerate(texts)] + [(None, None, None, None), (9000, "", "x", 1.0), (9001, "a " * 200_000, "x", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, score double")
    trusted = spark.createDataFrame([(i,) for i in range(3000) if good[i] and i % 3] + [(None,), (77_777,)], "doc_id long")
    model = quality_model.fit_quality(docs, trusted)
    assert abs(model.prior - 0.7) < 0.08
    found = quality_model.score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores[None] == scores[9000]
    held = [i for i in range(0, 3000, 3)]
    right = np.mean([(scores[i] >= quality_model.THRESHOLD) == good[i] for i in held])
    assert right > 0.95


def test_without_examples_nothing_is_told(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert quality_model.score_quality(docs, quality_model.fit_quality(docs, none)).first()["score"] == 0.5
    assert quality_model.score_quality(docs.limit(0), quality_model.fit_quality(docs.limit(0), none)).count() == 0


def test_prior_is_the_share_of_good_documents():
    rng = np.random.default_rng(3)
    good = np.hstack([rng.normal(1, 1, (4000, 1)), np.ones((4000, 1))])
    for share in (0.2, 0.5, 0.9):
        n = int(4000 * share)
        mixed = np.hstack([np.r_[rng.normal(1, 1, n), rng.normal(-3, 1, 4000 - n)][:, None], np.ones((4000, 1))])
        assert abs(quality_model.class_prior(good, rng.permutation(mixed)) - share) < 0.06
