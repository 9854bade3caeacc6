"""The Merkle manifest against a plain tree built with hashlib."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, received string, size long, top string"
_ORDER = (0, 3, 2, 4, 1)  # doc_id, source, lang, n_chars, text


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple, text: str | None) -> str:
    values = [text if i == 1 else row[i] for i in _ORDER]
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, range(len(paths)), strict=True):
            start = at[k] - at[k] % 16
            path.append(("".join(nodes[start : at[k]]), "".join(nodes[at[k] + 1 : start + 16])))
            at[k] //= 16
        nodes = [_digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> Counter:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[3]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for own in by_source.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1])))
    trees = {s: _tree([_leaf(r, r[1]) for r in by_source[s]]) for s in sources}
    root, upper = _tree([trees[s][0] for s in sources])
    found = Counter()
    for source, above in zip(sources, upper, strict=True):
        for row, below in zip(by_source[source], trees[source][1], strict=True):
            node = _leaf(row, row[5])
            for before, after in below + above:
                node = _digest(before + node + after)
            proof = _digest("".join(b + a for b, a in below + above))
            found[row[0], _leaf(row, row[1]), trees[source][0], root, proof, node, node == root] += 1
    return found


def _proven(spark, rows: list[tuple]) -> Counter:
    docs = spark.createDataFrame(rows, COLUMNS)
    return Counter(tuple(r) for r in manifest.verified_documents(docs, "received").collect())


def test_proofs_equal_a_plain_tree(spark):
    # Made-up rows: groups of 1, 3, 16, 17 and 300 documents, NULLs, repeated rows and ids, altered texts.
    rows = [
        (i, f"Text {i} é", "en", source, i, f"Text {i} é" if i % 3 else f"other {i}", 7, "x")
        for source, n in [("b", 1), ("a", 16), ("é", 17), ("c", 300)] for i in range(n)]
    rows += [(None, None, None, None, None, None, None, None), (5, "", "", None, 0, None, 1, "x")]
    rows += [(5, "long " * 50_000, "de", None, 1, "long " * 50_000, 1, "x")] * 2
    assert _proven(spark, rows) == _expected(rows)


def test_one_document_is_its_own_root(spark):
    rows = [(1, "only", "en", "a", 4, "only", 1, "x")]
    assert _proven(spark, rows) == _expected(rows)
    assert next(iter(_proven(spark, rows)))[4] == _digest("")


def test_no_documents_have_no_root(spark):
    assert not _proven(spark, [])


def test_large_sources_take_several_passes(spark):
    count = 66_000  # more than 256 blocks of 256
    leaves = spark.range(count).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = manifest.manifest(leaves)
    expected, paths = _tree([_digest(str(i)) for i in range(count)])
    assert [r["root"] for r in proven.select("root").distinct().collect()] == [expected]
    wrong = proven.where(manifest.folded(F.col("leaf"), F.col("path")) != F.col("root"))
    assert proven.count() == count and wrong.count() == 0
    last = proven.where(F.col("doc_id") == count - 1).first()
    assert [tuple(beside) for beside in last["path"]] == paths[-1]
