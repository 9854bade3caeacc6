"""Benchmark passages in training documents, found with a suffix automaton.

The test items' words form a generalised suffix automaton: one path for every
run of words that occurs in an item. A document's words walk through it while
the length of the longest match that ends at each word is tracked. A match of
``window`` words or more, or of a whole shorter item, marks its words.

Items are stored in blocks, so that neither the driver nor a task holds more than
one at a time however large the benchmark is. Each block passes over all documents;
what the earlier ones found joins the documents before the last pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, plain_words, stored

WINDOW = 13
COVERAGE = 0.05
# Words of one automaton: about 150 MB of Python objects.
BLOCK_WORDS = 200_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPANS = "array<struct<start:int,end:int>>"


class ItemAutomaton:
    """Suffix automaton of items given as (item id, words)."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = [(name, words, self._add(words)) for name, words in items if words]
        size = len(self.next)
        self.windows: list[set[str]] = [set() for _ in range(size)]
        self.whole: list[set[str]] = [set() for _ in range(size)]
        for name, words, end in ends:
            if len(words) < window:
                self.whole[end].add(name)
                continue
            for state, length in self._walk(words):
                if length >= window:
                    self.windows[self._window_of(state)].add(name)
        # Least match length in a state that marks something.
        self.alert = [0] * size
        self.alert[0] = 1 << 60
        for state in sorted(range(1, size), key=self.length.__getitem__):
            above = self.link[state]
            if self.alert[above] <= self.length[above]:
                self.alert[state] = self.length[above] + 1
            elif self.whole[state]:
                self.alert[state] = min(self.length[state], window)
            else:
                self.alert[state] = window if self.length[state] >= window else 1 << 60

    def _state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _add(self, words: list[bytes]) -> int:
        at = 0
        for word in words:
            at = self._extend(at, word)
        return at

    def _extend(self, last: int, word: bytes) -> int:
        there = self.next[last].get(word)
        if there is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            there = self.next[at][word]
            self.link[new] = (
                there if self.length[there] == self.length[at] + 1 else self._split(at, word, there))
        return new

    def _split(self, at: int, word: bytes, there: int) -> int:
        copy = self._state(self.length[at] + 1, dict(self.next[there]), self.link[there])
        self.link[there] = copy
        while at >= 0 and self.next[at].get(word) == there:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _walk(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def _window_of(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes], spans: list[list[int]], found: set[str]) -> None:
        """Add the marked spans (start, end) in order, merged, and the items."""
        edges, link, lengths, alert = self.next, self.link, self.length, self.alert
        state = length = 0
        for i, word in enumerate(words):
            there = edges[state].get(word)
            if there is None:
                if not state:
                    continue
                while state and there is None:
                    state = link[state]
                    there = edges[state].get(word)
                length = lengths[state]
                if there is None:
                    length = 0
                    continue
            state = there
            length += 1
            if length >= alert[state]:
                self._mark(i + 1, state, length, spans, found)

    def _mark(self, end: int, state: int, length: int, spans: list[list[int]], found: set[str]) -> None:
        longest = 0
        if length >= self.window:
            longest = length
            found |= self.windows[self._window_of(state)]
        full = length == self.length[state]
        while state:
            if full and self.whole[state]:
                found |= self.whole[state]
                longest = max(longest, self.length[state])
            state, full = self.link[state], True
        start = end - longest
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append([start, end])


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """Items in blocks of about ``block_words`` words at most, as (item id, text); read one by one.

    A longer item is cut into pieces that overlap by all but one word of a
    window, so every window stays whole in one piece. Equal rows are one item.
    There is at least one block, which may be empty.
    """
    step = max(block_words - window + 1, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = plain_words(text)
                pieces = [words[at : at + step + window - 1] for at in range(0, max(len(words) - window + 1, 1), step)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name or ""] * len(pieces), pa.string()), pa.array([b" ".join(p) for p in pieces], pa.binary()),
                     pa.array(map(len, pieces), pa.int64())], names=["item_id", "text", "n_words"])

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null").distinct()
    pieces = stored(rows.mapInArrow(run, "item_id string, text binary, n_words long"), "benchmark-pieces")
    total = pieces.agg(F.sum("n_words")).first()[0] or 0
    # Blocks that are half full on average leave room for uneven ones.
    count = 1 if total <= block_words else -(-2 * total // block_words)
    for block in range(count):
        chosen = pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        yield [(r["item_id"], bytes(r["text"])) for r in chosen.select("item_id", "text").collect()]


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _automaton(block: Broadcast, window: int) -> ItemAutomaton:
    return ItemAutomaton([(name, text.split()) for name, text in block.value], window)


def _row_keys() -> list[Column]:
    return [F.xxhash64("doc_id", "text").alias("key_"), F.xxhash64("text", "doc_id").alias("second_key_")]


def _block_hits(docs: DataFrame, block: Broadcast, window: int) -> DataFrame:
    """Keys, spans and items of the documents in which items of a block occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(block, window)
        for batch in batches:
            hits, found = [], []
            for i, text in enumerate(batch.column(2)):
                spans, items = _found(automaton, plain_words(text.as_py()))
                if spans:
                    hits.append(i)
                    found.append((spans, items))
            keys = batch.select([0, 1]).take(pa.array(hits, pa.int64()))
            yield pa.RecordBatch.from_arrays([*keys.columns, *_found_columns(found)], names=["key_", "second_key_", "spans", "items"])

    return docs.select(*_row_keys(), F.col("text").cast("binary")).mapInArrow(
        run, f"key_ long, second_key_ long, spans {_SPANS}, items array<string>")


def _found(
    automaton: ItemAutomaton, words: list[bytes], earlier: tuple[list | None, list | None] = (None, None)
) -> tuple[list[list[int]], list[str]]:
    """Merged spans and sorted items in a text, with those that earlier blocks found."""
    spans: list[list[int]] = []
    items: set[str] = set(earlier[1] or ())
    automaton.matches(words, spans, items)
    if earlier[0]:
        spans = _merged(spans + [[x["start"], x["end"]] for x in earlier[0]])
    return spans, sorted(items)


def _found_columns(found: list[tuple[list[list[int]], list[str]]]) -> list[pa.Array]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return [
        pa.array([[{"start": a, "end": b} for a, b in spans] for spans, _ in found], pa.list_(span)),
        pa.array([items for _, items in found], pa.list_(pa.string()))]


def _before_last_block(
    docs: DataFrame, items: DataFrame, window: int, block_words: int
) -> tuple[DataFrame, Broadcast]:
    """Each ``row`` of ``docs`` with the ``spans`` and ``items`` that all blocks but the last find, and the last block.

    With one block these two columns are NULL and nothing is joined.
    """
    context = docs.sparkSession.sparkContext
    hits: list[DataFrame] = []
    last = None
    for block in item_blocks(items, window, block_words):
        if last:
            hits.append(stored(_block_hits(docs, last, window), "benchmark-hits"))
            last.destroy()
        last = context.broadcast(block)
    row = F.struct("*").alias("row")
    if not hits:
        return docs.select(
            row, F.lit(None).cast(_SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items")), last
    found = reduce(DataFrame.union, hits).groupBy("key_", "second_key_").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.flatten(F.collect_set("items")).alias("items"))
    return docs.select(row, *_row_keys()).join(found, ["key_", "second_key_"], "left").select("row", "spans", "items"), last


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Where benchmark items occur in documents.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``spans`` (word positions, end excluded) and ``items`` (sorted ids of the
    items that occur). NULL and empty texts have no words; NULL or empty items
    match nothing; items that repeat count once for each distinct id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows, block = _before_last_block(docs.select("doc_id", F.col("text").cast("binary")), items, window, block_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(block, window)
        for batch in batches:
            ids, sources = batch.column("row").flatten()
            texts = [plain_words(t.as_py()) for t in sources]
            earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
            found = [_found(automaton, words, e) for words, e in zip(texts, earlier, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, texts), pa.int64()), *_found_columns(found)],
                names=["doc_id", "n_words", "spans", "items"])

    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, spans {_SPANS}, items array<string>")


def without_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    coverage: float = COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Documents free of benchmark passages, with the columns of ``docs``.

    A document whose marked words reach the share ``coverage`` is left out;
    from any other the marked spans are cut. Documents without a match pass
    unchanged, NULL and empty texts too.
    """
    rows, block = _before_last_block(docs, items, window, block_words)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(block, window)
        at = columns.index("text")
        for whole in batches:
            batch = pa.RecordBatch.from_arrays(whole.column("row").flatten(), names=columns)
            earlier = zip(whole.column("spans").to_pylist(), whole.column("items").to_pylist(), strict=True)
            texts = [None if t is None else t.encode() for t in batch.column(at).to_pylist()]
            words = [plain_words(t) for t in texts]
            keep, cut = [], {}
            for i, found_before in enumerate(earlier):
                spans, _ = _found(automaton, words[i], found_before)
                hit = sum(b - a for a, b in spans)
                if not hit or hit / len(words[i]) < coverage:
                    keep.append(i)
                    if hit:
                        cut[i] = cut_words(texts[i], spans).decode()
            if cut:
                text = [cut.get(i, None if t is None else t.decode()) for i, t in enumerate(texts)]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(text, batch.schema.field(at).type))
                if "n_chars" in columns:
                    n = columns.index("n_chars")
                    sizes = [len(text[i]) if i in cut else x for i, x in enumerate(batch.column(n).to_pylist())]
                    batch = batch.set_column(n, batch.schema.field(n), pa.array(sizes, batch.schema.field(n).type))
            yield batch.take(pa.array(keep, pa.int64()))

    return rows.mapInArrow(run, docs.schema)


def cut_words(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words at the given positions and what lies between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join(kept) + text[at:]


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark overlap of every document and whether it contaminates it.

    A document is contaminated when words of benchmark passages make up at
    least a twentieth of it.
    """
    found = benchmark_matches(documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "spans",
    )
