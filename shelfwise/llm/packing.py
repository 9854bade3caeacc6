"""Packing of tokenised documents into training sequences of fixed length.

Every partition packs its pieces by best-fit decreasing. A dual feasible
function bounds from below how many sequences any packing of the same pieces
needs. Full sequences are final. Pieces of sequences with gaps are exchanged
between partitions and packed again, until the bound certifies the sequences
that are left or a round no longer saves one.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.tables import documents, stored

CAPACITY = 4096
END_ID = 1
_CACHED_WORDS = 700_000
# Marks that the tokenizer splits from a word before them; ">" can end a special token.
_MARKS = "!#$%&()*+,-./:;<=?@[]^_`{|}~"
_PIECES = "doc_id long, row long, piece int, start long, length long, ids binary"
_PLACED = "row long, piece int, length long, sequence_id long, offset long, gap long"
# Pieces that one partition packs at a time in a repeated round.
_ROUND_PIECES = 100_000
_ROUNDS = 8


class _ByteLetters(dict):
    """How the tokenizer's vocabulary spells each character, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        spelled = self[code] = self.spell(chr(code))[0][0]
        return spelled


class WordTokens:
    """Token ids of texts, with the ids of blank-separated words remembered.

    Only for tokenizers that lower-case, drop white space and split words from
    punctuation; the ids then equal those of the whole text. Plain Latin words
    go straight to the tokenizer's model, all others through the whole of it.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.letters = _ByteLetters(self.tokenizer)
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        known, out = self.known, []
        for word in text.replace("\n", " ").split(" "):
            ids = known.get(word)
            out.append(self._learn(word) if ids is None else ids)
        return b"".join(out)

    def _learn(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        # A last letter can leave a mark of its own in lower case, which belongs to the marks after it.
        if core != word and core and core[-1].lower()[-1].isalnum():
            ids = self._core(core) + self._core(word[len(core) :])
        else:
            ids = self._core(word)
        if len(self.known) < _CACHED_WORDS and len(word) < 64:
            self.known[word] = ids
        return ids

    def _core(self, word: str) -> bytes:
        low = word.lower()
        ids = self.known.get(low)
        if ids is not None and low == word:
            return ids
        if low.isalpha() and max(low) < "\u0250":
            if ids is None:
                ids = array("I", [t.id for t in self.model.tokenize(low.translate(self.letters))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self.known) < _CACHED_WORDS and len(word) < 64:
            self.known[word] = ids
        return ids


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_bytes: int = 4
) -> DataFrame:
    """Every row's token ids with an end id, cut into pieces of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers JSON file. ``ids`` holds little
    endian unsigned numbers of ``id_bytes`` (4 or 2) bytes, ``start`` the ids of
    the row before the piece. Only longer rows are cut. A NULL text counts as empty and has the
    end id alone. ``row`` tells rows apart that share a ``doc_id``; store the
    result before using it twice.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    size, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                columns: dict[str, list] = defaultdict(list)
                rows = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), map(tokens, texts), strict=True)
                for doc_id, key, ids in rows:
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), size)):
                        part = ids[start : start + size]
                        for name, value in (
                            ("doc_id", doc_id), ("row", key), ("piece", piece), ("start", start // 4),
                            ("length", len(part) // 4), ("ids", part if id_bytes == 4 else _halved(part)),
                        ):
                            columns[name].append(value)
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns.values(), kinds, strict=True)], names=list(columns))

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    return keyed.mapInArrow(run, _PIECES)


def _halved(ids: bytes) -> bytes:
    """The same numbers in 16 bits each."""
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def sequences_needed(counts: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences for ``counts[n]`` pieces of each length ``n``.

    The largest of the bounds from two families of dual feasible functions:
    one drops pieces below a limit and lets pieces that only those could join
    fill a sequence; the other rounds lengths to multiples of capacity / k.
    """
    lengths = np.arange(capacity + 1)
    amount = counts * lengths
    below, above = np.cumsum(amount), np.cumsum(counts[::-1])[::-1]
    limits = np.arange(1, capacity // 2 + 1)
    middle = below[capacity - limits] - below[limits - 1]
    long = above[capacity - limits + 1]
    best = max(int(-(-amount.sum() // capacity)), int((long - (-middle // capacity)).max(initial=0)))
    for k in range(1, 21):
        parts, rest = np.divmod((k + 1) * lengths, capacity)
        # In units of 1 / (k * capacity): exact multiples keep their length.
        share = np.where(rest == 0, k * lengths, parts * capacity)
        best = max(best, int(-(-(counts * share).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the gap each sequence keeps.

    Pieces go from long to short into the sequence with the smallest gap that
    holds them. ``open_gaps`` has a bit for each gap that some sequence has.
    """
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps, gaps = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            sequence = with_gap[gap].pop()
            if not with_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, sequence = capacity, len(gaps)
            gaps.append(capacity)
        place[i], offset[i] = sequence, capacity - gap
        gaps[sequence] = gap = gap - length
        if gap:
            with_gap[gap].append(sequence)
            open_gaps |= 1 << gap
    return place, offset, np.array(gaps, np.int64)


def _pack_partitions(pieces: DataFrame, partitions: int, turn: int, capacity: int) -> DataFrame:
    """Best-fit decreasing within partitions that hold other pieces in each turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, kind)
        place, offset, gaps = best_fit_decreasing(rows.column("length").to_numpy(), capacity)
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        done = rows.append_column("sequence_id", pa.array(first + place))
        done = done.append_column("offset", pa.array(offset))
        done = done.append_column("gap", pa.array(gaps[place] if len(place) else place))
        yield from done.to_batches()

    kind = pa.schema([("row", pa.int64()), ("piece", pa.int32()), ("length", pa.int64())])
    dealt = pieces.select("row", "piece", "length").repartition(
        partitions, F.xxhash64(F.lit(turn), "row", "piece"))
    return dealt.mapInArrow(run, _PLACED)


def _needed_and_used(placed: DataFrame, capacity: int) -> tuple[int, int, int]:
    """Lower bound, sequences and pieces of what is left with gaps."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in placed.groupBy("length").count().collect():  # a row for each length at most
        counts[length] = n
    used = placed.where("offset = 0").count()
    return sequences_needed(counts, capacity), used, int(counts.sum())


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Sequence and offset of every piece, in as few sequences as the rounds find.

    ``pieces`` needs ``row``, ``piece`` and ``length`` (1 to ``capacity``), with
    ``row`` and ``piece`` unique together. Returns them with ``sequence_id``
    and ``offset``; sequences have no holes.
    """
    left, turn, before, done = pieces, 0, None, []
    n = pieces.count()
    while True:
        placed = stored(_pack_partitions(left, max(1, -(-n // _ROUND_PIECES)), turn, capacity), "packing")
        left = placed.where("gap > 0")
        needed, used, rest = _needed_and_used(left, capacity)
        alone = n <= _ROUND_PIECES
        if used == needed or alone or used == before or turn == _ROUNDS:
            done.append(placed)
            break
        done.append(placed.where("gap = 0"))
        before, n, turn = used, rest, turn + 1
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.drop("gap")


def placed_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The stored ``pieces`` with their ``sequence_id`` and ``offset``."""
    places = pack_pieces(pieces, capacity).drop("length")
    return pieces.join(places, ["row", "piece"]).drop("row")


def training_sequences(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of all documents laid out in sequences, one row for each piece.

    ``ids`` takes 2 bytes for each of the ``length`` ids if the vocabulary
    allows it, else 4.
    """
    id_bytes = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4
    return placed_pieces(stored(token_pieces(docs, tokenizer, id_bytes=id_bytes), "pieces"))


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = token_pieces(documents(spark, location), default_tokenizer())
    checked = pieces.select("doc_id", "row", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return placed_pieces(stored(checked, "pieces"))
