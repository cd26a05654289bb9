"""Packing of tokenised documents into training sequences of a fixed capacity.

Only the number of pieces of each length decides the packing, so it is planned
on that histogram, whatever the size of the corpus.  Pieces above a third of
the capacity go two to a sequence at most: the longest takes the longest
partner that fits.  Shorter ones then fill the gaps, longest first, each in the
tightest gap that holds it.  The plan gives runs of equally long pieces their
sequences and offsets, and every piece finds its own by its number among the
pieces of its length.
"""

from __future__ import annotations

import functools
import string
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm.sharding import number_in_shards
from quotelake.llm.staging import staged

CAPACITY = 4096
KNOWN_WORDS = 600_000
LONGEST_KNOWN = 64
ROWS = 256
MARKS = tuple(".,;:!?")

PIECE = "doc_id long, piece int, start long, length long, ids binary"
PLACE = "sequence_id long, offset long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes, each encoded when first met.

    After ``KNOWN_WORDS`` words a new table starts, which takes over those of the
    last one that come up again: frequent words stay, rare ones go.  Very long
    words are encoded each time.

    ``plain`` tells whether the tokenizer lower-cases ASCII letters, leaves runs
    of them whole and keeps marks apart.  Its model alone then encodes such runs,
    which takes a quarter of the time.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.last: dict[str, bytes] = {}
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = string.ascii_lowercase
        self.plain = normalizer is not None and cut is not None and all(
            normalizer.normalize_str(string.ascii_uppercase + mark) == letters + mark
            and [part for part, _ in cut.pre_tokenize_str(letters + mark)] == [letters, mark] for mark in MARKS)

    def encode(self, word: str) -> bytes:
        if self.plain and word.isascii() and word.isalpha():
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower())]
            return np.array(ids, dtype="<u4").tobytes()
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.plain and word[-1:] in MARKS and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        ids = self.last.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.last = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The token ids of a text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One table of words for all tasks of a worker."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Documents (doc_id long, text string) as token ids, cut only where longer than ``capacity``.

    ``tokenizer`` is the JSON text of a tokenizer whose tokens never span a
    space.  Every document ends with ``end_id``, so a null or empty text has
    that token alone.  Returns per piece: ``doc_id``, ``piece`` from 0,
    ``start`` (the document's ids before it), ``length`` and ``ids``, the ids
    as little-endian 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                doc_ids, pieces, starts, ids = [], [], [], []
                for doc_id, text in zip(
                        part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    data = known.of(text or "") + end
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        doc_ids.append(doc_id)
                        pieces.append(piece)
                        starts.append(start // 4)
                        ids.append(data[start: start + 4 * capacity])
                yield pa.record_batch({
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "piece": pa.array(pieces, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array([len(own) // 4 for own in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECE)


class Run(NamedTuple):
    """Pieces of one ``length``, numbered from ``rank`` on, that lie alike in consecutive sequences."""

    length: int
    rank: int
    sequence: int
    per_sequence: int
    offset: int


class Packing:
    """Plans which sequences hold the pieces of each length.

    ``gaps`` maps free space to the runs of sequences (first, number) that have it.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = dict(counts)
        self.placed = dict.fromkeys(counts, 0)
        self.runs: list[Run] = []
        self.gaps: dict[int, list[tuple[int, int]]] = {}
        self.open: list[int] = []
        self.sequences = 0
        lengths = sorted(counts, reverse=True)
        large = [length for length in lengths if 3 * length > capacity]
        for length in large:
            self.match(length, large)
        for length in lengths[len(large):]:
            self.fill(length)

    def add_gap(self, gap: int, first: int, number: int) -> None:
        if number and gap:
            if gap not in self.gaps:
                self.gaps[gap] = []
                insort(self.open, gap)
            self.gaps[gap].append((first, number))

    def take_gap(self, length: int) -> tuple[int, int, int] | None:
        """The tightest gap for ``length``, with a run of sequences that have it."""
        at = bisect_left(self.open, length)
        if at == len(self.open):
            return None
        gap = self.open[at]
        first, number = self.gaps[gap].pop()
        if not self.gaps[gap]:
            del self.gaps[gap], self.open[at]
        return gap, first, number

    def place(self, length: int, pieces: int, sequence: int, per_sequence: int, offset: int) -> None:
        self.runs.append(Run(length, self.placed[length], sequence, per_sequence, offset))
        self.placed[length] += pieces
        self.left[length] -= pieces

    def match(self, length: int, large: list[int]) -> None:
        """Give all pieces of ``length`` sequences of their own, each with the longest partner that fits."""
        partners = (other for other in large if other <= min(length, self.capacity - length))
        partner = next(partners, None)
        while self.left[length]:
            first = self.sequences
            if partner is None:
                number = self.left[length]
                self.place(length, number, first, 1, 0)
            elif partner == length:
                number = self.left[length] // 2
                if number:
                    self.place(length, 2 * number, first, 2, 0)
            else:
                number = min(self.left[length], self.left[partner])
                if number:
                    self.place(length, number, first, 1, 0)
                    self.place(partner, number, first, 1, length)
            self.sequences += number
            self.add_gap(self.capacity - length - (partner or 0), first, number)
            if partner is not None:
                partner = next(partners, None)

    def fill(self, length: int) -> None:
        """Put all pieces of ``length`` into the tightest gaps, then into new sequences."""
        while left := self.left[length]:
            found = self.take_gap(length)
            if found is None:
                number = -(-left // (self.capacity // length))
                found = self.capacity, self.sequences, number
                self.sequences += number
            gap, first, number = found
            fits = gap // length
            full = min(number, left // fits)
            if full:
                self.place(length, full * fits, first, fits, self.capacity - gap)
            else:
                full, fits = 1, left
                self.place(length, left, first, left, self.capacity - gap)
            self.add_gap(gap - fits * length, first, full)
            self.add_gap(gap, first + full, number - full)


def best_fit_packing(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Put pieces (doc_id, piece, start, length, ids) into as few sequences as the method can.

    Adds ``sequence_id``, gapless from 0, and ``offset``, the piece's place in
    its sequence; the pieces of a sequence leave no gap between them.  Pieces
    are from 1 to ``capacity`` long.  Rows that repeat a piece each get a place
    of their own.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = sorted(Packing(counts, capacity).runs)
    table = np.array(runs, dtype=np.int64).reshape(len(runs), len(Run._fields))
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf(PLACE)
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, first, per_sequence, offsets = shared.value.T
        starts = lengths * (1 << 48) + ranks
        own = np.searchsorted(starts, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1
        behind = rank.to_numpy() - ranks[own]
        return pd.DataFrame({
            "sequence_id": first[own] + behind // per_sequence[own],
            "offset": offsets[own] + behind % per_sequence[own] * length.to_numpy()})

    placed = number_in_shards(pieces, "length", "doc_id", "_rank").withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents (doc_id long, text string) and pack them into sequences.

    Returns the columns of ``token_pieces`` and ``best_fit_packing``.  A null
    text counts as empty; repeated rows are documents of their own; an empty
    table gives no rows; other columns are ignored.
    """
    return best_fit_packing(staged(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
