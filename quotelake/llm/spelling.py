"""Spelling variants: words that differ by one letter, with the usual form of each.

Every word of the vocabulary generates its edits.  Most edits are no words, and
a Bloom filter says so where they are made: one filter for each word length,
small enough to broadcast.  Only edits that pass travel to a join with the
vocabulary, which removes the false ones.

Filters are blocked: a word's bits lie in one 64-bit number, so a probe reads
memory once.  An edit's hash comes from its word's by changing one term of a
polynomial, so that edits are written out only after they pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged
from quotelake.llm.words import mix

#: Lower-case ASCII letters and U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
LEAST_CHARS = 6
LEAST_COUNT = 5
LEAST_RATIO = 5

BITS_PER_WORD = 16
FILTER_BYTES = 16 << 20
LONG = 64
CELLS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))

PLACED = "round int, length int, block long, bits long"
EDIT = "word string, n long, edit string"


def words_in(docs: DataFrame, *keep: str, least_chars: int = LEAST_CHARS) -> DataFrame:
    """A row per word of whole texts: runs of at least ``least_chars`` letters, A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  ``keep`` names columns to carry along.
    """
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]{%d,}" % least_chars), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(*keep, F.explode(runs).alias("_run")).select(
        *keep, F.translate("_run", upper, upper.lower()).alias("word"))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, np.uint64(_BASE))
    out[0] = 1
    return np.multiply.accumulate(out)


def equally_long(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the places of its words in ``words``, and their code points, a row each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        step = max(1, CELLS // length)
        for start in range(0, len(at), step):
            own = at[start: start + step]
            codes = np.frombuffer("".join(words[k] for k in own).encode("utf-32-le"), "<u4")
            yield own, codes.reshape(len(own), length).astype(np.uint64)


def _round_of(hashes: np.ndarray, rounds: int) -> np.ndarray:
    return (hashes >> np.uint64(24) & np.uint64(0xFF)) % np.uint64(rounds)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The four bits of a word in its block, from the lowest 24 bits of its hash."""
    bits = np.zeros_like(hashes)
    for k in range(4):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return bits


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)


class Edits:
    """Probes edits of words against the filters of one round, ``{length: blocks}``."""

    def __init__(self, filters: dict[int, np.ndarray], own: int, rounds: int, letters: str) -> None:
        self.filters, self.own, self.rounds = filters, own, rounds
        self.letters = np.array(sorted(map(ord, letters)), dtype=np.uint64)

    def known(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Which polynomials may be those of words of ``length``."""
        held = self.filters.get(min(length, LONG))
        if held is None:
            return np.zeros(hashes.shape, dtype=bool)
        hashes = mix(hashes)
        bits = _bits(hashes)
        found = held[_block(hashes, len(held))] & bits == bits
        return found & (_round_of(hashes, self.rounds) == self.own) if self.rounds > 1 else found

    def of(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """Places of words with each edit that may be a word.

        A letter is only replaced by later ones, and only the last of equal
        neighbours is deleted, so each pair of words comes up once.
        """
        for at, codes in equally_long(words):
            length = codes.shape[1]
            powers = _powers(length)
            terms = codes * powers
            upto = np.cumsum(terms, axis=1, dtype=np.uint64)
            whole = upto[:, -1:]
            shorter = upto - terms + (whole - upto) * _INVERSE
            last = np.ones(codes.shape, dtype=bool)
            last[:, :-1] = codes[:, :-1] != codes[:, 1:]
            for row, place in zip(*np.nonzero(last & self.known(shorter, length - 1)), strict=True):
                word = words[at[row]]
                yield at[row], word[:place] + word[place + 1:]
            if min(length, LONG) not in self.filters:
                continue
            step = max(1, CELLS // (len(self.letters) * len(at)))
            for start in range(0, length, step):
                own = codes[:, start: start + step, None]
                changed = whole[:, :, None] + (self.letters - own) * powers[start: start + step, None]
                hits = (self.letters > own) & self.known(changed, length)
                for row, place, letter in zip(*np.nonzero(hits), strict=True):
                    word, place = words[at[row]], place + start
                    yield at[row], word[:place] + chr(int(self.letters[letter])) + word[place + 1:]


def build_filters(vocabulary: DataFrame, blocks: dict[int, int], own: int, rounds: int) -> dict[int, np.ndarray]:
    """The filters of one round: tasks place words, equal blocks are combined, and the driver lays them out."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in equally_long(batch.column("word").to_pylist()):
                shard = min(codes.shape[1], LONG)
                hashes = mix((codes * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64))
                yield pa.record_batch({
                    "round": _round_of(hashes, rounds).astype(np.int32),
                    "length": np.full(len(hashes), shard, np.int32),
                    "block": _block(hashes, blocks[shard]).astype(np.int64),
                    "bits": _bits(hashes).view(np.int64)})

    rows = vocabulary.select("word").mapInArrow(place, PLACED).where(F.col("round") == own).groupBy(
        "length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block = rows.column("length").to_numpy(), rows.column("block").to_numpy()
    bits = rows.column("bits").to_numpy().view(np.uint64)
    filters = {}
    for shard in np.unique(length).tolist():
        filters[shard] = np.zeros(blocks[shard], dtype=np.uint64)
        filters[shard][block[length == shard]] = bits[length == shard]
    return filters


def neighbours(vocabulary: DataFrame, letters: str = LETTERS, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Pairs of words in ``vocabulary`` (word, n) that differ by one letter, each in both directions.

    Returns ``word``, ``n``, ``near`` and ``near_n``.  A vocabulary too large
    for filters of ``filter_bytes`` is probed in several rounds, each with the
    words of one class of hashes.
    """
    spark = vocabulary.sparkSession
    shard = F.least(F.char_length("word"), F.lit(LONG)).alias("length")
    counts = {row["length"]: row["count"] for row in vocabulary.groupBy(shard).count().collect()}
    rounds = 1 + sum(counts.values()) * BITS_PER_WORD // (8 * filter_bytes)
    if rounds > 256:
        raise ValueError(f"the vocabulary needs {rounds} rounds of {filter_bytes} bytes; allow larger filters")
    blocks = {length: 1 + count * BITS_PER_WORD // (64 * rounds) for length, count in counts.items()}
    found = None
    for own in range(rounds):
        shared = spark.sparkContext.broadcast(build_filters(vocabulary, blocks, own, rounds))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, own=own) -> Iterator[pa.RecordBatch]:
            edits = Edits(shared.value, own, rounds, letters)
            for batch in batches:
                hits = list(edits.of(batch.column("word").to_pylist()))
                at = pa.array([place for place, _ in hits], pa.int64())
                yield pa.record_batch({
                    "word": batch.column("word").take(at), "n": batch.column("n").take(at),
                    "edit": pa.array([edit for _, edit in hits], pa.string())})

        edits = vocabulary.select("word", "n").mapInArrow(probe, EDIT)
        part = edits.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
        part = staged(part, "neighbours")
        found = part if found is None else found.unionByName(part)
    there = F.struct("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n"))
    back = F.struct(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("near"),
                    F.col("n").alias("near_n"))
    return found.select(F.inline(F.array(there, back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each row of ``forms`` (word, form): where following forms ends.

    Every step doubles how far a word has got.  Forms must not go in circles.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = staged(links.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        if links.where("_moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("_moved")


def spelling_variants(
    words: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, ratio: int = LEAST_RATIO,
    letters: str = LETTERS, filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Group the spellings in ``words``, a row per occurrence of a word (word string).

    Takes words of at least ``least_chars`` characters that occur ``least_count``
    times.  Two are near if one inserted, deleted or replaced character turns
    one into the other; ``letters`` holds all characters that occur.  Returns
    per word: ``form``, its near word of largest count (ties: the first in code
    point order) if that is at least ``ratio`` times its own, else null;
    ``root``, where following forms ends, the word itself if it has none; its
    count ``n``; ``n_near`` near words; ``form_n``, the form's count.

    Null words count for nothing.  Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could go in circles")
    vocabulary = staged(
        words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count), "vocabulary")
    best = neighbours(vocabulary, letters, filter_bytes).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("drop"), "near")).alias("_best"))
    usual = -F.col("_best.drop") >= ratio * F.col("n")
    formed = staged(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("_best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("_best.drop")).alias("form_n")), "forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
