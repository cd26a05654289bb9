"""Find benchmark passages in documents, allowing for a few edits.

An item with a budget of k edits is split into k + 1 pieces; by the pigeonhole
principle one of them stands unchanged wherever the item occurs within the
budget.  One automaton finds all pieces of all items in a single pass over a
text, and the surroundings of each hit are verified with Myers' bit-parallel
edit distance.  Short items have no budget and count only as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged

ERROR_RATE = 0.05
LEAST_CHARS = 25
#: Characters of benchmark items searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

MATCH = "doc_id long, item_id long, distance int, start long, length int"


def normalised(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def pieces(text: str, budget: int) -> Iterator[tuple[int, str]]:
    """``text`` in ``budget + 1`` nearly equal pieces, each with its offset."""
    cuts = [k * len(text) // (budget + 1) for k in range(budget + 2)]
    return ((a, text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where such a part ends.

    Myers' algorithm: bit i of ``up`` and ``down`` says whether the distance
    rises or falls from row i to row i + 1 of the current column.
    """
    places: dict[str, int] = {}
    for k, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for at, char in enumerate(text, 1):
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        if distance < best[0]:
            best = (distance, at)
    return best


def stands_alone(item: str, text: str, start: int) -> bool:
    """Whether ``item``, which stands in ``text`` at ``start``, begins and ends no word halfway."""
    end = start + len(item)
    return not (
        start and item[0].isalnum() and text[start - 1].isalnum()
        or end < len(text) and item[-1].isalnum() and text[end].isalnum())


class ItemFinder:
    """Finds benchmark items (id, text) in texts; those under ``least_chars`` only as they are."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least_chars: int) -> None:
        self.least_chars = least_chars
        self.items = [
            (key, text, int(error_rate * len(text)) if len(text) >= least_chars else 0) for key, text in items]
        owners: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                owners.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, own in owners.items():
            self.automaton.add_word(piece, (len(piece), own))
        if owners:
            self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, distance, start, length) of the closest place of each item that is within budget."""
        text = normalised(text)
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, (size, own) in self.automaton.iter(text) if len(self.automaton) else ():
            for k, offset in own:
                _, item, budget = self.items[k]
                start = end + 1 - size - offset
                if (k, start) in tried or best.get(k, (1, 0))[0] == 0:
                    continue
                if len(item) < self.least_chars:
                    if stands_alone(item, text, start):
                        best[k] = (0, start)
                    continue
                tried.add((k, start))
                if start >= 0 and text.startswith(item, start):
                    best[k] = (0, start)
                    continue
                lo = max(0, start - budget)
                distance, stop = best_match(item, text[lo: start + len(item) + budget])
                if distance <= budget:
                    best[k] = min(best.get(k, (budget + 1, 0)), (distance, max(0, lo + stop - len(item))))
        for k, (distance, start) in best.items():
            yield self.items[k][0], distance, start, len(self.items[k][1])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, least_chars: int = LEAST_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Benchmark items (item_id long, text) that occur in documents (doc_id long, text).

    Returns a row for each document and item found in it: ``doc_id``,
    ``item_id``, the edit ``distance`` of its closest place, and where that
    starts (``start``, near enough where edits moved it) and how long the item
    is, in characters of the lower-cased text with single spaces.  Documents
    without any item have no row.

    An item may differ in ``error_rate`` of its characters.  Items shorter
    than ``least_chars`` must stand there unchanged and as whole words.  Null
    and blank items are not looked for.  A repeated document gives repeated
    rows; a repeated item is found once.

    The benchmark is searched for in blocks of ``block_chars``, each with a
    pass over all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(
        "text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * chars // block_chars if chars > block_chars else 1
    dealt = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        rows = dealt.filter(F.col("_block") == block).collect()
        wanted = sorted(
            ((row["item_id"], text) for row in rows if (text := normalised(row["text"]))), key=itemgetter(1))

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(wanted, error_rate, least_chars)
            for batch in batches:
                out = [
                    (doc_id, *match)
                    for doc_id, text in zip(
                        batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                    for match in finder.search(text)]
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32())
                columns = zip(*out, strict=True) if out else [()] * 5
                yield pa.record_batch(
                    [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "item_id", "distance", "start", "length"])

        part = docs.mapInArrow(search, MATCH)
        if blocks > 1:
            # Written before the next block comes to the driver.
            part = staged(part, "matches")
        found = part if found is None else found.unionByName(part)
    return found
