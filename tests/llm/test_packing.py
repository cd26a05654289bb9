"""Packing against the tokenizer itself, an exact round trip and the least possible number of sequences."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm.packing import Packing, best_fit_packing, pack_documents

SCHEMA = "doc_id long, text string, length string, sequence_id int, _rank int"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def sequences_of(rows) -> dict[int, list]:
    """Rows by sequence, in the order of their offsets; fails on gaps and overlaps."""
    held = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        own = held[row["sequence_id"]]
        assert row["offset"] == sum(other["length"] for other in own)
        own.append(row)
    return held


def test_documents_round_trip(spark, tokenizer):
    """Made-up texts: odd spaces, marks and cases, special tokens, nulls, repeats and a long one."""
    rng = random.Random(3)
    texts = [None, "", " ", "Don't  STOP\n\tnow… ", "a\x1cb\x85c d e", "é ́x ÀÉ ß İ ΑΣ Σ", "it's 2027's 12345",
             "say<|endoftext|>it <|startoftext|> <| endoftext|>", "漢字 かな 한글 🙂🙂", "x" * 5000, "same", "same"]
    texts += [" ".join(rng.choice(["lorem", "ipsum", "Dolor,", "sit-amet"]) for _ in range(rng.randrange(1, 90)))
              for _ in range(60)]
    texts.append(" ".join(f"word{rng.randrange(50)}" for _ in range(3000)))
    rows = [(k, text, "x", 7, 1) for k, text in enumerate(texts)]
    rows.append(rows[3])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = pack_documents(docs, tokenizer, end_id=1, capacity=128).collect()
    own = Tokenizer.from_str(tokenizer)
    pieces = defaultdict(list)
    for row in found:
        assert row["length"] == len(row["ids"]) // 4 <= 128
        pieces[row["doc_id"]].append((row["piece"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    assert len(pieces) == len(texts)
    for k, text in enumerate(texts):
        want = own.encode(text or "", add_special_tokens=False).ids + [1]
        cut = [(n, start, want[start: start + 128]) for n, start in enumerate(range(0, len(want), 128))]
        assert sorted(pieces[k]) == sorted(cut * (2 if k == 3 else 1)), text
    held = sequences_of(found)
    total = sum(row["length"] for row in found)
    assert -(-total // 128) <= len(held) <= -(-total // 128) + 1


def test_no_documents(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer, end_id=1).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plans_place_every_piece_once(seed):
    """Each length's runs follow each other, and no sequence holds more than fits."""
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    counts = {n: rng.choice([1, 2, 3, 50]) for n in range(1, capacity + 1) if rng.random() < 0.4}
    plan = Packing(counts, capacity)
    fill, large = defaultdict(int), defaultdict(int)
    for length, number in counts.items():
        runs = sorted(run for run in plan.runs if run.length == length)
        assert runs[0].rank == 0
        ends = [run.rank for run in runs[1:]] + [number]
        for run, end in zip(runs, ends, strict=True):
            assert end > run.rank
            for k in range(end - run.rank):
                fill[run.sequence + k // run.per_sequence] += length
                large[run.sequence + k // run.per_sequence] += 3 * length > capacity
    assert max(fill.values()) <= capacity and max(large.values()) <= 2
    assert sorted(fill) == list(range(plan.sequences))
    assert sum(fill.values()) == sum(length * number for length, number in counts.items())


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences for ``lengths`` of which at most two fit together, by trying all partners."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    best = 1 + fewest(rest, capacity)
    for k, other in enumerate(rest):
        if first + other <= capacity:
            best = min(best, 1 + fewest(rest[:k] + rest[k + 1:], capacity))
    return best


@pytest.mark.parametrize("seed", range(20))
def test_matching_of_large_pieces_is_the_best(seed):
    rng = random.Random(seed)
    lengths = tuple(rng.randrange(11, 31) for _ in range(8))
    counts = {n: lengths.count(n) for n in lengths}
    assert Packing(counts, 30).sequences == fewest(lengths, 30)


def test_equally_long_pieces_share_sequences(spark):
    """Made-up pieces of one length: none is lost, and each sequence takes as many as fit."""
    pieces = spark.range(1000).selectExpr(
        "id AS doc_id", "0 AS piece", "0L AS start", "30L AS length", "unhex('00') AS ids").repartition(7)
    held = sequences_of(best_fit_packing(pieces, 100).collect())
    assert len(held) == 334 and sum(map(len, held.values())) == 1000
