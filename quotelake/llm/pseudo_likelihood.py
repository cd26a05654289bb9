"""Score documents by masked pseudo-likelihood under a bidirectional window network.

The network sees the words around a place and predicts the word at it.  The sum
of the log-probabilities of all words, each given both of its sides, scores a
document.

The vocabulary holds the commonest words of the whole corpus, more of them the
more words the corpus has; all others share tokens by their hash.  Tokens are
ranked by frequency and dealt to groups, as many as each group has tokens, and a
token's probability is that of its group times that of the token in the group,
so a prediction costs two small softmaxes.  A word that shares its token has the
token's probability times the word's share of the token's places in the corpus,
so the probabilities of all words add up to 1.

Training goes over every word place of every document.  The places are dealt to
rounds.  In each, every task trains a copy of the network on its own texts'
places, and the copies are averaged by their number of places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged
from quotelake.llm.words import word_hashes

LEAST_GROUPS = 32
#: Tokens at the end of the vocabulary that all other words share.
RARE = 64
AROUND = (-2, -1, 1, 2)
WIDTH = 24
ROUNDS = 2
BATCH = 8192
RATE = 0.05
CHUNK = 1 << 15


@dataclass
class Network:
    """``context``: a vector for each neighbour place and word (the last: no word there)."""

    context: np.ndarray
    group: np.ndarray
    member: np.ndarray
    group_bias: np.ndarray
    member_bias: np.ndarray

    @property
    def groups(self) -> int:
        return len(self.group_bias)

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.group, self.member, self.group_bias, self.member_bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()])


def new_network(counts: np.ndarray) -> Network:
    """Small random vectors; the biases give each word its frequency in the corpus."""
    rng = np.random.default_rng(11)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    groups = math.isqrt(len(counts))
    by_group = (counts + 1.0).reshape(groups, groups)
    context = small(len(AROUND), len(counts) + 1, WIDTH)
    return Network(
        context, small(WIDTH, groups), small(groups, WIDTH, groups),
        np.log(by_group.sum(axis=1) / by_group.sum()).astype(np.float32),
        np.log(by_group / by_group.sum(axis=1, keepdims=True)).astype(np.float32))


def from_flat(flat: np.ndarray, groups: int) -> Network:
    shapes = [
        (len(AROUND), groups * groups + 1, WIDTH), (WIDTH, groups), (groups, WIDTH, groups), (groups,),
        (groups, groups)]
    parts, at = [], 0
    for shape in shapes:
        size = int(np.prod(shape))
        parts.append(flat[at: at + size].reshape(shape).astype(np.float32))
        at += size
    return Network(*parts)


def spaced(tokens: np.ndarray, starts: np.ndarray, nothing: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens with ``nothing`` between texts, as far as a window reaches, and each token's place among them."""
    gap = max(AROUND)
    places = np.arange(len(tokens)) + np.repeat(gap * np.arange(1, len(starts)), np.diff(starts))
    out = np.full(len(tokens) + gap * len(starts), nothing, dtype=np.int32)
    out[places] = tokens
    return out, places


def hidden(net: Network, padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A column for each place, from the tokens around it."""
    total = net.context[0][padded[places + AROUND[0]]]
    for k in range(1, len(AROUND)):
        total += net.context[k][padded[places + AROUND[k]]]
    return np.ascontiguousarray(np.tanh(total, out=total).T)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """The probabilities in each column, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def _sorted_by_group(groups: np.ndarray, count: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings the places of each word group together, and where each group then stands."""
    order = np.argsort(groups.astype(np.int16), kind="stable")
    bounds = np.searchsorted(groups[order], np.arange(count + 1))
    return order, [(g, slice(bounds[g], bounds[g + 1])) for g in range(count) if bounds[g] < bounds[g + 1]]


def log_probabilities(net: Network, padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The log-probability of the token at each place, given the tokens around it."""
    group, member = np.divmod(padded[places], net.groups)
    order, parts = _sorted_by_group(group, net.groups)
    group, member, each = group[order], member[order], np.arange(len(places))
    h = hidden(net, padded, places[order])
    chosen = _chosen_log(net.group.T @ h + net.group_bias[:, None], group, each)
    for g, own in parts:
        chosen[own] += _chosen_log(
            net.member[g].T @ h[:, own] + net.member_bias[g][:, None], member[own], each[: own.stop - own.start])
    out = np.empty_like(chosen)
    out[order] = chosen
    return out


def _chosen_log(logits: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The log-probability of one row in each column."""
    logits -= logits.max(axis=0)
    chosen = logits[rows, columns]
    return chosen - np.log(np.exp(logits, out=logits).sum(axis=0))


def train_step(net: Network, squares: list[np.ndarray], padded: np.ndarray, places: np.ndarray) -> None:
    """One AdaGrad step on a batch of masked places."""
    n = len(places)
    group, member = np.divmod(padded[places], net.groups)
    order, parts = _sorted_by_group(group, net.groups)
    places, group, member, each = places[order], group[order], member[order], np.arange(n)
    h = hidden(net, padded, places)
    error = _softmax(net.group.T @ h + net.group_bias[:, None])
    error[group, each] -= 1
    back = net.group @ error
    gradients = [h @ error.T, np.zeros_like(net.member), error.sum(axis=1), np.zeros_like(net.member_bias)]
    for g, own in parts:
        inner = _softmax(net.member[g].T @ h[:, own] + net.member_bias[g][:, None])
        inner[member[own], each[: own.stop - own.start]] -= 1
        back[:, own] += net.member[g] @ inner
        gradients[1][g], gradients[3][g] = h[:, own] @ inner.T, inner.sum(axis=1)
    for part, square, gradient in zip(net.parts()[1:], squares[1:], gradients, strict=True):
        gradient /= n
        square += gradient * gradient
        part -= RATE * gradient / (np.sqrt(square) + 1e-4)
    back *= (1 - h * h) / np.float32(n)
    back = np.ascontiguousarray(back.T)
    for k, step in enumerate(AROUND):
        around = padded[places + step]
        order = np.argsort(around.astype(np.min_scalar_type(net.groups ** 2)), kind="stable")
        around = around[order]
        first = np.flatnonzero(np.diff(around, prepend=-1))
        gradient, words = np.add.reduceat(back[order], first, axis=0), around[first]
        square = squares[0][k][words] + gradient * gradient
        squares[0][k][words] = square
        net.context[k][words] -= RATE * gradient / (np.sqrt(square) + 1e-4)


@dataclass
class Vocabulary:
    """Hashes of the commonest words, sorted, with their tokens; and how often each token stands in the corpus."""

    hashes: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    @property
    def shared(self) -> int:
        """The first of the tokens that words share."""
        return len(self.counts) - RARE

    def encode(self, words: np.ndarray) -> np.ndarray:
        rare = self.shared + (words % np.uint64(RARE)).astype(np.int64)
        if not len(self.hashes):
            return rare
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.tokens[at], rare)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(word_hashes(batch.column("text"))[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "n": counts.astype(np.int64)})


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its hash, stands in all texts."""
    return staged(docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "words")


def corpus_vocabulary(counts: DataFrame) -> Vocabulary:
    """The commonest words; their number grows with the square root of that of all words."""
    groups = max(LEAST_GROUPS, math.ceil(2 * counts.count() ** 0.25))
    top = counts.orderBy(F.desc("n"), "word").limit(groups * groups - RARE).collect()
    words = np.array([row["word"] for row in top], dtype=np.int64).view(np.uint64)
    known = np.zeros(groups * groups)
    known[: len(top)] = [row["n"] for row in top]
    shared = known[-RARE:]
    for row in counts.groupBy(F.col("word").bitwiseAND(RARE - 1).alias("token")).agg(F.sum("n").alias("n")).collect():
        shared[row["token"]] = row["n"]
    np.subtract.at(shared, (words % np.uint64(RARE)).astype(np.int64), known[: len(top)])
    order = np.argsort(words)
    return Vocabulary(words[order], order, known)


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(row, doc_id, tokens, rare): the tokens of each text, and its words that share theirs."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column("text"))
            tokens = vocabulary.encode(words)
            rare = np.flatnonzero(tokens >= vocabulary.shared)
            yield pa.record_batch({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"),
                "tokens": pa.ListArray.from_arrays(starts.astype(np.int32), tokens.astype(np.int32)),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare, starts).astype(np.int32), words[rare].view(np.int64))})

    return staged(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        encode, "row long, doc_id long, tokens array<int>, rare array<long>"), "tokens")


def _tokens(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, and the n + 1 places where texts start."""
    starts = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy().astype(np.int64), starts - starts[0]


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one part of all networks, weighted by their places."""
    total, places, part = 0.0, 0, None
    for batch in batches:
        part = batch.column("part")[:1]
        places += sum(batch.column("places").to_pylist())
        for row in batch.column("sums").to_pylist():
            total = total + np.frombuffer(row, np.float32).astype(np.float64)
    mean = (total / places).astype(np.float32).tobytes()
    yield pa.record_batch({"part": part, "mean": pa.array([mean], pa.binary())})


def train_network(texts: DataFrame, counts: np.ndarray, rounds: int = ROUNDS) -> Network:
    """Average the networks that all tasks train on their own texts, ``rounds`` times."""
    net = new_network(counts)
    groups = net.groups
    for round_ in range(rounds):
        start = net.flat()

        def train(batches: Iterator[pa.RecordBatch], start=start, round_=round_) -> Iterator[pa.RecordBatch]:
            own, places = from_flat(start.copy(), groups), 0
            squares = [np.full_like(part, 1e-6) for part in own.parts()]
            for number, batch in enumerate(batches):
                tokens, starts = _tokens(batch.column("tokens"))
                rng = np.random.default_rng([number, len(tokens)])
                chosen = np.flatnonzero(rng.integers(0, rounds, len(tokens)) == round_)
                rng.shuffle(chosen)
                padded, at_places = spaced(tokens, starts, len(counts))
                for at in range(0, len(chosen), BATCH):
                    train_step(own, squares, padded, at_places[chosen[at: at + BATCH]])
                places += len(chosen)
            if places:
                flat = own.flat() * np.float32(places)
                parts = np.array_split(flat, 64)
                yield pa.record_batch({
                    "part": np.arange(64), "places": np.full(64, places),
                    "sums": pa.array([p.tobytes() for p in parts], pa.binary())})

        means = texts.select("tokens").mapInArrow(train, "part long, places long, sums binary").groupBy(
            "part").applyInArrow(_average, "part long, mean binary").collect()
        if means:
            means.sort(key=lambda row: row["part"])
            net = from_flat(np.concatenate([np.frombuffer(row["mean"], np.float32) for row in means]), groups)
    return net


def score_tokens(net: Network, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The summed conditional log-probability of each text."""
    total = np.zeros(len(tokens) + 1)
    padded, places = spaced(tokens, starts, net.groups ** 2)
    for at in range(0, len(tokens), CHUNK):
        own = places[at: at + CHUNK]
        total[at + 1: at + 1 + len(own)] = log_probabilities(net, padded, own)
    total = np.cumsum(total)
    return total[starts[1:]] - total[starts[:-1]]


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Train on all of ``docs`` (doc_id long, text) and score each.

    Returns a row per input row: ``doc_id``; ``n_words``; ``log_likelihood``,
    the sum over all words; ``mean_log_likelihood`` per word, by which documents
    of different lengths compare.

    Texts that are null or have no words have a sum of 0 and a null mean.
    Repeated rows weigh as often as they stand there.  Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = word_counts(docs)
    vocabulary = corpus_vocabulary(counts)
    texts = encoded(docs, vocabulary)
    net = train_network(texts, vocabulary.counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_token = np.log(np.maximum(vocabulary.counts, 1))
        of_token[: vocabulary.shared] = 0
        for batch in batches:
            tokens, starts = _tokens(batch.column("tokens"))
            shared = np.concatenate([[0], np.cumsum(of_token[tokens])])
            yield pa.record_batch({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_words": np.diff(starts),
                "of_tokens": score_tokens(net, tokens, starts) - (shared[starts[1:]] - shared[starts[:-1]])})

    # A word's share of its token is its own count by the token's; the latter is in of_tokens already.
    of_words = texts.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.sum(F.log("n")).alias("of_words"))
    total = F.col("of_tokens") + F.coalesce("of_words", F.lit(0.0))
    return texts.select("row", "doc_id", "tokens").mapInArrow(
        score, "row long, doc_id long, n_words long, of_tokens double").join(of_words, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))
