"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies cover all labelled texts.  The weights are fitted on a
bounded sample of them with follow-the-regularised-leader updates, whose L1
part keeps most weights at zero and whose L2 part holds the rest small.  A
temperature fitted on texts left out of the updates turns scores into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
#: Most labelled texts of a language that the weights are fitted on.
SAMPLE = 1500
PASSES = 3
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 2e-4, 1e-3
UNKNOWN = "und"
#: Letters, and some numbers that are no digits.
LETTERLIKE = re.compile(r"[^\W\d_]")
PIECE = 1 << 18
GAP = "\n" * (max(ORDERS) - 1)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(found[0].isalpha() for found in LETTERLIKE.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    """Weights have the inverse document frequencies and the temperature worked in."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray


def ngram_features(texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased texts: (texts, features, where each text's features start).

    A text of more than ``PIECE`` characters comes in several pieces.  Each
    reaches into the next as far as its last n-grams do, so none is lost or
    counted twice.
    """
    own, parts, held = [], [], 0
    for k, text in enumerate(texts):
        text = text.lower()
        for at in range(0, len(text), PIECE):
            own.append(k)
            parts.append(text[at: at + PIECE + len(GAP)])
            held += len(parts[-1])
            if held >= PIECE:
                yield _features(own, parts)
                own, parts, held = [], [], 0
    if own:
        yield _features(own, parts)


def _features(own: list[int], parts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """All orders of n-grams side by side at each character; line breaks part the texts.

    Only those are kept that begin at one of a part's first ``PIECE`` characters;
    later ones are in the next part, too.
    """
    codes = np.frombuffer((GAP.join(parts) + GAP).encode("utf-32-le", "replace"), np.uint32)
    total, grams = np.zeros(len(codes), np.uint32), []
    for order in ORDERS:
        ahead = np.zeros_like(codes)
        ahead[: len(codes) - order + 1] = codes[order - 1:]
        total = (total + ahead + np.uint32(order)) * np.uint32(0x9E3779B1)
        total = total ^ (total >> np.uint32(15))
        grams.append((total * np.uint32(0x85EBCA77)) >> np.uint32(16))
    grams = np.stack(grams, axis=1)
    sizes = np.array([len(part) + len(GAP) for part in parts])
    kept = np.minimum(sizes - len(GAP), PIECE)
    at = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return own, grams[at < np.repeat(kept, sizes)], np.cumsum(kept) - kept


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, np.int64)
    texts = 0
    for batch in batches:
        column = batch.column("text").to_pylist()
        texts += len(column)
        last, mark = None, np.zeros(FEATURES, bool)
        for own, grams, starts in ngram_features(column):
            for k, lo, hi in zip(own, starts, [*starts[1:], len(grams)], strict=True):
                if k != last:
                    seen += mark
                    mark[:] = False
                    last = k
                mark[grams[lo:hi].ravel()] = True
        seen += mark
    found = np.flatnonzero(seen)
    yield pa.record_batch({
        "feature": np.append(found, -1), "texts": np.append(seen[found], texts)})


def _vectors(texts: list[str], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and their TF-IDF values, of each text."""
    out = []
    for text in texts:
        count = np.zeros(FEATURES, np.int64)
        for _, grams, _ in ngram_features([text]):
            count += np.bincount(grams.ravel(), minlength=FEATURES)
        found = np.flatnonzero(count)
        out.append((found, count[found] / max(1, count.sum()) * idf[found]))
    return out


def fit_weights(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int
) -> np.ndarray:
    """Follow-the-regularised-leader with per-coordinate rates; the last row is the bias."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def leader(rows: np.ndarray) -> np.ndarray:
        own, root = z[rows], np.sqrt(n[rows])
        return np.where(np.abs(own) <= L1, 0, (np.sign(own) * L1 - own) / ((SMOOTH * 1e-2 + root) / RATE + L2))

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(vectors)):
            rows, values = np.append(vectors[k][0], FEATURES), np.append(vectors[k][1], 0.1)
            weights = leader(rows)
            logits = values @ weights
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            gradient = values[:, None] * error
            rate = (np.sqrt(n[rows] + gradient**2) - np.sqrt(n[rows])) / RATE
            z[rows] += gradient - rate * weights
            n[rows] += gradient**2
    return leader(np.arange(FEATURES + 1))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    best = (np.inf, 1.0)
    for t in np.geomspace(0.05, 20, 121):
        scaled = logits / t
        scaled = scaled - scaled.max(axis=1, keepdims=True)
        loss = np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(labels)), labels]
        best = min(best, (float(loss.mean()), float(t)))
    return best[1]


def train_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang); rows without text or lang are left out.

    Document frequencies come from every row; the weights from ``sample`` rows
    of each language at most, chosen by a hash of the id.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    frequencies = {
        row[0]: row[1] for row in labelled.select("text")
        .mapInArrow(_document_frequencies, "feature long, texts long")
        .groupBy("feature").agg(F.sum("texts")).collect()}
    idf = np.zeros(FEATURES)
    texts = frequencies.pop(-1, 0)
    if not texts:
        return LanguageModel((), np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    found = np.array(list(frequencies))
    idf[found] = np.log((1 + texts) / (1 + np.array(list(frequencies.values())))) + 1

    # Of large languages only the rows with the lowest hashes are ranked, twice as many as needed and some more.
    # The counts have a row per language, of which the model holds all weights.
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_all"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    few = place * F.col("_all") <= 2 * sample + 100
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(few).withColumn("_n", F.row_number().over(drawn)).filter(
        F.col("_n") <= sample).select("doc_id").distinct()

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        names = sorted(set(table.column("lang").to_pylist()))
        labels = np.array([names.index(name) for name in table.column("lang").to_pylist()])
        vectors = _vectors(table.column("text").to_pylist(), idf)
        kept = np.arange(len(labels)) % 5 != 0 if len(labels) >= 50 else np.ones(len(labels), bool)
        weights = fit_weights([vectors[k] for k in np.flatnonzero(kept)], labels[kept], len(names))
        test = np.flatnonzero(~kept) if not kept.all() else np.arange(len(labels))
        logits = np.array([vectors[k][1] @ weights[vectors[k][0]] for k in test]) + 0.1 * weights[-1]
        weights = weights / fit_temperature(logits, labels[test])
        return pa.table({
            "lang": names, "bias": 0.1 * weights[-1],
            "weights": [(weights[:-1, k] * idf).astype(np.float32).tobytes() for k in range(len(names))]})

    rows = labelled.join(chosen, "doc_id", "left_semi").withColumn("_all", F.lit(0)).groupBy("_all").applyInArrow(
        lambda table: fit(table), "lang string, bias double, weights binary").collect()
    rows.sort(key=lambda row: row["lang"])
    return LanguageModel(
        tuple(row["lang"] for row in rows),
        np.stack([np.frombuffer(row["weights"], np.float32) for row in rows], axis=1),
        np.array([row["bias"] for row in rows], np.float32))


def language_scores(texts: list[str], model: LanguageModel) -> np.ndarray:
    """The probability of each language, for each text."""
    totals, counts = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for own, grams, starts in ngram_features(texts):
        sums = np.zeros((len(grams), len(model.languages)), np.float32)
        for k in range(grams.shape[1]):
            sums += model.weights[grams[:, k]]
        np.add.at(totals, own, np.add.reduceat(sums, starts, axis=0, dtype=np.float64))
        np.add.at(counts, own, np.diff(starts, append=len(grams)) * grams.shape[1])
    logits = totals / np.maximum(counts, 1)[:, None] + model.bias
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row of ``docs`` (doc_id long, text).

    Texts that are null or have no letter are ``und`` with score 0, and so is
    everything if the model knows no language.  Only the text is looked at.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lettered = [k for k, text in enumerate(texts) if model.languages and has_letter(text)]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if lettered:
                shares = language_scores([texts[k] for k in lettered], model)
                for k, share in zip(lettered, shares, strict=True):
                    names[k], scores[k] = model.languages[int(share.argmax())], share.max()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def fold(key: str = "doc_id") -> Column:
    """The fold, 0 to 3, of a row; fold 2 is held out of training."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4))
