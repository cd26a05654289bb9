"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quotelake.llm.spelling import last_forms, spelling_variants, words_in

SCHEMA = "doc_id long, text string, word string, n int, form string"


def near_words(words) -> dict[str, set[str]]:
    """Words that one inserted, deleted or replaced character turns into each other."""
    near, gaps = defaultdict(set), defaultdict(list)
    for word in words:
        for k in range(len(word)):
            gaps[k, word[:k] + word[k + 1:]].append(word)
            if (shorter := word[:k] + word[k + 1:]) in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for alike in gaps.values():
        for word in alike:
            near[word].update(other for other in alike if other != word)
    return near


def expected(texts):
    counts = Counter(
        run.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        for text in texts if text for run in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    forms, out, near = {}, {}, near_words(counts)
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in near[word])
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None
        out[word] = len(others)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.add((word, form, root, n, out[word], form and counts[form]))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Made-up words with made-up typing errors, in chains and ties; odd and very long texts among them."""
    rng = random.Random(2)
    letters = "abcxyzéÿÀ×"
    words = []
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(6, 11)))
        n = rng.choice([5, 30, 160, 800])
        for _ in range(4):
            words += [word] * n
            k, letter = rng.randrange(len(word)), rng.choice(letters)
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:]])
            n = max(5, n // rng.choice([1, 5, 6]))
    long = "q" * 3000
    words += [long] * 30 + [long[1:]] * 5 + [long[:9] + "z" + long[10:]] * 6 + ["Foo-BARBAZ3barbaz"] * 9
    rng.shuffle(words)
    out = [" ".join(words[k: k + 40]) for k in range(0, len(words), 40)]
    return out + [None, "", "  ", " ".join(words)]


@pytest.mark.parametrize("filter_bytes", [1 << 24, 150])
def test_matches_all_pairs(spark, texts, filter_bytes):
    docs = spark.createDataFrame([(k, text, "x", 1, "y") for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = spelling_variants(words_in(docs), filter_bytes=filter_bytes).collect()
    want = expected(texts)
    assert len(found) == len(want) > 100
    assert {tuple(row) for row in found} == want
    assert sum(1 for row in want if row[1] and row[2] != row[1]) > 3


def test_no_words(spark):
    assert spelling_variants(words_in(spark.createDataFrame([], SCHEMA))).count() == 0


def test_forms_are_followed_to_the_last(spark):
    """A made-up chain of ten words."""
    chain = spark.createDataFrame([(str(k), str(k + 1)) for k in range(10)], "word string, form string")
    assert {row["root"] for row in last_forms(chain).collect()} == {"10"}
