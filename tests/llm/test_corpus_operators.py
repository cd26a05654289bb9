"""Corpus operators against brute force on small made-up texts, odd rows among them."""

import base64
import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from quotelake.llm import (
    curriculum,
    decontaminate,
    exact_dedup,
    jaccard_join,
    language_id,
    license_texts,
    licenses,
    line_templates,
    pseudo_likelihood,
    sharding,
    warc,
)
from quotelake.llm.queries import EXACT_DUPLICATES_SQL
from quotelake.session import new_location

SCHEMA = "doc_id long, text string, lang string, source string, class_id string, _row int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("amber birch cedar dune ember fjord grove heath inlet jetty".split()) + str(rng.randrange(60))
            for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near and exact copies, nulls, blanks, a long text and repeated rows."""
    rng = random.Random(5)
    out, ids = [], iter(range(1000))
    for group in range(6):
        words = prose(rng, 60 + 20 * group)
        for copy in range(1 + group):
            own = list(words)
            for _ in range(copy):
                own[rng.randrange(len(own))] = "changed" + str(copy)
            out.append((next(ids), " ".join(own), "en", f"s{group % 3}", "x", 1))
    out.append((next(ids), out[3][1].upper(), None, None, None, None))
    out += [(next(ids), text, None, "s1", None, 2) for text in (None, "", "  \n", "one two", "one two", "É!", "7 7 7")]
    out.append((next(ids), " ".join(prose(rng, 30_000)), "en", "s2", "y", 3))
    out.append(out[0])
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_join_matches_all_pairs(docs, rows, nothing):
    sets = [(row[0], shingles(row[1])) for row in rows]
    links, near = [0] * len(sets), defaultdict(set)
    for i, (a, own) in enumerate(sets):
        for j, (b, other) in enumerate(sets):
            if i != j and own and len(own & other) >= 0.8 * len(own | other):
                links[i] += 1
                near[a].add(b)

    def group(a):
        seen, todo = {a}, [a]
        while todo:
            fresh = near[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        return min(seen)

    expected = sorted((a, group(a), links[i]) for i, (a, _) in enumerate(sets))
    assert sorted(map(tuple, jaccard_join.ngram_jaccard_join(docs).collect())) == expected
    assert jaccard_join.ngram_jaccard_join(nothing).count() == 0


def test_cells_hold_each_pair_once(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    cells = defaultdict(list)
    for row in jaccard_join.in_cells(
            spark.range(19), F.lit(1), F.lit(19), F.col("id")).collect():
        cells[row["cell"]].append(row)
    pairs = [
        tuple(sorted((a["id"], b["id"]))) for cell in cells.values() for k, a in enumerate(cell) for b in cell[k + 1:]
        if not a["cross"] or a["slot"] != b["slot"]]
    assert sorted(pairs) == [(a, b) for a in range(19) for b in range(a + 1, 19)]


@pytest.mark.parametrize("bucket_bytes", [64 << 20, 300])
def test_exact_duplicates(docs, rows, nothing, bucket_bytes):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or "")].append(row[0])
    expected = sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, bucket_bytes).collect())) == expected
    if bucket_bytes > 300:
        assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_exact_duplicates_sql(spark, sf0001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    found = exact_dedup.exact_duplicates(spark.read.parquet(f"{sf0001}/documents.parquet")).collect()
    assert sorted(map(tuple, found)) == sorted(con.sql(EXACT_DUPLICATES_SQL).fetchall())


def test_shards(docs, rows, nothing):
    found = sharding.assign_shards(docs).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 16)
    assert len(found) == len(rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.assign_shards(nothing).count() == 0


def test_shard_weights(spark):
    from pyspark.sql import functions as F

    counts = dict(spark.range(20_000).groupBy(
        sharding.rendezvous_shard(F.col("id"), (1.0, 3.0)).alias("shard")).count().collect())
    assert abs(counts[1] / 20_000 - 0.75) < 0.02


def test_mix(docs, rows, nothing):
    found = curriculum.mix_sources(docs).collect()
    sizes = defaultdict(int)
    for row in rows:
        sizes[row[3]] += len(re.findall(curriculum.WORD, row[1] or ""))
    weights = dict(zip(["s0", "s1", "s2", None], [1, 2, 3, 1], strict=True))
    targets, total = {}, sum(sizes.values())
    while True:  # share what is left by weight, and fix sources that are full
        free = [s for s in sizes if s not in targets]
        left, weight = total - sum(targets.values()), sum(weights[s] for s in free)
        full = [s for s in free if left * weights[s] / weight > 3 * sizes[s]]
        if not full:
            targets |= {s: left * weights[s] / weight for s in free}
            break
        targets |= {s: 3 * sizes[s] for s in full}
    taken = defaultdict(int)
    for row in found:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["source_size"] == sizes[row["source"]]
        assert row["taken"] <= 3 * row["size"]
        assert all(0 <= at <= 1 for at in row["positions"])
        taken[row["source"]] += row["taken"]
    assert len(found) == len(rows)
    assert taken["s1"] == pytest.approx(targets["s1"], rel=0.2)
    assert curriculum.mix_sources(nothing).count() == 0


def test_schedule_is_inverted(spark):
    from pyspark.sql import functions as F

    # A weight that falls from 2 to 0 has covered 3/4 of its area at half of the time.
    time = spark.range(1).select(curriculum.time_of(F.lit(0.75), (2.0, 0.0))).first()[0]
    assert time == pytest.approx(0.5)


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, 90))) for _ in range(2))
        assert decontaminate.best_match(item, text)[0] == edit_distance_within(item, text)


def test_benchmark_matches(spark, nothing):
    rng = random.Random(3)
    item = " ".join(prose(rng, 30))
    edited = item[:50] + "#" + item[52:120] + "zz" + item[120:]
    texts = [f"before {item} after", f"Before\n{edited.upper()}", " ".join(prose(rng, 500)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert found == {(0, 7): 0, (1, 7): 4}
    assert decontaminate.benchmark_matches(docs, items, block_chars=10).count() == 2
    assert decontaminate.benchmark_matches(nothing, items).count() == 0


def test_license_scan(spark, nothing):
    texts = [
        "All rights, reserved. x all RIGHTS reserved", "Licensed under CC BY-NC 4.0.", None, "", "cc", "rights reserved all",
        "GNU General Public License; Released under the MIT License.",
        "Permission is hereby granted, free of any charge, to any person obtaining a copy", "cc  by " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.license_scan(docs).collect()}
    assert found == {
        0: (7, 2, 0, 4, "reserved", "reserved"), 1: (7, 1, 2, 2, "cc-by", "cc-by"), 2: (0, 0, None, None, "", ""),
        3: (0, 0, None, None, "", ""), 4: (1, 0, None, None, "", ""), 5: (3, 0, None, None, "", ""),
        6: (9, 1, 1, 1, "gpl", "gpl,mit"), 7: (14, 0, None, None, "", "mit"), 8: (6, 3, 0, 4, "cc-by", "cc-by")}
    assert licenses.license_scan(nothing).count() == 0


def test_template_lines(spark, nothing):
    rng = random.Random(4)
    texts = [f"{' '.join(prose(rng, 12))}\nPage {k} of {k + 9} was printed today\n\nend {rng.random()} x{k}" for k in range(12)]
    texts += [texts[0], texts[1], texts[1]]
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id long, text string")
    for row in line_templates.drop_template_lines(docs).collect():
        if row.doc_id < 90:
            own = texts[row.doc_id].split("\n")
            assert (row.n_lines, row.n_dropped, row.text) == (4, 1, "\n".join([own[0], *own[2:]]))
        else:
            assert (row.n_dropped, row.text) == (0, None if row.doc_id == 90 else "")
    assert line_templates.drop_template_lines(nothing).count() == 0


def test_archives_round_trip(spark):
    pages = [(k, f"http://www.site{k % 3}.example/p{k}", html) for k, html in enumerate(
        ["<p>a\r\n\r\nWARC/1.1</p>", "é" * 500, "<p>a\r\n\r\nWARC/1.1</p>", None, "", "x", "é" * 500])]
    pages.append((7, None, "no url"))
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "timestamp_seconds(page_id) captured_at")
    found = warc.archive_pages(df, new_location(spark, "warc")).collect()
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found}
    first = {}
    for k, _, html in pages:
        first.setdefault(html or "", k)
    assert got == {
        k: (len((html or "").encode()), *(("response", None) if first[html or ""] == k else ("revisit", first[html or ""])))
        for k, _, html in pages}
    keys = [(r.url_key, r.captured_at) for r in found]
    assert keys == sorted(keys)
    assert warc.archive_pages(df.limit(0), new_location(spark, "warc")).count() == 0


def test_loser_tree_merges():
    rng = random.Random(6)
    for n in range(8):
        runs = [sorted((rng.randrange(9), k) for _ in range(rng.randrange(12))) for k in range(n)]
        assert list(warc.merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


def test_language_on_held_out_documents(spark, sf001, nothing):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train_language_model(docs.filter(language_id.fold() != 2), sample=150)
    found = language_id.identify_language(docs, model).join(docs.filter(language_id.fold() == 2), "doc_id")
    total, right = found.count(), found.filter("lang = lang_pred").count()
    assert right >= 0.95 * total
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_language(odd, model).collect()} == {("und", 0.0)}
    untaught = language_id.train_language_model(nothing)
    assert {r.lang_pred for r in language_id.identify_language(odd, untaught).collect()} == {"und"}


def test_pseudo_likelihood_prefers_the_usual_order(spark, nothing):
    """Texts of a fixed made-up phrase teach the network; shuffled words fit it less."""
    rng = random.Random(8)
    phrase = "the old ferry leaves the north pier at noon every day but sunday".split()
    texts = [" ".join(phrase * 20) for _ in range(200)]
    texts += [" ".join(rng.sample(phrase * 20, 260)) for _ in range(4)] + [None, "", "pier"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pseudo_likelihood.pseudo_likelihood(docs).collect()}
    assert max(found[k].mean_log_likelihood for k in range(200, 204)) < found[0].mean_log_likelihood - 0.5
    assert (found[204].n_words, found[204].log_likelihood, found[204].mean_log_likelihood) == (0, 0.0, None)
    assert found[206].n_words == 1
    assert pseudo_likelihood.pseudo_likelihood(nothing).count() == 0


def test_unseen_words_are_less_likely_than_usual_ones(spark):
    """Made-up texts of 900 usual words, and a few of words that stand nowhere else."""
    rng = random.Random(9)
    texts = [" ".join(f"usual{rng.randrange(900)}" for _ in range(200)) for _ in range(300)]
    texts += [" ".join(f"odd{k}x{n}" for n in range(1500)) for k in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.pseudo_likelihood(docs).collect()}
    assert max(found[k] for k in range(300, 310)) < min(found[k] for k in range(300)) - 1


def test_vocabulary_grows_with_the_corpus(spark):
    from pyspark.sql import functions as F

    few, many = (pseudo_likelihood.corpus_vocabulary(
        spark.range(n).select(F.xxhash64("id").alias("word"), F.lit(2).alias("n"))) for n in (2000, 500_000))
    assert len(few.hashes) < len(many.hashes)
    assert (few.counts.sum(), many.counts.sum()) == (4000, 1_000_000)


def dropped_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.n_dropped for r in sorted(line_templates.drop_template_lines(docs).collect())]


def letters(k):
    return "".join("abcdefghij"[int(digit)] for digit in str(k))


def test_long_lines_recur_from_the_second_text_on(spark):
    passage, short = " ".join(letters(k) for k in range(60)), "a short line that two texts have"
    assert dropped_lines(spark, [f"{passage}\n{short}\n{own}" for own in ("one", "two")]) == [1, 1]


@pytest.mark.parametrize("texts", [1000, 4000])
def test_fields_are_generalised_at_every_size(spark, texts):
    """Made-up notices with two fields of 200 values each."""
    lines = [f"sent to you by {letters(k % 200)} on behalf of {letters((k // 200 + k * 7) % 200)} today\n{letters(k)}" for k in range(texts)]
    assert set(dropped_lines(spark, lines)) == {1}


def test_sentences_that_only_begin_alike_stay(spark):
    assert set(dropped_lines(spark, [f"this is the {letters(k)} {letters(k + 500)}" for k in range(40)])) == {0}
    assert set(dropped_lines(spark, [f"this is page {k}\n{letters(k)}" for k in range(40)])) == {1}


def test_short_benchmark_items_match_as_whole_words(spark):
    texts = ["He said: Forty  two!", "forty twos", "xforty two, forty two", "forty tw"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, " "), (3, "")], "item_id long, text string")
    found = {tuple(r) for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert found == {(0, 1, 0, 9, 9), (2, 1, 0, 12, 9)}


def test_damaged_payloads_are_noticed(spark):
    """The damage is made up: one letter of a written payload is changed."""
    page = spark.sql("SELECT 1L page_id, 'http://a.example/' url, timestamp_seconds(1) captured_at, 'some page' html")
    record = warc.warc_records(page).first()["record"].encode() + b"\r\n\r\n"
    assert [warc.index_entry("a", *r)[6] for r in warc.read_records(record)] == [9]
    with pytest.raises(ValueError, match="differs from its headers"):
        [warc.index_entry("a", *r) for r in warc.read_records(record.replace(b"some page", b"same page"))]


def test_license_repeated_in_a_row(spark):
    docs = spark.createDataFrame([(n, "mit license " * n) for n in range(1, 8)], "doc_id long, text string")
    assert {r.labels for r in licenses.license_scan(docs).collect()} == {"mit"}


def test_numbers_are_no_letters():
    assert [language_id.has_letter(text) for text in (None, "", "½ ² Ⅷ ① 12_", "½ é", "漢")] == [
        False, False, False, True, True]


def test_long_texts_lose_no_ngrams(monkeypatch):
    """A made-up text in pieces of 7 characters has the features that it has as a whole."""
    texts = ["İstanbul and some more words, twice over", "short", "seven!!", "eightish", "nine char"]

    def features():
        held = {k: [] for k in range(len(texts))}
        for own, grams, starts in language_id.ngram_features(texts):
            for k, low, high in zip(own, starts, [*starts[1:], len(grams)], strict=True):
                held[k] += grams[low:high].tolist()
        return held

    whole = features()
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert features() == whole


def test_repeated_page_ids_keep_their_payloads(spark):
    """Made-up pages: one id with two payloads, and a negative id."""
    pages = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (-3, "c")], "page_id long, html string") \
        .selectExpr("*", "'http://a.example/' url", "timestamp_seconds(1) captured_at")
    found = warc.archive_pages(pages, new_location(spark, "warc")).collect()
    digests = {hashlib.sha1(text.encode()).hexdigest(): text for text in "abc"}
    assert sorted((r.page_id, digests[base64.b32decode(r.payload_digest).hex()], r.record_type, r.refers_to)
                  for r in found) == [(-3, "c", "response", None), (1, "a", "response", None), (1, "b", "response", None),
                                      (2, "a", "revisit", 1), (2, "b", "revisit", 1)]


@pytest.mark.parametrize("block_chars", [4_000_000, 30])
def test_benchmark_items_without_ids(spark, block_chars):
    """Made-up items, two of them without an id."""
    items = ["the harbour clock strikes seven", "a lantern swings above the quay", "nine gulls follow the last boat"]
    docs = spark.createDataFrame([(k, f"So {text} again.") for k, text in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(zip([None, None, 3], items)), "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark, block_chars=block_chars).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, None), (1, None), (2, 3)]


def test_shards_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "mine")], "doc_id long, shard string")
    with pytest.raises(ValueError):
        sharding.with_shard(docs)
    assert sharding.with_shard(docs, name="part").first().shard == "mine"


def test_license_texts_with_changes(spark):
    """A license text with some of its words changed, left out and added, inside made-up prose."""
    rng = random.Random(12)
    words = license_texts.MIT.split()
    words[20] = words[90] = "work"
    del words[50:52]
    words[120:120] = ["named", "above"]
    around = [" ".join(prose(rng, 4000)) for _ in range(2)]
    texts = [f"{around[0]} {' '.join(words)} {around[1]}", " ".join(words[:60]), around[0],
             "The conditions of the copyright notice in this software are subject to the use of any kind. " * 40,
             license_texts.ISC + license_texts.BSD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    without = {r.doc_id: r.labels for r in licenses.license_scan(docs, texts={}).collect()}
    found = {r.doc_id: set(filter(None, r.labels.split(","))) for r in licenses.license_scan(docs).collect()}
    assert "mit" in found[0] and found[2] == found[3] == set()
    assert {"isc", "bsd"} <= found[4] and "isc" not in without[4]


def test_license_base_phrases_match_brute_force(spark):
    """Made-up texts of the phrases' own words, with odd separators and letters."""
    rng = random.Random(13)
    bits = ["cc", "by", "CC-BY", "general", "Public", "license", "all", "rights", "RESERVED", "É", "İ", "x"]
    texts = ["".join(rng.choice(bits) + rng.choice([" ", "\n", "-", ", "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.license_scan(docs).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id]))
        at = {(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()}
        places = sorted(k for k, _ in at)
        assert tuple(row)[1:6] == (len(words), len(at), *((places[0], places[-1]) if at else (None, None)),
                                   ",".join(sorted({label for _, label in at})))


def test_long_lines_have_a_length_of_choice(spark):
    docs = spark.createDataFrame([(k, f"one line of six plain words\n{letters(k)}") for k in range(3)], "doc_id long, text string")
    assert {r.n_dropped for r in line_templates.drop_template_lines(docs).collect()} == {0}
    assert {r.n_dropped for r in line_templates.drop_template_lines(docs, long=5, least_long_docs=3).collect()} == {1}


def test_small_blocks_keep_all_links(docs, monkeypatch):
    expected = sorted(map(tuple, jaccard_join.ngram_jaccard_join(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_CHARS", 500)
    assert sorted(map(tuple, jaccard_join.ngram_jaccard_join(docs).collect())) == expected


def test_repeated_rows_are_read_as_one_document(spark):
    rows = [(k, f"{letters(k)} and more", "s", "mine") for k in range(30)]
    schema = "doc_id long, text string, source string, position string"
    once, twice = (sorted(map(tuple, curriculum.in_training_order(spark.createDataFrame(own, schema)).collect()))
                   for own in (rows, [*rows, *rows[:10], (None, "no id", "s", "mine")]))
    assert once == twice and set(once) == set(rows)


def test_network_matches_plain_sums():
    """Log-probabilities of a random network, place by place, and a full distribution over all tokens."""
    rng = np.random.default_rng(4)
    net = pseudo_likelihood.new_network(rng.integers(1, 99, 16).astype(float))
    tokens, starts = rng.integers(0, 16, 40), np.array([0, 0, 1, 3, 40])

    def log_p(place, token, low, high):
        around = [tokens[place + step] if low <= place + step < high else 16 for step in pseudo_likelihood.AROUND]
        h = np.tanh(sum(net.context[k][word] for k, word in enumerate(around)))
        g, m = divmod(token, 4)
        group, member = h @ net.group + net.group_bias, h @ net.member[g] + net.member_bias[g]
        return group[g] - np.log(np.exp(group).sum()) + member[m] - np.log(np.exp(member).sum())

    expected = [sum(log_p(k, tokens[k], low, high) for k in range(low, high)) for low, high in zip(starts, starts[1:])]
    assert pseudo_likelihood.score_tokens(net, tokens, starts) == pytest.approx(expected, rel=1e-4)
    assert sum(np.exp(log_p(5, token, 3, 40)) for token in range(16)) == pytest.approx(1, rel=1e-4)
