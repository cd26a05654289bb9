"""Find license phrases in documents by diagonal voting.

Templates are short phrases and whole license texts.  Every run of two words of
every document is joined, by hash, to its positions in the phrases, and every
run of four words to its positions in the texts.  A hit votes for a diagonal: the place in
the document minus the place in the template.  A template that stands in a
document gathers its votes on one diagonal, or on neighbouring ones where words
were added or left out; such diagonals are merged, and the span is verified by
the share of the template that it covers.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.license_texts import LICENSE_TEXTS

#: Phrases that count only where all of their words stand in a row.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Usual wording of further licenses, found with small changes too.
TEMPLATES = {
    "apache license version 2 0": "apache-2.0",
    "mit license": "mit",
    "bsd license": "bsd",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "is provided as is without warranty of any kind express or implied": "no-warranty",
    "this work is dedicated to the public domain": "public-domain",
}
LEAST_SHARE = 0.75
#: Words that may be added or left out between two parts of a span; for long templates, a share of their length.
SLACK = 2
SLACK_SHARE = 1 / 16
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def word_pairs(words: Column) -> Column:
    """A hash for each word and the next one; the last word stands alone."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def word_fours(pairs: Column) -> Column:
    """A hash for each word and the next three, from the hashes of word pairs."""
    return F.zip_with(pairs, F.slice(pairs, 3, F.greatest(F.size(pairs), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def template_positions(spark: SparkSession, texts: Mapping[str, str]) -> DataFrame:
    """(run, label, base, template, at, runs): where each run of words stands in each template."""
    kinds = [(BASE_PHRASES, True, 2), (TEMPLATES, False, 2), (texts, False, 4)]
    rows = [(phrase, label, base, width) for known, base, width in kinds for phrase, label in known.items()]
    templates = spark.createDataFrame(
        [(k, *row) for k, row in enumerate(rows)],
        "template int, phrase string, label string, base boolean, width int")
    runs = templates.withColumn("words", words_of(F.col("phrase"))).withColumn("pairs", word_pairs(F.col("words")))
    return runs.withColumn("runs", F.size("words") - F.col("width") + 1).select(
        "template", "label", "base", "runs",
        F.posexplode(F.when(F.col("width") == 2, F.col("pairs")).otherwise(word_fours(F.col("pairs")))).alias("at", "run")
    ).filter("at < runs")


def license_scan(docs: DataFrame, texts: Mapping[str, str] = LICENSE_TEXTS) -> DataFrame:
    """License phrases and license texts in every document (doc_id, text).

    ``texts`` has a label for each license text to look for, which needs four
    words at least.  A text is found if the document has most of its wording in order.

    Returns a row per input row: ``doc_id``; ``n_words``; ``n_base``, how often
    a base phrase stands in the text; ``first_word`` and ``last_word``, where
    the first and the last of these start; ``base_labels`` and ``labels``, with
    those of the templates too, sorted and comma-joined; ``score``, the best
    share of a template that the text covers.

    Null and empty texts have no words and empty labels.  Repeated rows are
    scanned each for itself.  Other columns are ignored.
    """
    spark = docs.sparkSession
    end = F.xxhash64(F.lit("end"), F.lit("of"), F.lit("text"))
    # The end of the text is a place like any other, so each document has a hit there.
    ends = spark.range(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("base"),
        F.lit(1).alias("runs"), F.lit(0).alias("at"), end.alias("run"))
    places = template_positions(spark, texts).unionByName(ends)

    # Pairs stand first, then runs of four words, as many, and the end last.
    runs = F.concat("_pairs", word_fours(F.col("_pairs")), F.array(end))
    n = F.col("_n")
    hits = (
        docs.select("doc_id", words_of(F.col("text")).alias("_words"))
        .withColumn("_row", F.monotonically_increasing_id())
        .select("_row", "doc_id", word_pairs(F.col("_words")).alias("_pairs"))
        .select("_row", "doc_id", F.size("_pairs").alias("_n"), F.posexplode(runs).alias("_at", "run"))
        .join(F.broadcast(places), "run")
        .withColumn("word", F.col("_at") - F.when(F.col("_at") < n, 0).otherwise(n))
        .repartition("_row")
    )
    diagonals = hits.groupBy("_row", "doc_id", "template", "label", "base", "runs", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("word").alias("first"), F.max("word").alias("last"))

    slack = F.greatest(F.lit(SLACK), F.floor(F.col("runs") * SLACK_SHARE))
    along = Window.partitionBy("_row", "template").orderBy("diagonal")
    # A diagonal that covers its template is a span of its own, so copies in a row stay apart.
    whole = F.col("votes") >= F.col("runs")
    apart = F.col("base") | whole | F.lag(whole).over(along) | (F.col("diagonal") - F.lag("diagonal").over(along) > slack) \
        | F.lag("diagonal").over(along).isNull()
    spans = diagonals.withColumn("_new", apart.cast("int")).withColumn(
        "_span", F.sum("_new").over(along)).groupBy("_row", "doc_id", "template", "label", "base", "runs", "_span").agg(
        F.min("diagonal").alias("start"), F.sum("votes").alias("votes"),
        (F.max("last") - F.min("first") + 1).alias("length"))
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    close = F.col("length") <= F.col("runs") + slack * 2
    holds = F.when(F.col("base"), F.col("votes") == F.col("runs")).otherwise((share >= LEAST_SHARE) & close)
    real = holds & (F.col("template") >= 0)
    base = real & F.col("base")

    def joined(chosen: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")

    return spans.groupBy("_row", "doc_id").agg(
        F.max(F.when(F.col("template") < 0, F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(real).alias("labels"),
        F.coalesce(F.max(F.when(real, share)), F.lit(0.0)).alias("score"),
    ).drop("_row")
