"""Drop lines that follow a template found in many documents.

Lines are parsed by a tree of fixed depth: first by their number of tokens,
then by their leading tokens.  Tokens with digits are variable fields from the
start.  In a leaf that recurs, a token is constant if a given share of the leaf's
documents has it at that place, and else a variable field too.  A line becomes
the template of its constants; lines of templates that recur across documents
are dropped.

A leaf can hold common and rare templates, and fields with few and with many
values, so several shares are tried, and a line goes if it recurs under any.  As
they are shares, a field is generalised alike in small and large corpora.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged

LEADING = 3
LEAST_DOCS = 10
#: Lines of more tokens than this are passages, which recur from the second text on.
LONG = 50
LEAST_LONG_DOCS = 2
LEAST_CONSTANT = 0.6
#: Shares of a leaf's texts from which a token is constant; with 0, the least number of texts is enough.
SHARES = (0.0, 1 / 128, 1 / 32, 1 / 8, 1 / 2)
FIELD = "<*>"


def tokens_of(line: Column) -> Column:
    """The blank-separated tokens of a line."""
    return F.array_remove(F.split(line, r"\s+"), "")


def masked(tokens: Column) -> Column:
    """``tokens`` with variable fields in place of those that have a digit."""
    return F.transform(tokens, lambda token: F.when(token.rlike("[0-9]"), FIELD).otherwise(token))


def _recurring(rows: DataFrame, key: list[str], least_docs: int, least_long_docs: int) -> DataFrame:
    """Keys that enough texts have, and how many do; a text counts once, however often it has the key.

    Keys of long lines need ``least_long_docs`` texts, others ``least_docs``.
    """
    least = F.when(F.col("_long"), least_long_docs).otherwise(least_docs)
    return rows.select("_row", "_long", *key).distinct().groupBy("_long", *key).agg(
        F.count(F.lit(1)).alias("_docs")).filter(F.col("_docs") >= least).drop("_long")


def drop_template_lines(
    docs: DataFrame, least_docs: int = LEAST_DOCS, leading: int = LEADING, least_constant: float = LEAST_CONSTANT,
    long: int = LONG, least_long_docs: int = LEAST_LONG_DOCS,
) -> DataFrame:
    """``docs`` (doc_id, text) without the lines of templates that recur across documents.

    Returns a row per input row: ``doc_id``; ``n_lines`` and ``n_dropped``; and
    ``text``, the lines that stay.

    A template recurs if at least ``least_docs`` different texts have it, or
    ``least_long_docs`` where it has over ``long`` tokens; so copies of a whole
    document don't cost it its lines.  Only templates with a share of
    ``least_constant`` constant tokens count.  One of these must come after the
    ``leading`` tokens, unless only fields with digits do: sentences that just
    begin alike are no template.  Blank lines stay.  A
    null text stays null, with no lines.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").withColumn("_row", F.xxhash64("text"))
    # Copies of a text share its _row; _copy tells them apart, so that none of their tokens counts twice.
    lines = docs.withColumn("_copy", F.monotonically_increasing_id()).select(
        "_row", "_copy", F.posexplode(F.split("text", "\n")).alias("_line", "_content"))
    parsed = lines.withColumn("_tokens", tokens_of(F.col("_content"))).filter(F.size("_tokens") > 0).select(
        "_row", "_copy", "_line", "_content", (F.size("_tokens") > long).alias("_long"),
        F.xxhash64(F.size("_tokens"), masked(F.slice("_tokens", 1, leading))).alias("_leaf"))
    candidates = staged(parsed.join(_recurring(parsed, ["_leaf"], least_docs, least_long_docs).withColumnRenamed("_docs", "_leaf_docs"), "_leaf"), "lines")

    # A leaf's texts share its leading tokens, so these are constants already; only later ones are counted.
    def constant(token: Column) -> Column:
        return token != FIELD

    ranked = candidates.withColumn("_tokens", masked(tokens_of(F.col("_content")))).select(
        "_row", "_copy", "_line", "_leaf", "_leaf_docs", "_long", "_tokens", F.size("_tokens").alias("_size"),
        F.size(F.filter(F.slice("_tokens", 1, leading), constant)).alias("_fixed"))
    line = ["_row", "_copy", "_line", "_leaf", "_long", "_size", "_fixed"]
    later = F.filter(F.transform(
        F.slice("_tokens", leading + 1, F.greatest(F.col("_size") - leading, F.lit(0))),
        lambda token, at: F.struct(at.alias("at"), token.alias("token"))), lambda x: constant(x["token"]))
    tokens = ranked.select(*line, "_leaf_docs", F.explode(later).alias("_token")).select(
        *line, "_leaf_docs", F.xxhash64("_leaf", "_token.at", "_token.token").alias("_key"))
    # How many of the shares each token reaches; it is constant under these.
    reached = sum((F.col("_docs") >= share * F.col("_leaf_docs")).cast("int") for share in SHARES)
    constants = tokens.join(_recurring(tokens, ["_key"], least_docs, least_long_docs), "_key").select(
        *line, "_key", reached.alias("_reached")).repartition("_row", "_copy", "_line")
    under = [F.col("_reached") > k for k in range(len(SHARES))]
    found = constants.groupBy(*line).agg(
        *(F.bit_xor(F.when(on, F.col("_key"))).alias(f"_template{k}") for k, on in enumerate(under)),
        *(F.count(F.when(on, 1)).alias(f"_more{k}") for k, on in enumerate(under)))
    enough = [(F.col(f"_more{k}") > 0) & ((F.col("_fixed") + F.col(f"_more{k}")) / F.col("_size") >= least_constant)
              for k in range(len(SHARES))]
    found = found.select("_row", "_line", "_leaf", "_long", F.explode(F.array_distinct(F.array_compact(F.array(
        *(F.when(on, F.col(f"_template{k}")) for k, on in enumerate(enough)))))).alias("_template"))
    fields_only = ranked.filter((F.size(later) == 0) & (F.col("_fixed") / F.col("_size") >= least_constant)).select(
        "_row", "_line", "_leaf", "_long", F.lit(0).cast("long").alias("_template"))
    templates = found.unionByName(fields_only)
    templates = staged(templates, "templates")
    dropped = templates.join(_recurring(templates, ["_leaf", "_template"], least_docs, least_long_docs), ["_leaf", "_template"])
    by_row = dropped.groupBy("_row").agg(F.collect_set("_line").alias("_dropped"))

    every = F.split("text", "\n")
    gone = F.coalesce("_dropped", F.array().cast("array<int>"))
    return docs.join(by_row, "_row", "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).alias("n_lines"),
        F.size(gone).alias("n_dropped"),
        F.when(F.size(gone) == 0, F.col("text")).otherwise(F.array_join(
            F.filter(every, lambda line, k: ~F.array_contains(gone, k)), "\n")).alias("text"))
