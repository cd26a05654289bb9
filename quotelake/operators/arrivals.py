"""Storage notifications: classify each record, collapse repeats into refine requests.

A notification body is JSON ``{"Records": [...]}``; each record names an
event source, a bucket and an object key.  A record is an accepted raw-day
arrival when its key, URL-decoded, has the daily layout
``raw/dt=YYYY-MM-DD/quotes.parquet``.  One bad record never affects others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_KEY = r"^raw/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/quotes\.parquet\z"
STORAGE_SOURCE = "aws:s3"
SCHEME = "s3://"

_BODY_SCHEMA = "Records array<string>, _corrupt_record string"
_RECORD_SCHEMA = (
    "eventSource string, s3 struct<bucket: struct<name: string>, object: struct<key: string>>, "
    "_corrupt_record string"
)
_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt_record"}


def records(events: DataFrame, body: str = "body") -> DataFrame:
    """One row per record of each body (``record_index`` from 0), parsed.

    A body that is not valid JSON gives one row with ``record_index`` -1 and
    a null record; valid JSON without a list of records gives none.
    """
    # Valid JSON may repeat a key, which the parser refuses unless told otherwise.
    events.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = events.withColumn("_b", F.from_json(F.col(body), _BODY_SCHEMA, _CORRUPT))
    # The parser stops after the first value; as an only element of a list, nothing may follow it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    invalid = F.try_parse_json(body).isNull() | ~F.coalesce(alone, F.lit(False))
    bad = parsed.where(invalid).select(
        "*", F.lit(-1).alias("record_index"), F.lit(None).cast("string").alias("_r"))
    good = parsed.where(~invalid).select(
        "*", F.posexplode(F.col("_b.Records")).alias("record_index", "_r"))
    both = bad.unionByName(good).drop("_b")
    return both.withColumn("_rec", F.from_json(F.col("_r"), _RECORD_SCHEMA, _CORRUPT)).withColumn(
        "_source", F.get_json_object("_r", "$.eventSource")).drop("_r")


def classify(events: DataFrame, body: str = "body", pattern: str = TARGET_KEY) -> DataFrame:
    """Each record as ``accepted``, ``not_s3``, ``key_not_target`` or ``failed``.

    Accepted records carry the input URI of the arrived file and the root of
    its bucket.
    """
    rec = records(events, body)
    source = F.col("_source")
    bucket = F.col("_rec.s3.bucket.name")
    raw_key = F.col("_rec.s3.object.key")
    key = F.coalesce(F.try_url_decode(raw_key), raw_key)
    target = key.rlike(pattern) & ~key.endswith("/") & ~key.endswith("_$folder$")
    status = (
        F.when(F.col("record_index") < 0, "failed")
        .when(source.isNull() | (source != STORAGE_SOURCE), "not_s3")
        .when(F.col("_rec._corrupt_record").isNotNull() | bucket.isNull() | raw_key.isNull(), "failed")
        .when(target, "accepted")
        .otherwise("key_not_target")
    )
    staged = rec.select("*", status.alias("status"), bucket.alias("_bucket"), key.alias("_key"))
    named = F.col("status").isin("accepted", "key_not_target")
    accepted = F.col("status") == "accepted"
    return staged.select(
        "event_id",
        F.col("record_index").cast("int").alias("record_index"),
        "status",
        F.when(named, F.col("_bucket")).alias("bucket"),
        F.when(named, F.col("_key")).alias("key"),
        F.when(accepted, F.concat(F.lit(SCHEME), "_bucket", F.lit("/"), "_key")).alias("input_uri"),
        F.when(accepted, F.concat(F.lit(SCHEME), "_bucket")).alias("root"),
        *[c for c in events.columns if c not in ("event_id", body)],
    )


def outcome_summary(events: DataFrame, classified: DataFrame) -> DataFrame:
    """Per notification: refinement runs started, records skipped and failed."""
    counts = classified.groupBy("event_id").agg(
        F.count_if(F.col("status") == "accepted").alias("started"),
        F.count_if(F.col("status").isin("not_s3", "key_not_target")).alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    zero = F.lit(0).cast("bigint")
    return events.select("event_id").join(counts, "event_id", "left").select(
        "event_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("started", "skipped", "failed")],
    )


def distinct_requests(classified: DataFrame) -> DataFrame:
    """One refinement request per arrived file, however often it was announced."""
    accepted = classified.where(F.col("status") == "accepted")
    dt = F.regexp_extract("key", r"dt=([^/]*)/", 1)
    return (
        accepted.groupBy("input_uri")
        .agg(
            F.first(dt).alias("dt"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("event_id").alias("first_event_id"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("input_uri", "dt", F.try_to_date("dt", "yyyy-MM-dd").isNotNull().alias("dt_valid"),
                "deliveries", "first_event_id", "first_received_at")
    )
