import json

from quotelake.operators import arrivals


def _record(key=None, source="aws:s3", bucket="landing"):
    s3 = {}
    if bucket is not None:
        s3["bucket"] = {"name": bucket}
    if key is not None:
        s3["object"] = {"key": key}
    return {"eventSource": source, "s3": s3}


def test_classify_cases(spark):
    # Invented notification bodies covering each outcome.
    bodies = [
        (1, json.dumps({"Records": [_record("raw/dt%3D2026-03-08/quotes.parquet")]})),
        (2, json.dumps({"Records": [_record("raw/dt=2026-13-45/quotes.parquet"),
                                    _record("raw/dt=2026-03-08/"),
                                    _record("raw_$folder$"),
                                    _record("raw/other/quotes.parquet"),
                                    _record("raw/dt=2026-03-08/quotes.parquet", source="aws:sqs"),
                                    _record(None)]})),
        (3, json.dumps({"NoRecords": []})),
        (4, '{"Records": ['),
        (5, json.dumps({"Records": []})),
    ]
    events = spark.createDataFrame(bodies, "event_id bigint, body string")
    got = {(r.event_id, r.record_index): (r.status, r.key, r.input_uri)
           for r in arrivals.classify(events).collect()}
    assert got == {
        (1, 0): ("accepted", "raw/dt=2026-03-08/quotes.parquet", "s3://landing/raw/dt=2026-03-08/quotes.parquet"),
        (2, 0): ("accepted", "raw/dt=2026-13-45/quotes.parquet", "s3://landing/raw/dt=2026-13-45/quotes.parquet"),
        (2, 1): ("key_not_target", "raw/dt=2026-03-08/", None),
        (2, 2): ("key_not_target", "raw_$folder$", None),
        (2, 3): ("key_not_target", "raw/other/quotes.parquet", None),
        (2, 4): ("not_s3", None, None),
        (2, 5): ("failed", None, None),
        (4, -1): ("failed", None, None),
    }


def test_outcomes_and_requests(spark):
    body = json.dumps({"Records": [_record("raw/dt=2026-03-08/quotes.parquet"), _record("x")]})
    events = spark.createDataFrame([(1, body), (2, body), (3, "{}")], "event_id bigint, body string")
    classified = arrivals.classify(events)
    outcomes = {r.event_id: (r.started, r.skipped, r.failed)
                for r in arrivals.outcome_summary(events, classified).collect()}
    assert outcomes == {1: (1, 1, 0), 2: (1, 1, 0), 3: (0, 0, 0)}
    timed = events.selectExpr("*", "timestamp_ntz'2026-03-08 21:00:00' + make_interval(0,0,0,0,0,0,event_id) "
                                   "AS received_at")
    requests = arrivals.distinct_requests(arrivals.classify(timed)).collect()
    assert len(requests) == 1
    assert (requests[0].dt, requests[0].dt_valid, requests[0].deliveries, requests[0].first_event_id) == \
        ("2026-03-08", True, 2, 1)


def test_repeated_json_keys_are_valid(spark):
    """Made-up bodies: one that repeats a key, one with a brace too many."""
    body = json.dumps({"Records": [_record("raw/dt=2026-03-08/quotes.parquet")]})
    events = spark.createDataFrame([(1, body[:-1] + ', "x": 1, "x": 2}'), (2, body + "}")], "event_id bigint, body string")
    assert {(r.event_id, r.record_index, r.status) for r in arrivals.classify(events).collect()} == {
        (1, 0, "accepted"), (2, -1, "failed")}
