"""Writes of raw-day files against SQL, and a day refined again after its file was rewritten in place."""

import datetime as dt
import io
import re

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from quotelake.operators import rewrites_sql
from quotelake.plans import rewrite_jobs
from quotelake.plans.common import read_refined
from quotelake.sources.tables import read_raw_quotes
from quotelake.streaming.jobs import refine_on_rewrites
from tests.oracle import assert_same_rows


def by_sql(tables: str, sql: str) -> pd.DataFrame:
    """``sql`` over the readable raw-day writes of a tables folder, read with pandas."""
    writes, stored = [], []
    versions = pd.read_parquet(f"{tables}/raw_file_versions.parquet")
    for version, path, content in versions[["version_id", "path", "content"]].itertuples(index=False):
        found = re.fullmatch(r"[^:/]+://[^/]+/raw/dt=(\d{4}-\d\d-\d\d)/quotes\.parquet", path)
        if not found or pd.isna(pd.to_datetime(found[1], errors="coerce")):
            continue
        try:
            rows = pq.read_table(io.BytesIO(content)).to_pandas()
        except Exception:
            continue
        writes.append((version, path))
        stored.append(rows.assign(version_id=version, path=path).astype({"Volume": "Int64"}))
    con = duckdb.connect()
    con.register("writes", pd.DataFrame(writes, columns=["version_id", "path"]))
    con.register("stored", pd.concat(stored))
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_changes_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = by_sql(tables, rewrites_sql.FILE_REWRITE_CHANGES_SQL)
    assert set(want["change"]) == {"removed", "added", "revised"}
    assert_same_rows(rewrite_jobs.file_rewrite_changes_job(spark, tables), want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restored_days_match_sql(spark, request, folder, tmp_path):
    tables, root = request.getfixturevalue(folder), str(tmp_path / "raw")
    want = by_sql(tables, rewrites_sql.RESTORE_OVERWRITTEN_DAYS_SQL)
    assert want["restored"].any()
    assert_same_rows(rewrite_jobs.restore_overwritten_days_job(spark, tables, root), want)
    assert read_raw_quotes(spark, root).count() == len(want)


def file_of(day: int, closes: dict[str, float]) -> bytes:
    """A made-up raw-day file of March 2026."""
    out = io.BytesIO()
    pd.DataFrame([
        {"Date": dt.datetime(2026, 3, day), "ticker": ticker, "Open": None, "High": None, "Low": None,
         "Close": close, "Volume": 5, "dt": f"2026-03-{day:02d}", "ingest_seq": k}
        for k, (ticker, close) in enumerate(closes.items())]).to_parquet(out)
    return out.getvalue()


def test_rewritten_day_is_refined_again(spark, tmp_path):
    """Made-up writes: two days, then one rewritten with another close, one alike, and one cut short."""
    source, refined, state = (str(tmp_path / name) for name in ("source", "refined", "state"))

    def write(*writes):
        rows = [(version, f"s3://bucket/raw/dt=2026-03-{day:02d}/quotes.parquet", content)
                for version, day, content in writes]
        spark.createDataFrame(rows, "version_id bigint, path string, content binary").coalesce(1) \
            .write.mode("append").parquet(source)
        refine_on_rewrites(spark, source, "*.parquet", refined, state).awaitTermination()
        return {(row.dt, row.ticker): (row.closing_price, row.prev_close)
                for row in read_refined(spark, refined).where("dataset = 'quotes'").collect()}

    ninth, tenth = file_of(9, {"A.SA": 1.0, "B.SA": 2.0}), file_of(10, {"A.SA": 3.0, "B.SA": 4.0})
    first = write((1, 9, ninth), (2, 10, tenth))
    assert first["2026-03-10", "A.SA"] == (3.0, 1.0) and len(first) == 4
    second = write((3, 10, file_of(10, {"A.SA": 3.5})), (4, 9, ninth), (5, 10, tenth[:50]))
    assert second == {("2026-03-09", "A.SA"): (1.0, None), ("2026-03-09", "B.SA"): (2.0, None),
                      ("2026-03-10", "A.SA"): (3.5, 1.0)}
    assert {row.dt for row in spark.read.parquet(f"{state}/changed/1").collect()} == {"2026-03-10"}
