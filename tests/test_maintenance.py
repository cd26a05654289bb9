import datetime as dt
import io
import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.operators import maintenance as m
from quotelake.plans.maintenance_jobs import repair_timestamps_job

NS = 1773187200123456789


def _parquet(date_type, values) -> bytes:
    table = pa.table({
        "Date": pa.array(values, date_type),
        "ticker": pa.array(["AAA3.SA"] * len(values)),
        "Close": pa.array([1.0] * len(values)),
        "Volume": pa.array([10] * len(values), pa.int64()),
        "dt": pa.array(["2026-03-09"] * len(values)),
    })
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


@pytest.fixture(scope="module")
def objects(spark):
    """Invented object listing: good files in three timestamp shapes and one corrupt file."""
    when = dt.datetime(2026, 3, 12)
    files = [
        ("s3a://bkt/raw/dt=2026-03-09/quotes.parquet", _parquet(pa.timestamp("ns"), [NS, -1500, None])),
        ("s3a://bkt/raw/dt=2026-03-10/quotes.parquet", _parquet(pa.timestamp("us"), [NS // 1000])),
        ("s3a://bkt/raw/dt=2026-03-11/quotes.parquet", _parquet(pa.timestamp("ns", tz="UTC"), [NS])),
        ("s3a://bkt/raw/dt=2026-03-12/quotes.parquet", b"PAR1 not really parquet"),
        ("s3a://bkt/raw/dt=2026-03-12/other.parquet", _parquet(pa.timestamp("ns"), [NS])),
        ("s3a://bkt/raw/dt=2026-03-12_$folder$", b""),
        ("s3a://bkt/backup/raw/dt=2026-03-09/quotes.parquet", _parquet(pa.timestamp("ns"), [NS])),
    ]
    rows = [(p, when, len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, length bigint, content binary")


def test_listing_and_selection(objects):
    manifest = m.list_partition_files(objects)
    assert [r.key for r in manifest.orderBy("path").collect()] == [
        f"raw/dt=2026-03-{d:02d}/quotes.parquet" for d in (9, 10, 11, 12)]
    chosen = m.select_partitions(manifest, dt.date(2026, 3, 10), None, max_files=2).collect()
    assert [(r.dt.day, r.seq) for r in chosen] == [(10, 1), (11, 2)]
    with pytest.raises(m.BadBounds):
        m.select_partitions(manifest, dt.date(2026, 3, 11), dt.date(2026, 3, 10))
    assert m.scanned_count(manifest, None, None, 0) == 4
    assert m.scanned_count(manifest, None, None, 2) == 3


def test_audit_and_repair_values(objects):
    files = objects.join(m.list_partition_files(objects).select("path"), "path", "left_semi")
    statuses = sorted(r.status for r in m.audit_files(files).collect())
    assert statuses == ["converted", "converted", "failed", "skipped"]
    values = {(r.path.split("dt=")[1][7:10], r.row_index): (r.value_us, r.zoned)
              for r in m.nanosecond_values(m.repair_rows(files)).collect()}
    assert values == {
        ("-09", 0): (1773187200123456, False), ("-09", 1): (-1, False), ("-09", 2): (None, False),
        ("-11", 0): (1773187200123456, True),
    }


def test_repaired_files_hold_microseconds(objects):
    chosen = objects.where(objects.path.endswith("dt=2026-03-11/quotes.parquet"))
    fixed = m.repaired_objects(chosen).first()
    table = pq.read_table(io.BytesIO(bytes(fixed.content)))
    assert table.schema.field("Date").type == pa.timestamp("us", tz="UTC")
    assert table.column("Date").cast(pa.int64()).to_pylist() == [NS // 1000]
    assert table.column("ticker").to_pylist() == ["AAA3.SA"]


def test_mixed_read(objects):
    files = objects.join(m.list_partition_files(objects).select("path"), "path", "left_semi")
    rows = m.read_mixed(files).collect()
    assert len(rows) == 5
    assert {r.Volume for r in rows} == {10.0}


def test_applied_repair_backs_up_and_counts(spark, objects, tmp_path, caplog):
    """Two buckets hold the same key; both originals must be in the backup."""
    first = objects.where(objects.path.endswith("raw/dt=2026-03-09/quotes.parquet") & objects.path.contains("bkt/raw"))
    twin = first.replace("s3a://bkt/raw/dt=2026-03-09/quotes.parquet",
                         "s3a://other/raw/dt=2026-03-09/quotes.parquet", "path")
    objects.unionByName(twin).write.parquet(str(tmp_path / "raw_objects.parquet"))
    with caplog.at_level(logging.INFO, logger="quotelake.maintenance"):
        values = repair_timestamps_job(
            spark, str(tmp_path), apply=True, backup_prefix="old",
            output=str(tmp_path / "fixed"), backup_output=str(tmp_path / "backup"))
    assert "scanned 5, matched 5, converted 3, skipped 1, failed 1" in caplog.text
    assert values.count() == 7
    originals = {r.path: bytes(r.content) for r in objects.unionByName(twin).collect()}
    backup = {r.path: bytes(r.content) for r in spark.read.parquet(str(tmp_path / "backup")).collect()}
    repaired = {r.path: bytes(r.content) for r in spark.read.parquet(str(tmp_path / "fixed")).collect()}
    assert set(backup) == {p.replace("/raw/", "/old/raw/") for p in repaired} and len(backup) == 3
    for path, content in repaired.items():
        assert backup[path.replace("/raw/", "/old/raw/")] == originals[path]
        assert pq.read_table(io.BytesIO(content)).schema.field("Date").type.unit == "us"
