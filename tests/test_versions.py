"""The versioned day table: appends and compactions that stop at any step lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from subsight.sources import versions
from subsight.sources.versions import DayTable

SCHEMA = StructType(
    [StructField("event_date", DateType()), StructField("customer_id", StringType()), StructField("amount", DoubleType())]
)


def batch(spark, number: int):
    """Made-up rows of ten days, with repeats, a null day and null ids."""
    day = dt.date(2026, 3, 1)
    rows = [(day + dt.timedelta(days=i % 10), f"c{i % 7}" if i % 5 else None, float(number)) for i in range(40)]
    return spark.createDataFrame([*rows, rows[0], (None, "c1", 0.5)], SCHEMA).repartition(3)


def counted(df):
    return sorted(map(str, df.collect()))


def test_compaction_keeps_rows_and_later_batches(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "t"), SCHEMA)
    assert table.read().isEmpty()
    assert table.compact().isEmpty()
    for number in range(3):
        table.append(batch(spark, number), number)
    table.append(batch(spark, 2), 2)  # a batch that runs again
    want = counted(batch(spark, 0).union(batch(spark, 1)).union(batch(spark, 2)))
    assert counted(table.read()) == want

    report = table.compact().collect()
    assert {(r["files_before"], r["files_after"]) for r in report} == {(3, 1)}
    assert sum(r["rows"] for r in report) == len(want) and len(report) == 11
    assert counted(table.read()) == want

    late = batch(spark, 3).where(F.col("event_date") == dt.date(2026, 3, 4))
    table.append(late, 3)
    assert counted(table.read()) == sorted([*want, *counted(late)])
    report = {r["event_date"]: (r["files_before"], r["files_after"]) for r in table.compact().collect()}
    assert report.pop(dt.date(2026, 3, 4)) == (2, 1) and set(report.values()) == {(1, 1)}
    assert len(os.listdir(tmp_path / "t" / "compacted")) == 2
    assert {r["files_after"] for r in table.compact().collect()} == {1}
    assert counted(table.read()) == sorted([*want, *counted(late)])


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_stopped_compaction_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch, step):
    table = DayTable(spark, str(tmp_path / "t"), SCHEMA)
    table.append(batch(spark, 0), 0)
    table.append(batch(spark, 1), 1)
    want = counted(table.read())
    original = getattr(DayTable, step)

    def stop(self, *arguments):
        if step == "_write":
            original(self, *arguments)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DayTable, step, stop)
        table.compact()
    assert counted(table.read()) == want
    table.append(batch(spark, 2), 2)
    assert {r["files_after"] for r in table.compact().collect()} == {1}
    assert counted(table.read()) == sorted([*want, *counted(batch(spark, 2))])


def test_a_stopped_batch_is_appended_once(spark, tmp_path, monkeypatch):
    table = DayTable(spark, str(tmp_path / "t"), SCHEMA)
    table.append(batch(spark, 0), 0)
    write = DayTable._write

    def stop(self, *arguments):
        write(self, *arguments)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DayTable, "_write", stop)
        table.append(batch(spark, 1), 1)
    assert counted(table.read()) == counted(batch(spark, 0))
    table.append(batch(spark, 1), 1)
    assert counted(table.read()) == counted(batch(spark, 0).union(batch(spark, 1)))


def test_large_days_get_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_FILE", 10)
    table = DayTable(spark, str(tmp_path / "t"), SCHEMA)
    day = dt.date(2026, 3, 1)
    table.append(spark.createDataFrame([(day, f"c{i}", 1.0) for i in range(100)], SCHEMA), 0)
    report = table.compact().first()
    assert report["rows"] == 100 and 4 <= report["files_after"] <= report["files_before"] <= 10
