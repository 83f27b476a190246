"""A table of daily rows that is appended to and compacted while others read it.

Rows lie in folders that never change once they are published. Two small records say which of them
form the table: the log of appended batches, and the newest version, which names the folder of every
compacted day and the last batch that these folders contain. Readers follow the records, so they see
a batch or a rewritten day whole or not at all, and a run that stops halfway leaves only folders that
no record names. Folders that a later version replaced are left for the operator's retention.

    batches/batch_id=N/<day>=D/       one appended batch
    compacted/folder=F/<day>=D/       days that one compaction rewrote
    batch_log/, versions/             the records
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Target rows per file.
ROWS_PER_FILE = 5_000_000

_BATCH_LOG = "batch_id long"


@dataclass(frozen=True)
class _Version:
    """What the records say: the last batch, the last compacted one, and the folder of each compacted day."""

    last_batch: int = -1
    compacted_batch: int = -1
    number: int = 0
    folders: dict = field(default_factory=dict)


class LostRowsError(RuntimeError):
    """Raised when rewritten days do not hold the rows they should; nothing is published then."""


@dataclass(frozen=True)
class DayTable:
    spark: SparkSession
    path: str
    schema: StructType
    day: str = "event_date"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add one batch. A batch that was published before is skipped, so a repeated run adds nothing twice."""
        if batch_id <= self._version().last_batch:
            return
        days = rows.groupBy(self.day).agg(F.count("*").alias("_rows"))
        self._write(rows, days, F.ceil(F.col("_rows") / ROWS_PER_FILE), f"batches/batch_id={batch_id}")
        record = self.spark.createDataFrame([(batch_id,)], _BATCH_LOG)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/batch_log")

    def read(self) -> DataFrame:
        """All rows of the table as it is now, in the columns of its schema."""
        return self._rows(self._version()).select(*self.schema.fieldNames())

    def compact(self) -> DataFrame:
        """Rewrite days with new batches into few files, and publish them as the next version.

        Returns one row per day: ``rows``, ``files_before`` and ``files_after``. Days without new rows keep
        their files. No day gets more files than it had.
        """
        old = self._version()
        before = {r[0]: r for r in self._files(old).collect()}
        touched = [day for day in before if day not in old.folders or before[day]["batch_files"]]
        if touched:
            folder = str(uuid.uuid4())
            rows = self._rows(old).where(self._is_one_of(touched))
            days = self.spark.createDataFrame(
                [(day, before[day]["rows"], before[day]["files"]) for day in touched], f"{self.day} date, _rows long, _files long"
            )
            wanted = F.least(F.col("_files"), F.ceil(F.col("_rows") / ROWS_PER_FILE))
            self._write(rows, days, wanted, f"compacted/folder={folder}")
            new = _Version(old.last_batch, old.last_batch, old.number + 1, old.folders | dict.fromkeys(touched, folder))
            written = {r[0]: r["rows"] for r in self._files(new).collect()}
            if written != {day: r["rows"] for day, r in before.items()}:
                raise LostRowsError(f"{self.path}: the rewritten days do not hold the rows of the table")
            self._publish(new)
        after = self._files(self._version() if not touched else new)
        earlier = self.spark.createDataFrame([(day, r["files"]) for day, r in before.items()], f"_day date, files_before long")
        return after.join(earlier, F.col(self.day).eqNullSafe(F.col("_day"))).select(
            self.day, "rows", "files_before", F.col("files").alias("files_after")
        )

    def _version(self) -> _Version:
        # Versions first: batches that arrive in between are then newer than the version.
        latest = self._read("versions", f"number long, compacted_batch long, {self.day} date, folder string, name string")
        rows = latest.join(latest.agg(F.max(F.struct("number", "name")).alias("_last")), F.struct("number", "name") == F.col("_last")).collect()
        last = self._read("batch_log", _BATCH_LOG).agg(F.max("batch_id")).first()[0]
        last = -1 if last is None else last
        if not rows:
            return _Version(last)
        return _Version(last, rows[0]["compacted_batch"], rows[0]["number"], {r[self.day]: r["folder"] for r in rows})

    def _publish(self, version: _Version) -> None:
        rows = [(version.number, version.compacted_batch, day, folder) for day, folder in version.folders.items()]
        record = self.spark.createDataFrame(rows, f"number long, compacted_batch long, {self.day} date, folder string")
        # Spark's writers to one folder disturb each other, so every record has its own.
        record.coalesce(1).write.parquet(f"{self.path}/versions/name={uuid.uuid4()}")

    def _read(self, part: str, schema: str) -> DataFrame:
        """One part of the table; empty before it is first written."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _rows(self, version: _Version) -> DataFrame:
        """The rows that a version names, with the file of each and whether it belongs to a batch."""
        parts = []
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        if version.last_batch > version.compacted_batch:
            batches = self._read("batches", f"{columns}, batch_id long")
            parts.append((batches.where(F.col("batch_id").between(version.compacted_batch + 1, version.last_batch)), True))
        if version.folders:
            days = defaultdict(list)
            for day, folder in version.folders.items():
                days[folder].append(day)
            live = F.lit(False)
            for folder, own in days.items():
                live = live | ((F.col("folder") == folder) & self._is_one_of(own))
            parts.append((self._read("compacted", f"{columns}, folder string").where(live), False))
        if not parts:
            return self.spark.createDataFrame([], self.schema).withColumns({"_file": F.lit(None).cast("string"), "_batch": F.lit(True)})
        found = [p.select(*self.schema.fieldNames(), F.col("_metadata.file_path").alias("_file"), F.lit(b).alias("_batch")) for p, b in parts]
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def _files(self, version: _Version) -> DataFrame:
        """Rows, files and files of batches of each day."""
        files = self._rows(version).groupBy(self.day, "_file", "_batch").agg(F.count("*").alias("rows"))
        return files.groupBy(self.day).agg(
            F.sum("rows").alias("rows"), F.count("*").alias("files"), F.count_if("_batch").alias("batch_files")
        )

    def _is_one_of(self, days: Iterable) -> Column:
        known = [d for d in days if d is not None]
        return F.col(self.day).isin(known) | (F.col(self.day).isNull() & F.lit(None in days))

    def _write(self, rows: DataFrame, days: DataFrame, files: Column, part: str) -> None:
        """Write rows in folders by day; ``files`` says into how many files each day of ``days`` is dealt."""
        # One row per calendar day, so this is small whatever the table holds.
        dealt = days.select(F.col(self.day).alias("_day"), files.cast("long").alias("_parts"))
        total = dealt.agg(F.sum("_parts")).first()[0] or 1
        names = self.schema.fieldNames()
        (
            rows.join(F.broadcast(dealt), F.col(self.day).eqNullSafe(F.col("_day")))
            .withColumn("_part", F.pmod(F.xxhash64(*names), F.col("_parts")))
            .repartition(int(total), self.day, "_part")
            .select(*names)
            .write.mode("overwrite")
            .partitionBy(self.day)
            .parquet(f"{self.path}/{part}")
        )
