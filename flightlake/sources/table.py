"""Parquet tables with idempotent, atomic writes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact

from flightlake.operators.constraints import conform_to_schema
from flightlake.schemas import TableSchema
from flightlake.session import list_subdirectories
from flightlake.sources.folders import CommitMetadata, VersionedFolder
from flightlake.sources.periods import NULL_PARTITION, Periods, period_column

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]


class PartitionMetadata(NamedTuple):
    """A partition directory created by one write, with the min and max of each id column across that write."""

    write: str
    period: str
    ranges: dict[str, list[int]]


class Table:
    """A Parquet table defined by a manifest of partitions. Each write commits a new manifest and returns its row count.

    A write with a ``label`` is applied at most once, so replaying a batch is idempotent. Labels have the form
    ``writer.run`` or ``writer.run.step``, and only those of each writer's latest run are retained.
    ``made`` tracks the partition paths written through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: TableSchema,
        written_paths: set[str] | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, f"{root}/{schema.name}")
        self.schema = schema
        self.made = set() if written_paths is None else written_paths

    def exists(self) -> bool:
        return self.folder.latest() is not None

    def create(self, notes: CommitMetadata | None = None) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.mark({"parts": [], **(notes or {})})
        return self

    def mark(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any rows."""
        with self.folder.new_version(notes):
            pass

    def note(self, key: str, default: Any = None) -> Any:
        """Return the most recently committed metadata value for ``key``."""
        latest = self.folder.latest()
        return latest.notes.get(key, default) if latest else default

    def last_id(self) -> int:
        """Return the highest id ever stored or reserved. New ids start after it."""
        return self.note("last_id") or 0

    def count(self) -> int:
        """Return the row count from metadata, falling back to a scan if individual partitions were overwritten."""
        row_count = self.note("rows", 0)
        return self.read().count() if row_count is None else row_count

    def parts(self, periods: Periods | None = None) -> list[PartitionMetadata]:
        return [
            PartitionMetadata(**part)
            for part in self.note("parts", [])
            if periods is None or part["period"] in periods
        ]

    def periods(self) -> set[str]:
        return {part.period for part in self.parts()}

    def path_of(self, part: PartitionMetadata) -> str:
        return f"{self.folder.path}/{part.write}/period={part.period}"

    def scan(self, parts: Sequence[PartitionMetadata]) -> DataFrame:
        if parts:
            return self.spark.read.schema(self.schema.ddl).parquet(
                *map(self.path_of, parts)
            )
        null_columns = (
            f"CAST(NULL AS {field.type}) AS `{name}`"
            for name, field in self.schema.fields.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the current snapshot; later writes do not change the result."""
        return self.scan(self.parts(periods))

    def written(self, label: str = "") -> DataFrame:
        """Read the rows written under ``label``, or by the latest write if no label is given."""
        if label:
            return self.scan(
                [
                    PartitionMetadata(**part)
                    for part in self.note("labels")[label]["parts"]
                ]
            )
        latest_path = self.folder.latest().path
        return self.scan(
            [part for part in self.parts() if latest_path.endswith(part.write)]
        )

    def rows_written(self, label: str) -> int | None:
        """Return the number of rows written under ``label``, or None if there is no such write."""
        return self.note("labels", {}).get(label, {}).get("rows")

    def append(
        self, df: DataFrame, label: str = "", notes: CommitMetadata | None = None
    ) -> int:
        return self.replace(df, (), label, notes=notes)

    def replace(
        self,
        df: DataFrame,
        periods: Periods | None = None,
        label: str = "",
        check: Check | None = None,
        notes: CommitMetadata | None = None,
        gathered: bool = False,
    ) -> int:
        """Overwrite the whole table, or only the partitions in ``periods``, unless ``check`` rejects the new rows.

        Set ``gathered`` to skip the shuffle when ``df`` is already partitioned by period.
        """
        df = conform_to_schema(df, self.schema)
        if self.schema.split:
            df = df.withColumn("period", period_column(self.schema))
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            df = df if gathered else df.hint("rebalance", "period")
        return self.exchange(self.parts(periods), df, label, check, notes)

    def exchange(
        self,
        old_parts: Collection[PartitionMetadata],
        df: DataFrame,
        label: str = "",
        check: Check | None = None,
        notes: CommitMetadata | None = None,
    ) -> int:
        """Replace ``old_parts`` with ``df`` without a shuffle, partitioning the output by ``period`` if present."""
        if label and (committed_count := self.rows_written(label)) is not None:
            return committed_count
        observation = Observation()
        metadata = {}
        replaced_paths = set(map(self.path_of, old_parts))
        id_ranges = (
            array_compact(array(F.min(name), F.max(name))).alias(name)
            for name in self.schema.id_columns
        )
        writer = df.observe(observation, F.count("*").alias("rows"), *id_ranges).write
        with self.folder.new_version(metadata) as path:
            if "period" in df.columns:
                writer.parquet(path, partitionBy="period")
            else:
                writer.parquet(f"{path}/period={NULL_PARTITION}")
            row_count, id_ranges = observation.get["rows"], {
                name: observation.get[name] for name in self.schema.id_columns
            }
            partition_dirs = list_subdirectories(self.spark, path) if row_count else []
            new_parts = [
                PartitionMetadata(
                    path.rpartition("/")[2], name.removeprefix("period="), id_ranges
                )
                for name in partition_dirs
            ]
            if check:
                check(self.scan(new_parts))
            retained_parts = [
                part
                for part in self.parts()
                if self.path_of(part) not in replaced_paths
            ]
            metadata.update(
                self._state_after(retained_parts, new_parts, row_count, label),
                **(notes or {}),
            )
        self.made.update(map(self.path_of, new_parts))
        log.info("%s: wrote %d rows to %s", self.schema.name, row_count, path)
        return row_count

    def _state_after(
        self,
        retained_parts: list[PartitionMetadata],
        new_parts: list[PartitionMetadata],
        row_count: int,
        label: str,
    ) -> CommitMetadata:
        previous = latest.notes if (latest := self.folder.latest()) else {}
        labels, run_key = previous.get("labels", {}), label.split(".")[:2]
        if label:
            labels = {
                key: value
                for key, value in labels.items()
                if key.split(".")[0] != run_key[0] or key.split(".")[:2] == run_key
            }
            labels[label] = {
                "rows": row_count,
                "parts": [part._asdict() for part in new_parts],
            }
        retained_count = (
            0
            if not retained_parts
            else (
                previous["rows"]
                if len(retained_parts) == len(previous["parts"])
                else None
            )
        )
        ids = {
            previous.get("last_id"),
            *(new_parts[0].ranges.get(self.schema.serial, ()) if new_parts else ()),
        }
        return {
            "parts": [part._asdict() for part in retained_parts + new_parts],
            "labels": labels,
            "rows": None if retained_count is None else retained_count + row_count,
            "last_id": max(ids - {None}, default=None),
        }
