"""Output storage shared by all jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, to_json

from flightlake.operators.constraints import ConstraintViolationError
from flightlake.schemas import DATE, LONG, STRING, PartitionSpec, TableSchema
from flightlake.session import make_scratch_path
from flightlake.sources.folders import VersionedFolder
from flightlake.sources.increments import append_new
from flightlake.sources.inputs import has_table, read_table
from flightlake.sources.periods import periods_between
from flightlake.sources.table import Table

log = logging.getLogger(__name__)

# A quarantined row, with the date and id of its source. ``source_id`` is 0 if the source has no id.
_QUARANTINE = TableSchema(
    "quarantine",
    {
        "row_key": STRING,
        "rule": STRING,
        "record": STRING,
        "source_id": LONG,
        "day": DATE,
    },
    key=("source_id", "row_key", "rule"),
)


class Warehouse:
    """A root directory for tables, quarantined rows, exports and streaming checkpoints.

    ``root`` defaults to a new scratch directory on the cluster's shared storage, which is useful for trial runs.
    ``made`` maps each table name to the partition paths written through this instance.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else make_scratch_path(spark, "warehouse")
        self.made: dict[str, set[str]] = {}

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def table(self, schema: TableSchema) -> Table:
        return Table(
            self.spark, self.root, schema, self.made.setdefault(schema.name, set())
        )

    def working_copy(self, schema: TableSchema, data_dir: str) -> Table:
        """Return the warehouse copy of an input table, created or backfilled on first use. The input is never modified."""
        table = self.table(schema)
        if not table.exists():
            table.append(read_table(self.spark, data_dir, schema))
        elif (
            max_reserved_id := table.note("reserved")
        ) is not None and self._has_input(schema, data_dir):
            input_df = read_table(self.spark, data_dir, schema)
            if (
                table.parts()
                and not input_df.filter(col(schema.serial) > max_reserved_id).isEmpty()
            ):
                raise ConstraintViolationError(
                    f"{schema.name} in {data_dir} has ids above {max_reserved_id}, from where {self.root} has numbered "
                    "rows of its own. Load both into a new warehouse."
                )
            table.append(input_df, notes={"reserved": None})
        return table

    def continuation(self, schema: TableSchema, data_dir: str) -> Table:
        """Return the target table for a load that extends an input table without needing its existing rows.

        A new table starts empty with the input's ids reserved, so that :meth:`working_copy` can backfill those rows.
        """
        table = self.table(schema)
        if table.exists():
            return table
        max_reserved_id = 0
        if self._has_input(schema, data_dir):
            max_reserved_id = (
                read_table(self.spark, data_dir, schema)
                .agg(F.max(schema.serial))
                .first()[0]
                or 0
            )
        return table.create(
            notes={"reserved": max_reserved_id, "last_id": max_reserved_id}
        )

    def current(
        self,
        schema: TableSchema,
        data_dir: str,
        date_range: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read a table's current state from its working copy, falling back to the input if there is none.

        Every job with a warehouse reads stored tables this way. ``date_range`` is applied as in :func:`read_table`.
        """
        if not self.table(schema).exists():
            return read_table(self.spark, data_dir, schema, date_range)
        table = self.working_copy(schema, data_dir)
        return table.read(date_range and periods_between(table.periods(), *date_range))

    def current_tables(self, data_dir: str, *schemas: TableSchema) -> list[DataFrame]:
        return [self.current(schema, data_dir) for schema in schemas]

    def quarantined(self, load_name: str) -> Table:
        """Return a load's quarantine table, which holds each rejected row's key, failed rule and JSON record."""
        return self.table(
            _QUARANTINE.derive(f"quarantine/{load_name}", PartitionSpec("day"))
        )

    def quarantine(
        self,
        load_name: str,
        rejected: DataFrame,
        key_columns: Sequence[str],
        day: Column | None = None,
    ) -> int:
        """Quarantine rejected rows, skipping those already quarantined. ``rejected`` must have a ``rule`` column.

        The duplicate check only searches the rows' ``day`` and ids near the first id in ``key_columns``, so both
        must be stable when a row is redelivered.
        """
        id_columns = (
            name for name in key_columns if (name, "bigint") in rejected.dtypes
        )
        entries = rejected.select(
            concat_ws("/", *key_columns).alias("row_key"),
            "rule",
            to_json(
                struct(*(name for name in rejected.columns if name != "rule"))
            ).alias("record"),
            coalesce(*id_columns, lit(0).cast("bigint")).alias("source_id"),
            lit(day).cast("date").alias("day"),
        )
        return append_new(self.quarantined(load_name), entries)

    def hand_over(self, name: str, df: DataFrame) -> DataFrame:
        """Export ``df`` as a plain Parquet directory for downstream consumers and return the stored rows."""
        with self.folder(name).new_version() as path:
            df.write.parquet(path)
        log.info("%s: published %s", name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _has_input(self, schema: TableSchema, data_dir: str) -> bool:
        return data_dir.rstrip("/") != self.root and has_table(
            self.spark, data_dir, schema
        )
