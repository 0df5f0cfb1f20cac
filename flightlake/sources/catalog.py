"""Views that expose warehouse tables to plain Spark SQL by name, with or without this library.

Each query resolves the view again, looks up the directories in the table's latest commit and prunes all others from
the scan. Views therefore pick up later loads and never expose superseded or uncommitted data.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing
from functools import partial

from flightlake.schemas import TableSchema
from flightlake.session import run_concurrently, resolve_hadoop_path
from flightlake.sources.folders import COMMIT_MARKER
from flightlake.sources.periods import NULL_PARTITION
from flightlake.sources.table import Table
from flightlake.sources.warehouse import Warehouse

SCRIPT_FILE_NAME = "tables.sql"

_VIEW_TEMPLATE = """CREATE OR REPLACE TEMPORARY VIEW `{name}` AS
SELECT {columns}
FROM parquet.`{path}`
WHERE array_contains(
    (SELECT max_by(state.notes.parts, state.number)
     FROM (SELECT from_json(value, 'number BIGINT, notes STRUCT<parts: ARRAY<STRUCT<write: STRING, period: STRING>>>')
           FROM text.`{path}/{published}/*.json` WITH (ignoreCorruptFiles = true)) AS published(state)),
    named_struct('write', concat('write=', write), 'period', coalesce(string(period), '{undated}')))"""


def build_view_statement(table: Table) -> str:
    """Build the DDL for a temporary view of the table. Remove ``TEMPORARY`` to create it in a shared catalog."""
    fs, hadoop_path = resolve_hadoop_path(table.spark, table.folder.path)
    return _VIEW_TEMPLATE.format(
        name=table.schema.name,
        columns=", ".join(f"`{name}`" for name in table.schema.columns),
        path=fs.makeQualified(hadoop_path).toString().replace("`", "``"),
        published=COMMIT_MARKER,
        undated=NULL_PARTITION,
    )


def register_views(warehouse: Warehouse, schemas: Iterable[TableSchema]) -> str:
    """Register views in the warehouse's session, write their DDL to a script for other sessions and return its path."""
    spark = warehouse.spark
    tables = list(map(warehouse.table, schemas))
    script_path = f"{warehouse.root}/{SCRIPT_FILE_NAME}"
    if missing_tables := [table.schema.name for table in tables if not table.exists()]:
        raise ValueError(
            f"{warehouse.root} has no table {', '.join(missing_tables)}; run create_tables first."
        )
    statements = run_concurrently(
        spark, *(partial(_register_view, table) for table in tables)
    )
    fs, hadoop_path = resolve_hadoop_path(spark, script_path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write("".join(f"{statement};\n\n" for statement in statements).encode())
    return script_path


def _register_view(table: Table) -> str:
    # Spark SQL infers the schema from a Parquet file, so even an empty table needs one.
    placeholder_path = f"{table.folder.path}/write=columns/period={NULL_PARTITION}"
    fs, hadoop_path = resolve_hadoop_path(table.spark, f"{placeholder_path}/*.parquet")
    if not fs.globStatus(hadoop_path):
        table.scan([]).write.parquet(placeholder_path, mode="append")
    table.spark.sql(statement := build_view_statement(table))
    return statement
