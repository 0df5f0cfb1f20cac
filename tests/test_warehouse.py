"""Test warehouse tables, storage layouts and the database sink."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from flightlake.operators.staging import (
    IterationCheckpointer,
    materialize,
    temporary_stages,
)
from flightlake.plans.weather.upkeep import (
    WEATHER_HISTORY,
    compact_weather_history,
    export_weather_documents,
)
from flightlake.schemas import (
    DATE,
    LONG,
    STRING,
    WEATHER_DOCS,
    PartitionSpec,
    TableSchema,
)
from flightlake.sources.increments import append_new, filter_new_rows, upsert
from flightlake.sources.periods import NULL_PARTITION
from flightlake.sources.warehouse import Warehouse
from tests.support.comparing import as_tuples
from tests.support.faults import opened_parts, stopped_while_writing
from tests.support.tables import document, write_table

NOTES = TableSchema(
    "notes",
    {"id": LONG, "day": DATE, "text": STRING},
    key=("id",),
    split=PartitionSpec("day"),
)
MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
INITIAL_NOTES = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")]


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.ddl)


@pytest.fixture
def table(warehouse, notes):
    warehouse.table(NOTES).append(notes(*INITIAL_NOTES))
    return warehouse.table(NOTES)


def test_interrupted_write_leaves_table_unchanged(warehouse, table, notes):
    with stopped_while_writing(warehouse, "notes"):
        table.append(notes((4, MONDAY, "lost")))
    assert as_tuples(table.read()) == INITIAL_NOTES
    assert (
        append_new(
            table, notes((1, MONDAY, "again"), (3, None, "again"), (4, MONDAY, "d"))
        )
        == 1
    )
    assert as_tuples(table.read()) == [*INITIAL_NOTES, (4, MONDAY, "d")]


def test_labelled_write_is_idempotent(table, notes):
    assert [
        table.append(notes((9, MONDAY, "x")), label="batch1") for _ in range(2)
    ] == [1, 1]
    table.append(notes())
    assert (table.read().count(), table.last_id()) == (4, 9)


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(table, notes):
    snapshot = table.read()
    unaffected_parts = table.parts([str(TUESDAY), NULL_PARTITION])
    upsert(table, notes((1, MONDAY, "new"), (4, MONDAY, "d")))
    assert as_tuples(table.read(), "id", "text") == [
        (1, "new"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]
    assert table.parts([str(TUESDAY), NULL_PARTITION]) == unaffected_parts
    assert as_tuples(snapshot) == INITIAL_NOTES


def test_replace_with_empty_dataframe_clears_partitions(table, notes):
    table.replace(notes(), [str(MONDAY), NULL_PARTITION])
    assert as_tuples(table.read(), "id") == [(2,)]


def test_only_labels_from_latest_run_per_writer_are_retained(table, notes):
    for label in (
        "stream.batch1",
        "job.run1.first",
        "stream.batch2",
        "job.run1.second",
    ):
        table.append(notes(), label)
    assert table.note("labels").keys() == {
        "stream.batch2",
        "job.run1.first",
        "job.run1.second",
    }


def test_lookup_skips_parts_by_id_range(warehouse, table, notes):
    for min_id in (10, 20, 30):
        table.append(notes((min_id, MONDAY, "x"), (min_id + 5, MONDAY, "x")))
    with opened_parts(warehouse, "notes") as scanned_parts:
        new_df = filter_new_rows(
            table,
            notes(
                (10, MONDAY, "y"),
                (12, MONDAY, "y"),
                (40, MONDAY, "y"),
                (20, TUESDAY, "y"),
            ),
        )
    assert as_tuples(new_df, "id") == [(12,), (20,), (40,)]
    assert [part.ranges["id"] for part in scanned_parts] == [[10, 15]]


def test_temporary_stages_removes_only_files_staged_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_stages():
        inner_files = [
            Path(urlparse(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert inner_files and all(file.exists() for file in inner_files)
    assert not any(file.exists() for file in inner_files)
    assert outer_df.count() == 3


def test_failed_validation_preserves_existing_rows(table, notes):
    def fail_validation(df):
        raise ValueError(f"refused {df.count()}")

    with pytest.raises(ValueError, match="refused 1"):
        table.replace(notes((7, MONDAY, "x")), check=fail_validation)
    assert as_tuples(table.read()) == INITIAL_NOTES


def test_concurrent_write_conflict_rejects_later_commit(warehouse):
    folder = warehouse.folder("shared")
    with pytest.raises(
        RuntimeError, match="Another job"
    ), folder.new_version(), folder.new_version():
        pass
    assert folder.latest().number == 1


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert Warehouse(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_compacting_one_day_leaves_the_other_days_untouched(spark, data_dir, warehouse):
    documents = [
        document(1, "AAA", "2025-06-02 23:59:59.999999", None),
        document(2, "AAA", "2025-06-03", None),
    ]
    write_table(data_dir, WEATHER_DOCS, documents)
    compact_weather_history(spark, data_dir, warehouse.root)
    tuesday_parts = warehouse.table(WEATHER_HISTORY).parts([str(TUESDAY)])

    write_table(
        data_dir,
        WEATHER_DOCS,
        documents + [row | {"doc_id": row["doc_id"] + 10} for row in documents],
    )
    compacted = compact_weather_history(spark, data_dir, warehouse.root, day=MONDAY)

    assert as_tuples(compacted, "doc_id", "copies") == [(1, 2), (2, 1)]
    assert warehouse.table(WEATHER_HISTORY).parts([str(TUESDAY)]) == tuesday_parts


def test_exported_documents_are_nested_and_include_null_fields(
    spark, data_dir, warehouse
):
    write_table(
        data_dir,
        WEATHER_DOCS,
        [document(1, "AAA", "2025-06-02 10:00:00.000001", None, visibility=5)],
    )
    export_weather_documents(spark, data_dir, warehouse.root)
    [export_file] = Path(warehouse.folder("weather_export").latest().path).glob(
        "*.json"
    )
    assert json.loads(export_file.read_text()) == {
        "doc_id": 1,
        "airport": "AAA",
        "timestamp": "2025-06-02T10:00:00.000001Z",
        "valid_until": None,
        "weather": {
            "temperature": None,
            "wind_speed": None,
            "visibility": 5,
            "conditions": None,
        },
    }


def test_interrupted_commit_does_not_affect_readers_or_block_writers(table, notes):
    for note_id in (4, 5):
        rows = as_tuples(table.read())
        partial_commit_file = f"{(table.folder.latest().number + 1) % 2}.json"
        Path(table.folder.path, "_published", partial_commit_file).write_text(
            '{"number": 9'
        )
        assert as_tuples(table.read()) == rows
        table.append(notes((note_id, MONDAY, "d")))
        assert as_tuples(table.read()) == [*rows, (note_id, MONDAY, "d")]


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.materialize(spark.range(3))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    second_df, _ = checkpointer.materialize(first_df.selectExpr("id + 1 AS id"))
    assert as_tuples(second_df) == [(1,), (2,), (3,)] and not any(
        file.exists() for file in files
    )


def test_chained_steps_retain_only_input_and_final_result(spark):
    files = []

    def increment_ids(input_df):
        intermediate_df = materialize(input_df.selectExpr("id + 1 AS id"))
        files.extend(
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (input_df, intermediate_df)
        )
        return intermediate_df

    checkpointer = IterationCheckpointer()
    result_df = checkpointer.advance(
        increment_ids, checkpointer.advance(increment_ids, materialize(spark.range(3)))
    )
    assert as_tuples(result_df) == [(2,), (3,), (4,)]
    assert [file.exists() for file in files] == [True, False, False, False]
