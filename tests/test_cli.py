"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq

from flightlake import cli
from flightlake.schemas import WEATHER_DOCS
from tests.support.tables import document, write_table


def test_help_lists_every_job():
    jobs = cli.find_jobs()
    help_text = cli.build_parser(jobs).format_help()
    assert {"refresh_all_tables", "stream_api_health"} <= jobs.keys()
    assert all(name in help_text for name in jobs)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"- `{name}`" not in readme] == []


def test_options_are_parsed_and_passed_to_job(
    spark, data_dir, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    documents = [
        document(1, "AAA", "2025-06-02 10:30:00", None),
        document(2, "AAA", "2025-06-02 10:30:01", None),
    ]
    write_table(data_dir, WEATHER_DOCS, documents)
    path_args = [
        "--data-dir",
        data_dir,
        "--warehouse-dir",
        warehouse.root,
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["expire_weather", *path_args, "--as-of", "2025-06-02T12:00"])
    assert pq.read_table(tmp_path / "out")["doc_id"].to_pylist() == [2]
