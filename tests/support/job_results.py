"""Caches job results for reuse across tests."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from flightlake.cli import find_jobs

JOBS = find_jobs()


class JobResults:
    """Runs each job at most once on a data directory. Small jobs are mostly idle, so several can run concurrently."""

    def __init__(self, spark: SparkSession, data_dir: str, pool: ThreadPoolExecutor):
        self.data_dir = data_dir
        self._spark = spark
        self._pool = pool
        self._started: dict[str, Future] = {}

    def start(self, *names: str) -> None:
        for name in names:
            if name not in self._started:
                self._started[name] = self._pool.submit(self._run, name)

    def __getitem__(self, name: str) -> pa.Table:
        self.start(name)
        return self._started[name].result()

    def _run(self, name: str) -> pa.Table:
        return JOBS[name](self._spark, self.data_dir).toArrow()
