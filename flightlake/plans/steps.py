"""Checkpoint multi-step jobs so they can resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flightlake.operators.relational import union_batches
from flightlake.sources.table import Table

Step = Callable[[str], DataFrame]


def run_steps(run_log: Table, steps: Mapping[str, Step], label: str = "") -> DataFrame:
    """Run the steps in order and return this run's reports, which are stored in ``run_log`` with a ``run`` number.

    Each step receives a write label that is stable across restarts, and returns its report. If the latest run did
    not complete, it is resumed and its finished steps are skipped. A run nested as a step of another run passes
    that step's ``label``, which makes it idempotent: it is not repeated even if it had already finished.
    """
    run_number = run_log.note("finished_runs", 0) + 1
    prefix = label or f"{run_log.schema.name}.run{run_number}"
    step_labels = [f"{prefix}.{name}" for name in steps]
    for step_label, step in zip(step_labels, steps.values()):
        if run_log.rows_written(step_label) is None:
            metadata = (
                {"finished_runs": run_number} if step_label == step_labels[-1] else None
            )
            run_log.append(
                step(step_label).withColumn("run", lit(run_number)),
                step_label,
                metadata,
            )
    return union_batches(*map(run_log.written, step_labels)).drop("run")
