"""Inspects physical plans without executing them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_operator_columns(df: DataFrame, operator_name: str) -> list[list[str]]:
    """Return the output columns of each physical operator with the given name."""
    operator_columns = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        output, children = node.output(), node.children()
        if node.nodeName() == operator_name:
            operator_columns.append(
                [output.apply(i).name() for i in range(output.size())]
            )
        stack += [children.apply(i) for i in range(children.size())]
    return operator_columns
