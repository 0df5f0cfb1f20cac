"""Operators that turn a text corpus into training data for language models.

All operators follow these input-handling rules. Operator-specific behaviour is described in each docstring.

* ``doc_id`` is the document key. Rows with a null id are dropped. Rows with the same id are deduplicated, keeping
  the one whose text sorts last. The same applies to ``vec_id`` and vectors.
* Null text is treated as empty. Text is never truncated, so each document must fit in a task's memory.
* Columns that an operator does not reference are never read, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Ties are broken by the smaller id, and results do not depend on input order or partitioning.

No other part of the library imports this package.
"""
