"""Aggregates with the null rules of the revenue analysis.

The analysis adds numbers the way a plain vector sum does: one missing value
makes the total missing, and an empty set of values adds up to 0. Spark's
``sum`` skips NULLs and returns NULL for no rows, so both rules are spelled
out here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL if any input is NULL and 0 when there are no rows."""
    v = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(v), F.coalesce(F.sum(v), F.lit(0)))


def known_sum(c: Column | str) -> Column:
    """Sum of the non-NULL inputs, 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def null_count(c: Column | str) -> Column:
    """Number of rows whose value is NULL."""
    return F.count(F.lit(1)) - F.count(_col(c))


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that tell whole rows apart, a NULL equal to a NULL.

    They start the SHA-256 of all values as text, each led by its length, so no two
    different rows read the same. Long rows are compared or remembered at a fixed size.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))
