"""Validation: named checks that return every failing reason per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_checks(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the checks whose condition is true, in order.

    A condition that evaluates to null (for example a comparison with a
    missing value) does not count as a failure.
    """
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    """Rows failing at least one check, with ``reasons`` in check order."""
    out = df.select(*keep, failed_checks(checks).alias("reasons"))
    return out.where(F.size("reasons") > 0)
