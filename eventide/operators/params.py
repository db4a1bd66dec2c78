"""Job-wide parameters.

Parameters are ``(profile, name, value)`` rows. A job resolves its profile
once, before processing, into an immutable mapping that every stage uses:
as literals in the plan, or captured in the closures of writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class ConflictingParameter(ValueError):
    """A parameter name is set to two different values in one profile."""


def resolve_profile(job_params: DataFrame, profile: int) -> dict[str, str | None]:
    """The parameters of one profile as a plain mapping.

    Exact repeated rows count once. A missing profile gives an empty mapping,
    so every name reads as null. Only that profile's rows are brought to the
    driver.
    """
    rows = (
        job_params.where(F.col("profile") == F.lit(profile))
        .select("name", "value")
        .distinct()
        .collect()
    )
    resolved: dict[str, str | None] = {}
    for r in rows:
        if r["name"] in resolved and resolved[r["name"]] != r["value"]:
            raise ConflictingParameter(f"profile {profile}: {r['name']} has two values")
        resolved[r["name"]] = r["value"]
    return resolved


def whole_seconds(params: dict[str, str | None], name: str, default: int, least: int = 1) -> int:
    """An integer parameter in seconds, or ``default`` when missing or null.
    Any other value than a whole number of at least ``least`` is an error."""
    raw = params.get(name)
    if raw is None:
        return default
    text = raw.strip()
    if not (text.isascii() and text.removeprefix("+").isdigit()) or int(text) < least:
        raise ValueError(f"{name} must be a whole number of seconds, at least {least}, not {raw!r}")
    return int(text)


def profiles(job_params: DataFrame) -> DataFrame:
    """One row per profile: ``params`` maps every name with exactly one
    distinct value (null counts as a value and stays a null entry) and
    ``conflicts`` lists, sorted by code point, the names set to two or more
    distinct values."""
    distinct = job_params.select("profile", "name", "value").distinct()
    per_name = Window.partitionBy("profile", "name")
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(per_name))
    return counted.groupBy("profile").agg(
        F.map_from_entries(
            F.filter(
                F.collect_list(F.when(F.col("_n") == 1, F.struct("name", "value"))),
                lambda e: e.isNotNull(),
            )
        ).alias("params"),
        F.sort_array(F.collect_set(F.when(F.col("_n") > 1, F.col("name")))).alias("conflicts"),
    )


def with_params(df: DataFrame, params: dict[str, str | None], names: list[str] | None = None) -> DataFrame:
    """Attach job parameters as literal string columns (null when unset),
    so every later stage reads the same values from the plan."""
    wanted = names if names is not None else sorted(params)
    return df.withColumns({n: F.lit(params.get(n)).cast("string") for n in wanted})
