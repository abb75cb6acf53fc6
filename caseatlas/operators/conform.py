"""Validate summary rows against a serving schema to prevent truncation or overflow on load."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.schema import (
    COORDINATE_DECIMALS,
    COORDINATE_LIMIT,
    DAY,
    MAX_MEASURE,
    MEASURES,
    ServingSchema,
)


class ConformResult(NamedTuple):
    """Valid and rejected rows. Every input row is in exactly one of the two."""

    fitting: DataFrame
    rejected: DataFrame


def reject_reason(schema: ServingSchema) -> Column:
    """Return the first serving schema constraint that a row violates, or null if it is valid."""
    reason = (
        F.when(F.isnull(DAY), "no_date")
        .when(F.isnull(schema.label), "no_name")
        .when(F.length(schema.label) > schema.max_label_length, "name_too_long")
    )
    for name in schema.coordinates:
        reason = reason.when(
            F.isnull(name) | (F.abs(name) >= COORDINATE_LIMIT), "bad_coordinate"
        )
    for name in MEASURES:
        reason = reason.when(F.isnull(name), "no_sum")
        reason = reason.when(
            ~F.col(name).between(-MAX_MEASURE - 1, MAX_MEASURE), "sum_too_large"
        )
    return reason


def conform(summary: DataFrame, schema: ServingSchema) -> ConformResult:
    """Split into valid rows cast to the serving types and unmodified rejects with a ``reason``."""
    validated = summary.withColumn("reason", reject_reason(schema))
    valid_rows = (
        validated.filter(F.isnull("reason"))
        .withColumns(
            {name: F.round(name, COORDINATE_DECIMALS) for name in schema.coordinates}
        )
        .withColumns({name: F.col(name).cast("int") for name in MEASURES})
        .select(*schema.columns)
    )
    return ConformResult(valid_rows, validated.filter(F.isnotnull("reason")))
