"""Parse gas-price table snapshots: JSON arrays with an ``expectedTime`` for each ``gasprice`` in gwei.

The provider doesn't document the unit of ``expectedTime``; every ``expected_time`` in this library uses that unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    forall,
    inline,
    posexplode_outer,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from blockwait.functions.json_values import parse_finite_number
from blockwait.functions.nested import array_sum
from blockwait.operators.ordered import bucketed_as_of_join
from blockwait.operators.parsing import (
    is_oversized,
    with_computed_once,
    with_parsed_json,
)
from blockwait.session import built_once

# Sort key that defines the fetch order of snapshots.
FETCH_ORDER = ("fetched_at", "snapshot_id")


def _parse_element(element: Column) -> Column:
    return struct(
        parse_finite_number(element["gasprice"]).alias("gasprice"),
        parse_finite_number(element["expectedTime"]).alias("expected_time"),
    )


@built_once
def _parse_elements_column() -> Column:
    return transform("elements", _parse_element)


@built_once
def _parse_element_column() -> Column:
    return _parse_element(col("element"))


def _with_raw_elements(snapshots: DataFrame) -> DataFrame:
    # Parse as a variant first, so a non-object element becomes null without invalidating the rest of the array.
    raw_elements = col("elements").try_cast(
        "array<struct<gasprice:string,expectedTime:string>>"
    )
    return with_parsed_json(snapshots, "elements", "payload", "variant").withColumn(
        "elements", raw_elements
    )


def is_usable(element: Column) -> Column:
    """Check whether an element is a valid training *entry*, meaning both numeric fields are non-null."""
    return element["gasprice"].isNotNull() & element["expected_time"].isNotNull()


def with_elements(snapshots: DataFrame) -> DataFrame:
    """Parse the payload into ``elements``, which is null unless the payload is a single JSON array.

    Each element has ``gasprice`` and ``expected_time``, null unless the field is a finite number, quoted or unquoted.
    """
    return with_computed_once(
        _with_raw_elements(snapshots), "elements", _parse_elements_column()
    )


def usable_tables(snapshots: DataFrame) -> DataFrame:
    """Return ``snapshot_id``, ``fetched_at`` and the ``entries`` array for each snapshot with a valid entry."""
    tables = with_computed_once(
        with_elements(snapshots), "entries", F.filter("elements", is_usable)
    )
    return tables.where(size("entries") > 0).select(
        "snapshot_id", "fetched_at", "entries"
    )


def explode_entries(tables: DataFrame) -> DataFrame:
    """Explode the ``entries`` array into one row per entry, with ``gasprice`` and ``expected_time``."""
    return tables.select("*", inline("entries")).drop("entries")


def element_rows(snapshots: DataFrame) -> DataFrame:
    """Return one row per element, with its ``entry_index``. Faster than exploding :func:`with_elements`."""
    indexed_element = posexplode_outer("elements").alias("entry_index", "element")
    elements = (
        _with_raw_elements(snapshots)
        .select(*FETCH_ORDER, indexed_element)
        .where("entry_index is not null")
    )
    parsed = with_computed_once(elements, "element", _parse_element_column())
    return parsed.select("snapshot_id", "entry_index", "fetched_at", "element.*")


def training_entries(snapshots: DataFrame) -> DataFrame:
    """Return the valid entries from all snapshots, keeping duplicates."""
    return (
        element_rows(snapshots)
        .drop("entry_index")
        .dropna(subset=["gasprice", "expected_time"])
    )


def with_table_time(
    df: DataFrame,
    snapshots: DataFrame,
    time_col: str,
    timestamps: DataFrame | None = None,
) -> DataFrame:
    """Look up each row's wait time in the latest usable gas-price table fetched at or before its ``time_col``.

    Adds that table's ``snapshot_id``, its highest price at or below the row's ``gwei`` as ``table_price``, and the
    mean expected time at that price as ``table_time``. Each is null if there is no match. ``timestamps`` is passed
    through to ``bucketed_as_of_join``.
    """
    joined = bucketed_as_of_join(
        df, usable_tables(snapshots), time_col, FETCH_ORDER, timestamps
    )

    eligible_prices = F.filter("entries.gasprice", lambda price: price <= col("gwei"))
    joined = with_computed_once(joined, "table_price", array_max(eligible_prices))
    matching_entries = F.filter(
        "entries", lambda entry: entry["gasprice"] == col("table_price")
    )
    joined = with_computed_once(joined, "times", matching_entries["expected_time"])
    table_time = try_divide(array_sum(col("times"), lambda time: time), size("times"))
    return joined.select(
        *df.columns, "snapshot_id", "table_price", table_time.alias("table_time")
    )


def health() -> Column:
    """Classify a snapshot as missing, oversized, malformed, empty, damaged or ok. Requires ``elements``."""
    return (
        when(col("payload").isNull(), "missing")
        .when(
            col("elements").isNull(),
            when(is_oversized("payload"), "oversized").otherwise("malformed"),
        )
        .when(size("elements") == 0, "empty")
        .when(forall("elements", is_usable), "ok")
        .otherwise("damaged")
    )
