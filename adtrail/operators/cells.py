"""Convert events to keyed store cells, and versioned cells back to records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions.numbers import format_float
from adtrail.functions.row_keys import key_from_seconds, key_user_id
from adtrail.operators.loads import aggregate

RECORD_KEY = ("user_id", "row_key")
CELL_KEY = ("row_key", "column_family", "qualifier")

# Key and version columns of a keyed row. Every other column becomes a cell.
_CELL_METADATA_COLUMNS = ("row_key", "user_id", "cell_ts", "seq")


def with_row_key(events: DataFrame) -> DataFrame:
    """Add a ``row_key`` that sorts newest first, or null if no key can be derived from the timestamp."""
    return events.withColumn(
        "row_key", key_from_seconds(F.col("user_id"), F.col("event_timestamp"))
    )


def get_unkeyable_events(events: DataFrame) -> DataFrame:
    """Return the events whose timestamp cannot be converted to a row key."""
    return with_row_key(events).filter(F.col("row_key").isNull()).drop("row_key")


def to_keyed_rows(events: DataFrame, cell_ts: Column | None = None) -> DataFrame:
    """Build one store row per event with a ``row_key``: three string values versioned at ``cell_ts`` (default: now).

    Parsed events already include their cell text. In typed events, a null column is treated as a missing field.
    """

    def cell_text(name: str) -> Column:
        if f"{name}_cell" in events.columns:
            return F.col(f"{name}_cell")
        text = format_float(F.col(name)) if name == "revenue" else F.col(name)
        return F.coalesce(text, F.lit(schemas.CELL_DEFAULTS[name]))

    return events.filter(F.col("row_key").isNotNull()).select(
        "row_key",
        key_user_id(F.col("user_id")).alias("user_id"),
        *(cell_text(name).alias(name) for name in schemas.EVENT_QUALIFIERS),
        (F.current_timestamp() if cell_ts is None else cell_ts).alias("cell_ts"),
        "seq",
    )


def to_cells(keyed_rows: DataFrame, family: str = schemas.EVENT_FAMILY) -> DataFrame:
    """Unpivot keyed rows into one cell per non-null value, preserving their order."""
    qualifiers = [
        name for name in keyed_rows.columns if name not in _CELL_METADATA_COLUMNS
    ]
    cells = keyed_rows.unpivot(
        list(_CELL_METADATA_COLUMNS), qualifiers, "qualifier", "cell_value"
    ).filter("cell_value IS NOT NULL")
    return cells.withColumn("column_family", F.lit(family)).select(
        *schemas.CELLS_SCHEMA.names
    )


def get_latest_versions(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell, with its number of distinct ``versions``."""
    latest = F.max(F.struct("cell_ts", "seq", "user_id", "cell_value")).alias("newest")
    return (
        cells.distinct()
        .groupBy(*CELL_KEY)
        .agg(latest, F.count("*").alias("versions"))
        .select(
            *CELL_KEY,
            "newest.user_id",
            "newest.cell_value",
            "newest.cell_ts",
            "newest.seq",
            "versions",
        )
    )


def cell_precedence(qualifier: str | None = None) -> Column:
    """Return a struct that orders cells by column family, then version. The maximum is the cell visible to readers.

    If ``qualifier`` is given, the result is null for cells with any other qualifier.
    """
    sort_key = F.struct("column_family", "cell_ts", "seq", "cell_value")
    return (
        sort_key
        if qualifier is None
        else F.when(F.col("qualifier") == qualifier, sort_key)
    )


def visible_value_aggs(
    qualifiers: Sequence[str] = schemas.EVENT_QUALIFIERS,
) -> list[Column]:
    """Return one aggregate per qualifier that selects its visible value, or null if the group has no such cell."""
    return [
        F.max(cell_precedence(name))["cell_value"].alias(name) for name in qualifiers
    ]


def cells_to_records(
    cells: DataFrame,
    qualifiers: Sequence[str] = schemas.EVENT_QUALIFIERS,
    keys: Sequence[str] = RECORD_KEY,
    like: DataFrame | None = None,
) -> DataFrame:
    """Pivot cells into one record per key, with a column for each of the ``qualifiers``.

    Keys are sampled first to size the tasks; pass ``like`` to sample a cheaper DataFrame instead. The versions of a hot
    key are partially aggregated before the shuffle.
    """
    return aggregate(cells, keys, *visible_value_aggs(qualifiers), like=like)


def flatten_records(cells: DataFrame) -> DataFrame:
    """Return one record per key, collecting all its qualifiers and their values into the sorted array ``fields``."""
    visible_cells = cells.groupBy(*RECORD_KEY, "qualifier").agg(
        F.max(cell_precedence())["cell_value"].alias("cell_value"),
        F.max("cell_ts").alias("cell_ts"),
    )
    return visible_cells.groupBy(*RECORD_KEY).agg(
        F.sort_array(F.collect_list(F.struct("qualifier", "cell_value"))).alias(
            "fields"
        ),
        F.max("cell_ts").alias("last_written"),
    )
