"""Column names and types of the catalog and its companion tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 positional fields of a catalog record, in feed order.
CATALOG_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("company", T.StringType()),
    ("type_name", T.StringType()),
    ("inches", T.StringType()),
    ("screen_resolution", T.StringType()),
    ("cpu", T.StringType()),
    ("ram", T.StringType()),
    ("memory", T.StringType()),
    ("gpu", T.StringType()),
    ("os", T.StringType()),
    ("weight", T.StringType()),
    ("price", T.LongType()),
    ("year", T.IntegerType()),
    ("sales", T.LongType()),
)
CATALOG_COLUMNS: tuple[str, ...] = tuple(name for name, _ in CATALOG_FIELDS)

# The seven priced components, in the order their costs are added up.
COMPONENTS: tuple[str, ...] = (
    "inches",
    "screen_resolution",
    "cpu",
    "ram",
    "memory",
    "gpu",
    "os",
)

# Every share of the cost model: the seven components, then the overhead.
SHARE_NAMES: tuple[str, ...] = COMPONENTS + ("overhead",)

# Columns of the listings table, in table order.
LISTING_COLUMNS: tuple[str, ...] = (
    ("listing_id",) + CATALOG_COLUMNS + ("source_file", "ingested_at")
)

# Labels whose spelling variants are reviewed.
LABEL_COLUMNS: tuple[str, ...] = ("company", "type_name") + COMPONENTS


def catalog_schema() -> T.StructType:
    """The typed 13-column catalog record."""
    return T.StructType([T.StructField(n, t, True) for n, t in CATALOG_FIELDS])


def listings_schema() -> T.StructType:
    """Schema of the listings table: a catalog record plus its delivery."""
    return T.StructType(
        [T.StructField("listing_id", T.LongType(), True)]
        + list(catalog_schema().fields)
        + [
            T.StructField("source_file", T.StringType(), True),
            T.StructField("ingested_at", T.TimestampType(), True),
        ]
    )


def listing_lines_schema() -> T.StructType:
    """Schema of the raw feed: one row per line of a landed file."""
    return T.StructType(
        [
            T.StructField("source_file", T.StringType(), True),
            T.StructField("line_no", T.LongType(), True),
            T.StructField("line", T.StringType(), True),
            T.StructField("arrived_at", T.TimestampType(), True),
        ]
    )


def configurations_schema() -> T.StructType:
    """Schema of the price requests."""
    return T.StructType(
        [
            T.StructField("config_id", T.LongType(), True),
            T.StructField("requested_at", T.TimestampType(), True),
            T.StructField("brand", T.StringType(), True),
        ]
        + [T.StructField(c, T.StringType(), True) for c in COMPONENTS]
    )


def events_schema() -> T.StructType:
    """Schema of the events that users cause; the times carry no zone."""
    return T.StructType(
        [
            T.StructField("event_id", T.LongType(), True),
            T.StructField("ts", T.TimestampNTZType(), True),
            T.StructField("user_id", T.LongType(), True),
            T.StructField("event_type", T.StringType(), True),
            T.StructField("value", T.DoubleType(), True),
            T.StructField("props", T.StringType(), True),
        ]
    )
