"""Raw source tables and their declared column types.

Each source is one Parquet dataset ``<location>/<name>.parquet``. Reading with
the declared schema (rather than inferring it) makes a type drift in the
files fail loudly at scan time, and keeps the scan limited to the columns the
staging models read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared columns of every source: ids and counts bigint, text string, money
# decimal(12,2), times timestamp_ntz, coordinates double.
SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "shop_users": [
        ("id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("age", "bigint"),
        ("gender", "string"),
        ("city", "string"),
        ("state", "string"),
        ("postal_code", "string"),
        ("country", "string"),
        ("traffic_source", "string"),
        ("created_at", "timestamp_ntz"),
    ],
    "shop_orders": [
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("status", "string"),
        ("num_of_item", "bigint"),
        ("created_at", "timestamp_ntz"),
        ("shipped_at", "timestamp_ntz"),
        ("delivered_at", "timestamp_ntz"),
        ("returned_at", "timestamp_ntz"),
    ],
    "order_items": [
        ("id", "bigint"),
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("product_id", "bigint"),
        ("inventory_item_id", "bigint"),
        ("status", "string"),
        ("sale_price", "decimal(12,2)"),
        ("created_at", "timestamp_ntz"),
        ("shipped_at", "timestamp_ntz"),
        ("delivered_at", "timestamp_ntz"),
        ("returned_at", "timestamp_ntz"),
    ],
    "products": [
        ("id", "bigint"),
        ("name", "string"),
        ("brand", "string"),
        ("category", "string"),
        ("department", "string"),
        ("sku", "string"),
        ("cost", "decimal(12,2)"),
        ("retail_price", "decimal(12,2)"),
        ("distribution_center_id", "bigint"),
    ],
    "distribution_centers": [
        ("id", "bigint"),
        ("name", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
    ],
}

# Later reads of two sources: the same columns behind an extraction time.
SOURCE_COLUMNS["order_item_changes"] = [("extracted_at", "timestamp_ntz")] + SOURCE_COLUMNS[
    "order_items"
]
SOURCE_COLUMNS["product_extracts"] = [("extracted_at", "timestamp_ntz")] + SOURCE_COLUMNS[
    "products"
]

# The five tables a warehouse build reads.
BUILD_SOURCES = ("shop_users", "shop_orders", "order_items", "products", "distribution_centers")


_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "decimal(12,2)": T.DecimalType(12, 2),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
}


def source_schema(name: str) -> T.StructType:
    """The declared Spark schema of a source, every field nullable."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in SOURCE_COLUMNS[name]])


def source_path(location: str, name: str) -> str:
    """Where a source lives under a location."""
    return f"{location.rstrip('/')}/{name}.parquet"


def stream_path(location: str, name: str) -> str:
    """A path for a streaming scan of a source.

    The file stream source lists a folder or a glob; an exact brace glob
    matches the dataset whether it is one file or a folder of part files.
    """
    return f"{location.rstrip('/')}/{{{name}.parquet}}"


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one source with its declared column types."""
    return spark.read.schema(source_schema(name)).parquet(source_path(location, name))


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one source with the schema stored in its files (for schema checks)."""
    return spark.read.parquet(source_path(location, name))


def load_sources(
    spark: SparkSession, location: str, names: tuple[str, ...] = BUILD_SOURCES
) -> dict[str, DataFrame]:
    """Lazily scan the named sources; nothing is read until an action runs."""
    return {name: read_source(spark, location, name) for name in names}
