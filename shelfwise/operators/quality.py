"""Data tests: not-null, unique, accepted values and relationships.

Each test has two forms: the violating rows, for inspection, and a one-row
failure count, for reports. Counts never bring rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ["Complete", "Processing", "Shipped", "Cancelled", "Returned"]
GENDERS = ["M", "F"]


def null_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (row, tested column) pair where the column is NULL.

    One scan: each row carries the names of its NULL tested columns in an
    array, which is exploded; rows with no NULL yield nothing.
    """
    names = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return df.select(F.explode(names).alias("column_name"), *df.columns)


def repeated_values(df: DataFrame, columns: list[str], count_name: str = "n_records") -> DataFrame:
    """Non-null values (or value tuples) held by two or more rows, with their row count."""
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    return (
        present.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def unaccepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-null values outside the accepted list (compared exactly), with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key (an anti join)."""
    keys = parent.select(F.col(field_name).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti").select(*child.columns)


def unknown_values(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Distinct non-null values of a child column that match no parent key."""
    return orphan_rows(child.select(column).distinct(), column, parent, field_name)


@dataclass(frozen=True)
class DataTest:
    """One declared test of a model column."""

    model: str
    column: str
    test: str
    values: tuple[str, ...] = field(default=())
    parent: str | None = None
    parent_column: str | None = None

    def failures(self, tables: dict[str, DataFrame]) -> DataFrame:
        """A one-row DataFrame with the failure count of this test."""
        df = tables[self.model]
        if self.test == "not_null":
            out = df.agg(F.count_if(F.col(self.column).isNull()).alias("failures"))
        elif self.test == "unique":
            out = repeated_values(df, [self.column]).agg(F.count(F.lit(1)).alias("failures"))
        elif self.test == "accepted_values":
            out = unaccepted_values(df, self.column, list(self.values)).agg(
                F.count(F.lit(1)).alias("failures")
            )
        elif self.test == "relationships":
            out = orphan_rows(
                df.select(self.column), self.column, tables[self.parent], self.parent_column
            ).agg(F.count(F.lit(1)).alias("failures"))
        else:
            raise ValueError(f"unknown test {self.test!r}")
        return out.select(
            F.lit(self.model).alias("model"),
            F.lit(self.column).alias("column_name"),
            F.lit(self.test).alias("test"),
            F.col("failures").cast("bigint").alias("failures"),
        )


def _key(model: str, column: str) -> list[DataTest]:
    return [DataTest(model, column, "not_null"), DataTest(model, column, "unique")]


def _ref(model: str, column: str, parent: str, parent_column: str) -> list[DataTest]:
    return [
        DataTest(model, column, "not_null"),
        DataTest(model, column, "relationships", parent=parent, parent_column=parent_column),
    ]


# The 39 declared tests, grouped by the model they are declared on.
DECLARED_TESTS: list[DataTest] = [
    *_key("stg_orders", "order_key"),
    *_ref("stg_orders", "customer_key", "stg_customers", "customer_key"),
    DataTest("stg_orders", "order_status", "accepted_values", values=tuple(ORDER_STATUSES)),
    *_key("stg_customers", "customer_key"),
    *_key("stg_order_items", "order_item_key"),
    *_ref("stg_order_items", "order_key", "stg_orders", "order_key"),
    DataTest("stg_order_items", "product_key", "not_null"),
    DataTest("stg_order_items", "customer_key", "not_null"),
    *_key("stg_products", "product_key"),
    *_key("stg_distribution_centers", "distribution_center_key"),
    *_key("dim_customers", "customer_key"),
    DataTest("dim_customers", "gender", "accepted_values", values=tuple(GENDERS)),
    *_key("dim_products", "product_key"),
    *_key("dim_distribution_centers", "distribution_center_key"),
    *_key("dim_dates", "date_key"),
    *_key("fct_orders", "order_key"),
    *_ref("fct_orders", "customer_key", "dim_customers", "customer_key"),
    *_key("fct_order_items", "order_item_key"),
    *_ref("fct_order_items", "order_key", "fct_orders", "order_key"),
    *_ref("fct_order_items", "product_key", "dim_products", "product_key"),
    DataTest("fct_order_items", "customer_key", "not_null"),
    DataTest("mart_revenue_by_segment", "total_revenue", "not_null"),
    DataTest("mart_product_category_margin", "total_revenue", "not_null"),
]


def with_status(failures: DataFrame) -> DataFrame:
    return failures.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def _row(model: str, column: str, test: str, failures) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
    )


def model_counts(df: DataFrame, model: str, tests: list[DataTest]) -> DataFrame:
    """Not-null and uniqueness failures of one model from a single pass over it.

    With a uniqueness test, the model is grouped once by that key: the NULL
    group gives the key's not-null count, groups of two or more rows give
    the uniqueness count, and per-group NULL counts of the other tested
    columns add up to theirs. The grouping combines partially on the map
    side, and the second aggregate runs over one row per key.
    """
    unique = [t for t in tests if t.test == "unique"][:1]
    nulls = [t for t in tests if t.test == "not_null"]
    if not unique:
        counts = df.agg(*[F.count_if(F.col(t.column).isNull()).alias(f"_{i}") for i, t in enumerate(nulls)])
        rows = [_row(model, t.column, "not_null", F.col(f"_{i}")) for i, t in enumerate(nulls)]
        return counts.select(F.inline(F.array(*rows)))
    key = unique[0].column
    others = [(i, t) for i, t in enumerate(nulls) if t.column != key]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(t.column).isNull()).alias(f"_{i}") for i, t in others],
    )
    summary = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_unique"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("_key_nulls"),
        *[F.sum(f"_{i}").alias(f"_{i}") for i, _ in others],
    )
    rows = [_row(model, key, "unique", F.col("_unique"))]
    for i, t in enumerate(nulls):
        source = F.col("_key_nulls") if t.column == key else F.col(f"_{i}")
        rows.append(_row(model, t.column, "not_null", source))
    return summary.select(F.inline(F.array(*rows)))


def test_report(tables: dict[str, DataFrame], tests: list[DataTest] = DECLARED_TESTS) -> DataFrame:
    """Failure count and pass or fail status of every test, as one query.

    Per model, the not-null tests and its uniqueness test share one pass
    (see ``model_counts``); accepted-values and relationship tests are one
    small aggregate each. The union is a single plan, so identical scans
    and shuffles are planned once and reused.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[DataTest]] = {}
    for t in tests:
        by_model.setdefault(t.model, []).append(t)
    for model, group in by_model.items():
        shared = [t for t in group if t.test == "not_null"] + [t for t in group if t.test == "unique"][:1]
        if shared:
            parts.append(model_counts(tables[model], model, shared))
        parts.extend(t.failures(tables) for t in group if t not in shared)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return with_status(report).select("model", "column_name", "test", "failures", "status")


def marked(df: DataFrame, column: str, keys: DataFrame, mark: str) -> DataFrame:
    """Add ``mark``: true where ``column`` is one of the distinct ``keys``, else NULL.

    Rows without a value would all meet in one task, so they are dealt by a
    hash of the whole row instead; whatever that happens to match is no mark.
    """
    dealt = F.coalesce(F.col(column), F.xxhash64(*df.columns))
    found = keys.select(F.col(keys.columns[0]).alias("_dealt"), F.lit(True).alias("_found"))
    return df.withColumn("_dealt", dealt).join(found, "_dealt", "left").select(
        *df.columns, F.when(F.col(column).isNotNull(), F.col("_found")).alias(mark))


def quarantine(items: DataFrame, orders: DataFrame, key: str = "order_item_key") -> DataFrame:
    """Staged items tagged with every item test they break (an empty list when clean).

    Reasons, in order: NULL item key, order key, product key or customer
    key; an item key held by two or more rows; a non-null order key that
    names no order. The repeated keys and the known order keys are each
    found with one aggregate and attached by left joins.
    """
    known = orders.select("order_key").where(F.col("order_key").isNotNull()).distinct()
    tagged = marked(marked(items, key, repeated_values(items, [key]), "_dup"), "order_key", known, "_known")
    reasons = F.filter(
        F.array(
            F.when(F.col(key).isNull(), F.lit("null_order_item_key")),
            F.when(F.col("order_key").isNull(), F.lit("null_order_key")),
            F.when(F.col("product_key").isNull(), F.lit("null_product_key")),
            F.when(F.col("customer_key").isNull(), F.lit("null_customer_key")),
            F.when(F.col("_dup").isNotNull(), F.lit("duplicate_order_item_key")),
            F.when(F.col("order_key").isNotNull() & F.col("_known").isNull(), F.lit("unknown_order")),
        ),
        lambda x: x.isNotNull(),
    )
    return tagged.select(*items.columns, reasons.alias("reasons"))
