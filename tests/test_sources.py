"""Source schemas: declared types, and the check that runs before any build."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import checks, warehouse
from shelfwise.operators.staging import publish_view
from shelfwise.sources.tables import BUILD_SOURCES, read_source, source_schema
from tests.fixture_tables import write_shop


def test_clean_sources_pass_the_schema_check(spark):
    rows = checks.source_schema_check(spark, write_shop(spark)).collect()
    assert {r["status"] for r in rows} == {"ok"}
    assert len(rows) == sum(len(source_schema(n).fields) for n in BUILD_SOURCES)


def test_a_mistyped_column_and_an_extra_column_are_reported(spark):
    shop = write_shop(spark)
    broken = tempfile.mkdtemp(prefix="shelfwise-broken-")
    for f in os.listdir(shop):
        if f != "products.parquet":
            os.symlink(os.path.join(shop, f), os.path.join(broken, f))
    products = spark.read.parquet(os.path.join(shop, "products.parquet"))
    products.withColumn("cost", F.col("cost").cast("double")).withColumn("colour", F.lit("red")).write.parquet(
        os.path.join(broken, "products.parquet")
    )
    found = {(r["table_name"], r["column_name"]): (r["found_type"], r["status"])
             for r in checks.source_schema_check(spark, broken).collect()}
    assert found[("products", "cost")] == ("double", "mismatch")
    assert found[("products", "colour")] == ("string", "extra")
    with pytest.raises(ValueError):
        warehouse.build_warehouse(spark, broken, tempfile.mkdtemp(prefix="shelfwise-target-"))


def test_staged_view_sees_new_files(spark, small, tmp_path):
    products = read_source(spark, small, "products")
    products.write.parquet(f"{tmp_path}/products.parquet")
    publish_view(spark, str(tmp_path), "stg_products")
    before = spark.table("stg_products").count()
    products.write.mode("append").parquet(f"{tmp_path}/products.parquet")
    assert before and spark.table("stg_products").count() == 2 * before


def test_a_snapshot_stops_at_a_missing_column(spark, small, tmp_path):
    extracts = read_source(spark, small, "product_extracts").drop("retail_price")
    extracts.write.parquet(f"{tmp_path}/product_extracts.parquet")
    with pytest.raises(ValueError, match="retail_price"):
        checks.require_source_schemas(spark, str(tmp_path), ("product_extracts",))
