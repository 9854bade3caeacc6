"""The command line's exit status follows the tests and checks."""

from __future__ import annotations

from shelfwise.__main__ import main
from shelfwise.plans.warehouse import build_warehouse
from shelfwise.sources.storage import TableStore, job_folder
from tests.fixture_tables import write_shop
from tests.test_warehouse import clean_shop


def test_audit_passes_on_a_clean_build_and_fails_once_a_stored_table_is_damaged(spark):
    location, target = clean_shop(spark), job_folder(spark, "test_audit")
    build_warehouse(spark, location, target)
    assert main(["audit", location, target]) == 0
    store = TableStore(spark, target)
    store.write(store.read("fct_orders").where("order_key <> 100"), "fct_orders")
    assert main(["audit", location, target]) == 1


def test_build_with_tests_reports_failure(spark):
    assert main(["test", write_shop(spark), job_folder(spark, "test_cli")]) == 1
