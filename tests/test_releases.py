"""Releases from dev to prod: what blocks them, what a stop leaves, and how targets are compared."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfwise.plans import warehouse
from shelfwise.plans.loads import FACT_TABLE
from shelfwise.sources.storage import TableStore, job_folder
from tests.test_warehouse import clean_shop


def test_a_stop_before_the_common_commit_leaves_every_table_of_prod(spark, monkeypatch):
    root = job_folder(spark, "test_stopped_promotion")
    assert warehouse.release(spark, clean_shop(spark), f"{root}/dev", f"{root}/prod").promoted
    prod = TableStore(spark, f"{root}/prod")
    before = {name: prod.latest(name) for name in warehouse.STORED}
    assert len({version["committed_at"] for version in before.values()}) == 1

    def stop(self, versions):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish_together", stop)
        with pytest.raises(OSError):
            warehouse.promote(spark, f"{root}/dev", f"{root}/prod")
    assert {name: prod.latest(name) for name in warehouse.STORED} == before
    warehouse.promote(spark, f"{root}/dev", f"{root}/prod")
    after = {name: prod.latest(name) for name in warehouse.STORED}
    assert all(after[name]["seq"] == before[name]["seq"] + 1 for name in after)
    # No month of the fact has changed in dev, so none was copied again.
    assert after[FACT_TABLE]["path"] == before[FACT_TABLE]["path"]
