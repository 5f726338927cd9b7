"""Tests that check query cost at scale by inspecting physical plans with auto-broadcast disabled."""

import re

import pytest

from fraudloom.catalog import all_queries
from fraudloom.plans.curation.datasets import curate_devices
from tests.support import payment, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(all_queries()["fraud_rate_by_category"](spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "txn_id:string,amount:decimal(12,2),merchant_category:string",
        "txn_id:string,resolution:string",
    }
    plan = plan_of(all_queries()["amount_ranges"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(amount,0", plan)


def test_device_type_filter_uses_partition_pruning(spark, sample_dir, plan_of):
    plan = plan_of(curate_devices(spark, sample_dir).filter("device_type = 'mobile'"))
    assert re.search(r"PartitionFilters: .*device_type#\d+ = mobile", plan)
