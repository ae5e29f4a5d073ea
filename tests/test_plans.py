"""Test the physical plan properties that the jobs rely on at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rooftally import session
from rooftally.operators import medians
from rooftally.operators.joins import lookup_join, skew_safe_outer_join
from rooftally.operators.ranking import top_per_group
from rooftally.plans.inventory import jobs as inventory
from rooftally.plans.properties import jobs as properties
from rooftally.plans.sales import jobs as sales
from rooftally.plans.withdrawals.history import compute_weekly_state_rates
from rooftally.plans.withdrawals.single_week import withdrawn_listings
from rooftally.sources.store import read_tables
from tests.comparison import get_physical_plan
from tests.tables import make_listing, make_pending


@pytest.fixture
def lopsided(spark, settings):
    """Lower the AQE skew thresholds and return a DataFrame where a third of rows share one key."""
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id"))
    return (
        spark.range(90_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "x")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
@pytest.mark.parametrize("never_null", [False, True])
def test_lookup_join_splits_skewed_partition(lopsided, how, never_null):
    df = lopsided.fillna({"key": 1}) if never_null else lopsided
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], how).agg(
        F.max(F.hash("*"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_outer_join_splits_skewed_partition_on_right_side(spark, lopsided):
    joined_df = skew_safe_outer_join(
        spark.range(1000).toDF("key"), lopsided, ["key"], "full"
    ).agg(F.max("x"))
    joined_df.collect()
    assert get_physical_plan(joined_df).count("skew=true") == 2


def test_top_per_group_limits_before_the_shuffle(lopsided):
    plan = get_physical_plan(top_per_group(lopsided, ["key"], ["x"], 5, "rank"))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_single_week_withdrawals_prune_partitions_to_two_weeks(spark, store):
    weeks = ["2025-12-19", "2025-12-26", "2026-01-02"]
    store_dir = store(
        listings=[make_listing(week, 1, 1) for week in weeks],
        pendings=[make_pending(week, 1, 1) for week in weeks],
    )
    listings, pendings = read_tables(spark, store_dir, "listings", "pendings")
    plan = get_physical_plan(withdrawn_listings(listings, pendings, weeks[2]))
    scanned_weeks = re.findall(r"PartitionFilters: \[[^\]]*= ([\d-]+)\)", plan)
    assert sorted(scanned_weeks) == [weeks[1], weeks[2], weeks[2]]


def test_withdrawal_history_avoids_sort_merge_join_and_prunes_columns(
    spark, sample_dir
):
    plan = get_physical_plan(
        compute_weekly_state_rates(
            *read_tables(spark, sample_dir, "listings", "pendings")
        )
    )
    assert "SortMergeJoin" not in plan and "street_address" not in plan
    assert "EqualTo(type,single_family)" in plan


@pytest.mark.parametrize(
    "job, most_scans",
    [
        (inventory.weekly_market_inventory, {"listings": 2}),
        (sales.sales_rollup, {"solds": 1}),
        (properties.common_properties, {"listings": 1, "pendings": 1, "solds": 1}),
        (properties.comparable_sales, {"listings": 1, "solds": 1}),
    ],
)
def test_jobs_avoid_redundant_source_scans(
    spark, sample_dir, settings, monkeypatch, plans, job, most_scans
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(medians, "GATHER_LIMIT", 2)
    plans.append(get_physical_plan(job(spark, sample_dir)))
    scan_counts = {
        name: "".join(plans).count(f"/{name}.parquet") for name in most_scans
    }
    assert scan_counts == most_scans


@pytest.mark.parametrize(
    "current, changes", [(None, 1), ("file:/tmp/1", 1), ("hdfs://a/b/1", 0)]
)
def test_intermediate_results_use_configured_checkpoint_dir(current, changes):
    mock_spark = mock.Mock(**{"conf.get.return_value": "hdfs://a/b/"})
    mock_spark.sparkContext.getCheckpointDir.return_value = current
    assert session.make_unique_path(mock_spark, "x").startswith(
        "hdfs://a/b/rooftally/x-"
    )
    assert (
        mock_spark.sparkContext.setCheckpointDir.mock_calls
        == [mock.call("hdfs://a/b/")] * changes
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)
