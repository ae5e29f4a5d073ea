"""Tests for rewriting large tables without shuffling full rows."""

import itertools
from unittest import mock

import pytest
from rooftally.plans.repairs.jobs import restore_missing_snapshots
from rooftally.session import default_setting
from rooftally.sources.tables import CONCURRENT_WRITERS_CONF, Table
from tests.comparison import get_physical_plan
from tests.tables import day, make_listing, make_pending


def test_snapshot_backfill_shuffles_only_rows_that_may_precede_a_gap(
    spark, data, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    weeks = ["2026-01-02", "2026-01-09", "2026-01-23"]
    data_dir = data(
        listings=[make_listing(week, 1, 1) for week in weeks],
        pendings=[make_pending(week, 1, 1) for week in weeks],
    )
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        assert restore_missing_snapshots(spark, data_dir).count() == 8
    assert write_spy.call_count == 2
    for call in write_spy.call_args_list:
        _, written_df, _, _, rebalance = call.args
        assert not rebalance and "LeftSemi, BuildRight" in get_physical_plan(written_df)


def test_default_setting_is_reentrant_and_preserves_explicit_session_config(spark):
    session, (conf_key, value) = spark.newSession(), CONCURRENT_WRITERS_CONF
    with default_setting(session, conf_key, value):
        with default_setting(session, conf_key, value):
            pass
        assert session.conf.get(conf_key) == value
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "3")
    with default_setting(session, conf_key, value):
        assert session.conf.get(conf_key) == "3"
    assert session.conf.get(conf_key) == "3"
