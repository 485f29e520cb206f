"""Tests that skew-handling plans return correct results and distribute work across tasks."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from acctlens import filesystem, settings
from acctlens.plans import skew
from acctlens.plans.bloom import MAY_MATCH, BloomFilter
from acctlens.plans.ordering import median_expr, with_running_totals, with_row_number
from acctlens.plans.scratch import (
    ScratchChain,
    checkpoint,
    materialize,
    materialize_measured,
    scratch_folder,
    scratch_scope,
    create_small_df,
)
from acctlens.plans.skew import AccountSet, Salting, lookup_join, split_hubs
from tests.helpers import make_accounts_df, assert_rows_equal, plan_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    acct_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 6 != 1 THEN 'a' || id % 1000 END"
    )
    return spark.range(0, 6000, 1, 16).selectExpr(f"{acct_expr} AS acct")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    lookup_df = create_small_df(
        spark, [("hub", 1), ("hub", 2), ("a2", 3), (None, 4)], "acct string, n int"
    )
    joined_df = lookup_join(skewed, lookup_df, ["acct"], how)
    assert "_salt" in plan_of(joined_df) and "Broadcast" not in plan_of(joined_df)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "acct", how))


def test_salting_distributes_duplicate_rows_and_null_keys(spark, skewed, as_if_huge):
    joined_df = lookup_join(skewed, make_accounts_df(spark, "hub"), ["acct"], "left")
    key_partitions_df = joined_df.selectExpr(
        "acct", "spark_partition_id() AS task"
    ).distinct()
    assert key_partitions_df.where("acct = 'hub'").count() >= 4
    assert key_partitions_df.where("acct IS NULL").count() >= 4


def test_key_replication_scales_with_row_count(spark, as_if_huge):
    accounts_df = make_accounts_df(spark, *["hub"] * 900, *["busy"] * 20, "quiet")
    replicated_df = Salting.of(accounts_df, ["acct"]).replicate(accounts_df.distinct())
    assert_rows_equal(
        replicated_df.groupBy("acct").count(), [("hub", 8), ("busy", 4), ("quiet", 1)]
    )


def test_lookup_join_respects_broadcast_threshold(spark, skewed, as_if_huge):
    spark.conf.set(settings.BROADCAST_BYTES, "1000")
    assert "Broadcast" in plan_of(
        lookup_join(skewed, make_accounts_df(spark, "x" * 900), ["acct"])
    )
    assert "Broadcast" not in plan_of(
        lookup_join(skewed, make_accounts_df(spark, "x" * 999), ["acct"])
    )


def test_data_below_skew_threshold_is_not_salted(skewed):
    assert Salting.of(skewed, ["acct"]).join_keys == ["acct"]


def test_duplicate_and_null_members_do_not_add_rows(spark, skewed):
    account_set = AccountSet.of(make_accounts_df(spark, "hub", "hub", None))
    flagged_df = account_set.flag(skewed, {"is_listed": "acct"})
    assert_rows_equal(
        flagged_df.groupBy("is_listed").count(), [(True, 2000), (False, 4000)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    accounts_df = spark.range(20_000).selectExpr(
        "string(id) AS acct", "id < 2000 AS is_member"
    )
    members_df = accounts_df.where("is_member")
    bloom = BloomFilter.of(members_df, size_bytes=24_000)
    match_counts = dict(
        bloom.mark(accounts_df, ["acct"])
        .where(MAY_MATCH)
        .groupBy("is_member")
        .count()
        .collect()
    )
    assert match_counts[True] == 2000 and match_counts[False] < 0.02 * 18_000
    assert skew.measure_bytes(bloom.table) <= 24_000
    assert BloomFilter.of(members_df, size_bytes=2_400) is None


def test_account_set_is_exact_despite_bloom_false_positives(spark, skewed, as_if_huge):
    spark.conf.set(settings.BROADCAST_BYTES, "500")
    member_ids = ["hub", *(f"a{n}" for n in range(150))]
    account_set = AccountSet.of(make_accounts_df(spark, *member_ids))
    flagged_df = account_set.flag(skewed, {"is_member": "acct"})
    assert "_bits" in plan_of(flagged_df)
    assert_rows_equal(
        flagged_df, ((acct, acct in member_ids) for [acct] in skewed.collect())
    )
    assert_rows_equal(
        account_set.own_rows(skewed), skewed.where(F.col("acct").isin(member_ids))
    )


def test_split_hubs_preserves_all_rows(skewed, as_if_huge):
    non_null_df = skewed.dropna()
    non_hubs_df, hubs_df = split_hubs(non_null_df)
    assert_rows_equal(hubs_df.groupBy("acct").count(), [("hub", 2000)])
    assert_rows_equal(non_hubs_df.unionByName(hubs_df), non_null_df)


def test_split_hubs_handles_more_hubs_than_inline_key_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", 2)
    non_hubs_df, hubs_df = split_hubs(make_accounts_df(spark, *"abc" * 40, "d"))
    assert_rows_equal(
        hubs_df.groupBy("acct").count(), [("a", 40), ("b", 40), ("c", 40)]
    )
    assert_rows_equal(non_hubs_df, [("d",)])


def test_hot_keys_beyond_inline_key_limit_are_salted(spark, as_if_huge):
    accounts_df = spark.range(0, 6000 * 32, 1, 8).selectExpr(
        "string(id % 6000) AS acct"
    )
    salting = Salting.of(accounts_df, ["acct"])
    salted_counts_df = salting.spread(accounts_df).groupBy(*salting.join_keys).count()
    assert_rows_equal(salted_counts_df.select("count").distinct(), [(4,)])
    lookup_df = make_accounts_df(spark, "5999", "cold")
    assert_rows_equal(
        salting.replicate(lookup_df).groupBy("acct").count(), [("5999", 8), ("cold", 1)]
    )
    assert_rows_equal(salting.join(accounts_df, lookup_df), [("5999",)] * 32)


def test_running_totals_and_medians_span_range_partitions(spark, as_if_huge):
    rng = random.Random(1)
    counts = {
        group: {float(value): rng.randint(0, 4) + (value == 0) for value in range(size)}
        for group, size in [("large", 500), ("even", 2), ("small", 31), ("single", 1)]
    }
    counts["even"] = {1.0: 3, 4.0: 3}
    rows = [
        (group, *entry)
        for group, value_counts in counts.items()
        for entry in value_counts.items()
    ]
    counts_df = create_small_df(spark, rows, "grp string, value double, n long")
    totals_df = with_running_totals(counts_df, ["grp"], ["value"], ["n"])

    assert len(totals_df.inputFiles()) > 4
    assert_rows_equal(
        totals_df,
        (
            (group, value, n, running_total, sum(value_counts.values()))
            for group, value_counts in counts.items()
            for (value, n), running_total in zip(
                value_counts.items(), accumulate(value_counts.values())
            )
        ),
    )
    assert_rows_equal(
        totals_df.groupBy("grp").agg(F.expr(median_expr("value", "n"))),
        (
            (
                group,
                statistics.median(
                    value for value, n in value_counts.items() for _ in range(n)
                ),
            )
            for group, value_counts in counts.items()
        ),
    )


def test_row_numbering_avoids_single_partition_exchange(spark, as_if_huge):
    numbered_df = with_row_number(spark.range(300), [F.desc("id")])
    assert "SinglePartition" not in plan_of(numbered_df)
    assert_rows_equal(numbered_df, ((row_id, 300 - row_id) for row_id in range(300)))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_can_be_set_after_session_start(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert checkpoint(materialize(session.range(3))).count() == 3
    assert list(tmp_path.glob("acctlens-table-*")) and list(tmp_path.glob("*/rdd-*"))


def test_scratch_chain_cleans_up_previous_step(spark):
    with scratch_scope():
        chain, scratch_dirs = ScratchChain(), []
        for _ in range(3):
            with chain.step():
                scratch_dirs.append(scratch_folder(spark, "test"))
        assert [filesystem.exists(spark, path) for path in scratch_dirs] == [
            False,
            False,
            True,
        ]
    assert not filesystem.exists(spark, scratch_dirs[-1])


def test_empty_table_can_be_materialized(spark):
    materialized_df, count = materialize_measured(
        make_accounts_df(spark).distinct(), "count(*)"
    )
    assert (materialized_df.columns, materialized_df.count(), count) == (["acct"], 0, 0)
