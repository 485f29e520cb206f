"""Test that multi-step jobs tolerate executor loss and do not rely on executor-local state."""

import pytest
from pyspark.sql import DataFrameReader

from acctlens.catalog import get_queries
from acctlens.learning.params import BoostingParams
from acctlens.learning.training import Trainer
from tests.helpers import assert_rows_equal, simulate_executor_loss


def test_simulated_executor_loss_forces_recomputation(spark):
    uuid_df = spark.range(1).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    cached_df = uuid_df.repartition(2).persist()
    rows_before = cached_df.collect()
    assert cached_df.collect() == rows_before
    simulate_executor_loss(spark)
    assert cached_df.collect() != rows_before
    cached_df.unpersist()


@pytest.mark.parametrize(
    "name", ["account_features", "risk_propagation", "trace_funds", "same_owner_groups"]
)
def test_results_are_unchanged_by_executor_loss_after_each_step(
    spark, awkward_dir, as_if_huge, monkeypatch, name
):
    query = get_queries()[name]
    original_read = DataFrameReader.parquet
    expected = query(spark, awkward_dir).collect()

    def read_after_executor_loss(reader, *paths):
        simulate_executor_loss(spark)
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_after_executor_loss)
    assert_rows_equal(query(spark, awkward_dir), expected)


def test_training_is_reproducible_after_executor_loss(spark, awkward_dir):
    features_df = get_queries()["account_features"](spark, awkward_dir)
    trainer = Trainer(features_df)
    params = BoostingParams(max_rounds=2, min_child_samples=2)
    expected = trainer.fit(params).model.score(features_df).collect()
    simulate_executor_loss(spark)
    assert_rows_equal(trainer.fit(params).model.score(features_df), expected)
