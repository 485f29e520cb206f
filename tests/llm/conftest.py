import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import plan_of
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df


@pytest.fixture
def odd_docs(spark):
    return create_docs_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return create_docs_df(spark, [])


@pytest.fixture
def plans(monkeypatch):
    """Provide a function returning the plans of all intermediate writes, then the result's plan."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        captured_plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda result_df: "\n\n".join([*captured_plans, plan_of(result_df)])
