"""Per-stage and end-to-end tests for the corpus pipeline. The toxic text is synthetic."""

import pytest
from pyspark.sql import DataFrameReader

import corpus_pipeline
from acctlens.llm import queries
from acctlens.plans import scratch
from acctlens.plans.scratch import materialize, create_small_df
from tests.helpers import assert_rows_equal, simulate_executor_loss
from tests.llm.corpus import generate_text, with_conflicting_columns

INJECTED_DOCS = {
    -1: None,
    -2: "1234 !!!",
    -3: "Это обычное предложение на другом языке.",
    -4: f"{generate_text(4, 3000)} you w0rthless s t u p i d 1diot, pathetic scum",
    -5: generate_text(5, 200),
    -6: generate_text(5, 200).upper(),
    -7: f"{generate_text(7, 3000)} one",
    -8: f"{generate_text(7, 3000)} other",
    -9: generate_text(9, 30),
    None: generate_text(10, 30),
}
EXPECTED_EDGE_CASE_COUNTS = {
    "language_id": 7,
    "toxicity": 12,
    "exact_dedup": 7,
    "simhash_near_dedup": 6,
    "packing": 12,
}


@pytest.fixture(scope="module")
def planted_dir(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    (corpus_dir / "labels.parquet").symlink_to(f"{sample_dir}/labels.parquet")
    injected_df = create_small_df(
        spark, [*INJECTED_DOCS.items()] * 2, "doc_id bigint, text string"
    )
    docs_df = queries.read_table(spark, sample_dir, "documents").unionByName(
        injected_df, True
    )
    with_conflicting_columns(docs_df).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def handovers(spark, planted_dir):
    stage_dfs = [queries.read_table(spark, planted_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], planted_dir)))
    return stage_dfs


def test_each_stage_drops_expected_documents(handovers):
    docs_df, *filtered_dfs, packed_df = handovers
    expected_ids = [
        [-4, -5, -6, -7, -8, -9, None] * 2,
        [-5, -6, -7, -8, -9, None] * 2,
        [-5, -7, -8, -9, None],
        [-5, -8, -9, None],
    ]
    for input_df, output_df, ids in zip(handovers, filtered_dfs, expected_ids):
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_df.exceptAll(input_df).isEmpty()
        )
        assert_rows_equal(
            output_df.where("(doc_id >= 0) IS NOT TRUE").select("doc_id"), zip(ids)
        )
        assert output_df.count() > 0.85 * input_df.count()
    assert_rows_equal(
        packed_df.where("start = 0").select("doc_id"), filtered_dfs[-1].select("doc_id")
    )


def test_run_tolerates_executor_loss_and_leaves_one_scratch_table(
    spark, planted_dir, handovers, monkeypatch, tmp_path
):
    def list_scratch_tables():
        return set(tmp_path.glob("acctlens-table-*"))

    def read_after_executor_loss(reader, *paths):
        simulate_executor_loss(spark)
        return original_read(reader, *paths)

    original_read = DataFrameReader.parquet
    tables_before = list_scratch_tables()
    monkeypatch.setattr(DataFrameReader, "parquet", read_after_executor_loss)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert_rows_equal(
        *(df.groupBy("doc_id").sum("length") for df in (packed_df, handovers[-1]))
    )
    assert len(list_scratch_tables() - tables_before) == 1


def test_cli_writes_all_tokens_and_refuses_to_overwrite(
    spark, planted_dir, handovers, tmp_path, caplog
):
    args = [planted_dir, str(tmp_path / "windows")]
    corpus_pipeline.main(args)
    assert f"toxicity hands over {handovers[2].count()} rows" in caplog.messages
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
    windows_df = spark.read.parquet(args[1]).where("length(token_ids) = 4 * 2048")
    assert_rows_equal(
        windows_df.selectExpr("sum(n_tokens)"), handovers[-1].selectExpr("sum(length)")
    )


@pytest.mark.parametrize(("name", "rows"), EXPECTED_EDGE_CASE_COUNTS.items())
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, no_docs, name, rows
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_docs, sample_dir)
    assert (
        result_df.where("start = 0") if name == "packing" else result_df
    ).count() == rows
    assert stage(spark, no_docs, sample_dir).collect() == []
