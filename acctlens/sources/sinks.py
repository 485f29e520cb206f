"""Writers for job output datasets, and readers that restore their column types.

A job overwrites only the datasets it names; the rest of the output directory is left untouched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acctlens import filesystem
from acctlens.plans.concurrency import run_together
from acctlens.schemas import FEATURE_SCHEMA
from acctlens.sources.files import Source, is_parquet

ROUTED = "routes"
QUARANTINE = "quarantine"
PROBABILITIES = "predict_raw"
DECISIONS = "predict"
EXPLANATIONS = "explanations"

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def write_table(
    df: DataFrame,
    out_dir: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> int:
    """Overwrite ``<out_dir>/<name>``, including stale partitions, and return the row count."""
    observation = Observation()
    (
        df.observe(observation, F.expr("count(*) AS row_count"))
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="static", **FORMAT_OPTIONS[file_format], **options
        )
        .save(f"{out_dir}/{name}", file_format, partitionBy=list(partition_by) or None)
    )
    return observation.get["row_count"]


def truncate_table(
    template_df: DataFrame, out_dir: str, name: str, file_format: str = "parquet"
) -> None:
    """Overwrite a previous run's dataset, if any, with an empty one when this run has no rows."""
    if filesystem.exists(template_df.sparkSession, f"{out_dir}/{name}"):
        write_table(template_df.limit(0), out_dir, name, file_format)


def read_output_table(
    spark: SparkSession,
    out_dir: str,
    name: str,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a dataset written by ``write_table``, even if it is empty."""
    reader = spark.read.schema(schema).options(
        multiLine=True, **FORMAT_OPTIONS[file_format]
    )
    return reader.load(f"{out_dir}/{name}", file_format).select(*schema.names)


def read_features(
    spark: SparkSession, source: Source, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a feature table. For CSV, cast the 28 features, the label and ``numeric_cols``.

    Strings are preserved, so ``nan`` remains a valid channel and IDs keep their leading zeros.
    """
    if isinstance(source, DataFrame):
        return source
    if is_parquet(spark, source):
        return spark.read.parquet(source)
    raw_df = spark.read.csv(
        source, multiLine=True, enforceSchema=False, **FORMAT_OPTIONS["csv"]
    )
    dtypes = {
        **dict.fromkeys(numeric_cols, "double"),
        **FEATURE_SCHEMA,
        "acct": "string",
        "label": "int",
    }

    def cast_column(name: str) -> Column:
        if dtypes[name] == "string":
            # These columns are never null, but the CSV reader parses empty strings as null.
            return F.coalesce(name, F.lit(""))
        return F.col(name).cast("double").cast(dtypes[name])

    return raw_df.withColumns(
        {name: cast_column(name) for name in raw_df.columns if name in dtypes}
    )


def write_predictions(
    predictions_df: DataFrame,
    id_cols: Sequence[str],
    out_dir: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``prob`` to ``predict_raw`` and ``label`` to ``predict``, both keyed by ``id_cols``.

    ``predictions_df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    value_col_by_dataset = {PROBABILITIES: "prob", DECISIONS: "label"}

    def write_dataset(name: str) -> None:
        output_df = predictions_df.select(
            *partition_by, *id_cols, value_col_by_dataset[name]
        )
        write_table(output_df, out_dir, name, file_format, partition_by)

    run_together(predictions_df.sparkSession, write_dataset, value_col_by_dataset)
