"""Size-bounded sampling of labelled rows for training small classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens.plans.skew import lookup_join


def sample_balanced(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, roughly balanced across non-null ``label`` values.

    Sampling uses a hash of ``key``, so it is deterministic across clusters. When ordered by the
    added ``turn`` column, any prefix of the result is also a balanced sample.
    """
    labelled = df.where("label IS NOT NULL")
    label_counts = labelled.groupBy("label").count()
    rows_per_label = max_rows / max(label_counts.count(), 1)
    sample_rank = (F.xxhash64(key) / 2.0**64 + 0.5) * F.col("count")
    ranked = (
        lookup_join(labelled, label_counts, ["label"])
        .withColumn("turn", sample_rank)
        .drop("count")
    )
    return (
        ranked.where(F.col("turn") <= rows_per_label)
        .distinct()
        .orderBy("turn", "label")
        .limit(max_rows)
    )


def collect_texts(drawn: DataFrame, max_bytes: int) -> tuple[pa.Array, list]:
    """Collect sampled texts and labels, up to ``max_bytes`` of text. Texts are never truncated."""
    text_bytes = F.octet_length("text")
    sort_cols = ["turn", "label", "text"]
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    # Skip texts larger than 10% of the byte budget so that no single text dominates the sample.
    candidates = drawn.where(text_bytes <= max_bytes // 10).withColumn(
        "fits", cumulative_bytes <= max_bytes
    )
    sample = (
        candidates.where("fits").orderBy(*sort_cols).select("text", "label").toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()
