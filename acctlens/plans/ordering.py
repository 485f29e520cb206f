"""Running totals, medians and top-N rows for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.plans.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum ``<col>_through`` and a group total ``<col>_total`` per column.

    Each group is range-partitioned by ``order_by``. Running sums are computed within each range
    and offset by the preceding ranges' totals, so the group-wide window sees one row per range.
    ``keys`` must not be null, and ``order_by`` must be unique within each group.
    """
    group_keys = [*keys] or ["_everything"]
    range_keys = [*group_keys, "_range"]
    # Range boundaries are sampled, so materialize to give both downstream reads the same ranges.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "0 AS _everything", "spark_partition_id() AS _range"
        )
    )
    group_window = f"PARTITION BY {', '.join(group_keys)}"
    preceding = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in sum_cols)))
        .selectExpr(
            *range_keys,
            *(
                f"coalesce(sum({name}) OVER ({preceding}), 0) AS {name}_start"
                for name in sum_cols
            ),
            *(
                f"sum({name}) OVER ({group_window}) AS {name}_total"
                for name in sum_cols
            ),
        )
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (F.col(f"{name}_start") + F.sum(name).over(window)).alias(f"{name}_through")
        for name in sum_cols
    ]
    total_cols = [f"{name}_total" for name in sum_cols]
    return partitioned.join(offsets, range_keys).select(
        *df.columns, *running_sums, *total_cols
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition."""
    numbered = with_running_totals(
        df.withColumn("_row", F.lit(1)), [], order_by, ["_row"]
    )
    return numbered.select(*df.columns, F.col("_row_through").alias(name))


def median_expr(value_col: str, count_col: str) -> str:
    """Return the SQL aggregate for an exact median.

    Requires ``with_running_totals`` of ``count_col``, ordered by ``value_col``.
    """
    median_filter = (
        f"FILTER (WHERE 2 * {count_col}_through >= {count_col}_total"
        f" AND 2 * ({count_col}_through - {count_col}) <= {count_col}_total)"
    )
    return (
        f"(min({value_col}) {median_filter} / 2 + max({value_col}) {median_filter} / 2)"
    )


def stddev_expr(value_col: str, count_col: str, sum_col: str) -> str:
    """Return the SQL aggregate for the sample standard deviation.

    Requires ``with_running_totals`` of ``count_col`` and ``sum_col``, where ``sum_col`` is the
    value times its count. The result is exactly 0 if all values are equal.
    """
    sum_sq = f"sum({count_col} * pow({value_col} - try_divide({sum_col}_total, {count_col}_total), 2))"
    return f"IF(min({value_col}) = max({value_col}), 0D, sqrt(try_divide({sum_sq}, sum({count_col}) - 1)))"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in every input partition before the shuffle, so
    a skewed group shuffles only a few rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
