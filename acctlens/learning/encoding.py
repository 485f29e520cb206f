"""Encoding of feature columns as MLlib feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import identifier
from acctlens.sources.specs import FeatureSpec

VECTOR_COLUMN = "_vector"

# Trees reject NaN. The sentinel sorts below all real values, so one split can isolate missing ones.
_MISSING_SENTINEL = "-3e38D"
_MAX_FEATURE_VALUE = "1e38D"

_FIRST_TASK_ROWS = 2_500
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Encoder:
    """Feature encoder defined by a feature spec and the categories seen during training."""

    spec: FeatureSpec
    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, spec: FeatureSpec, max_bin: int, row_count: int
    ) -> "Encoder":
        """Assign each category a bin, with one shared bin for unseen and missing values.

        Raises ``ValueError`` if a feature needs more than ``max_bin`` bins.
        """

        def collect_categories(name: str) -> list[str]:
            values_df = train_df.selectExpr(
                f"string({identifier(name)}) AS value"
            ).dropna()
            value_counts = (
                values_df.groupBy("value")
                .count()
                .orderBy(F.desc("count"), "value")
                .take(max_bin)
            )
            if len(value_counts) == max_bin:
                raise ValueError(
                    f"{name} has more than {max_bin - 1} categories; group them or raise max_bin"
                )
            # MLlib caps the bin count at the row count. If every row has a distinct category, there
            # are no missing values, so the last category can use the missing-value bin.
            return [row.value for row in value_counts[: row_count - 1]]

        return cls(spec, {name: collect_categories(name) for name in spec.categorical})

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a vector column containing the spec's features.

        Numeric features are rounded to single precision. The last digits of a distributed sum vary
        between runs, and would otherwise shift split thresholds and move accounts across them.
        """
        self.spec.check(df)
        slots = [f"_slot_{index}" for index in range(len(self.spec.features))]
        num_numeric = len(self.spec.numeric)
        columns = [
            *map(_encode_numeric, self.spec.numeric, slots),
            *map(self._category, self.spec.categorical, slots[num_numeric:]),
        ]
        assembler = VectorAssembler(inputCols=slots, outputCol=VECTOR_COLUMN)
        return assembler.transform(df.select("*", *columns)).drop(*slots)

    def _category(self, name: str, slot: str) -> Column:
        categories = self.categories[name]
        if not categories:
            return F.lit(0.0).alias(slot)
        category_index = F.array_position(
            F.lit(categories), F.expr(f"string({identifier(name)})")
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(categories) + 1}}
        return F.coalesce(category_index, F.lit(0.0)).alias(slot, metadata=metadata)


def _encode_numeric(name: str, slot: str) -> Column:
    value = f"nanvl(double({identifier(name)}), NULL)"
    clipped_value = (
        f"float(greatest(least({value}, {_MAX_FEATURE_VALUE}), -{_MAX_FEATURE_VALUE}))"
    )
    return F.expr(f"nvl2({value}, {clipped_value}, {_MISSING_SENTINEL}) AS {slot}")


def repartition_deterministically(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Partition and sort rows by a hash of ``key_cols`` so that seeded training is reproducible.

    Partitioning must not depend on cluster size. Every task exchanges a histogram at each training
    step, so the partition count grows sublinearly until partitions reach ``_MAX_ROWS_PER_TASK``.
    """
    target_partitions = sqrt(row_count / _FIRST_TASK_ROWS)
    num_partitions = ceil(max(1, target_partitions, row_count / _MAX_ROWS_PER_TASK))
    row_hash = F.xxhash64(*map(identifier, key_cols))
    return df.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)
