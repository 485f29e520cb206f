"""Filter full documents using keep/drop decisions computed on a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.llm.columns import column, text_or_empty
from acctlens.plans.scratch import materialize_measured
from acctlens.plans.skew import lookup_join


def build_row_keys(id_col: str, text_col: str) -> dict[str, Column]:
    """Build two non-null hash keys that together identify a row by its id and text.

    ``id_key`` is collision-free for integer ids.
    """
    return {
        "id_key": F.xxhash64(column(id_col)),
        "text_key": F.xxhash64(column(id_col), text_or_empty(text_col)),
    }


def filter_kept_rows(
    docs: DataFrame, keys: dict[str, Column], decisions: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` that are marked as ``kept`` in ``decisions``.

    ``decisions`` has one row per input row, including its ``keys``. The lookup side of the join
    contains only keys with rows to drop, and at most one row is kept per key. Document columns are
    wrapped in a struct during the join to avoid column name collisions.
    """
    key_stats = decisions.groupBy(*keys).agg(
        *exprs("bool_or(kept) AS one_stays", "count(*) AS rows")
    )
    affected_keys, num_keys_to_dedup = materialize_measured(
        key_stats.where("rows > 1 OR NOT one_stays").drop("rows"), "count_if(one_stays)"
    )
    keyed_docs = docs.select(
        *(key.alias(name) for name, key in keys.items()), F.struct("*").alias("row")
    )
    joined = lookup_join(keyed_docs, affected_keys, list(keys), "left")
    result = joined.where("one_stays IS NULL")
    if num_keys_to_dedup:
        result = result.union(joined.where("one_stays").dropDuplicates(list(keys)))
    return result.select("row.*")
