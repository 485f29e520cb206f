"""Deduplicate documents with identical text, using a 128-bit hash and then a byte comparison.

The corpus is grouped as narrow rows of hashes. Only texts whose hash occurs more than once are
re-read and compared, so a hash collision adds work but never drops a document.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens.llm.columns import column, text_or_empty
from acctlens.llm.survivors import build_row_keys, filter_kept_rows
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import lookup_join

Transform = Callable[[Column], Column]

_VARIANT_KEYS = ["hash", "slice", "variant"]


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _find_duplicate_candidates(hashes_df: DataFrame) -> DataFrame:
    """Return ``(id_key, slices)`` for rows whose hash occurs more than once.

    A group of n rows is salted into sqrt(n) slices, so each task compares about sqrt(n) of its texts.
    """
    counts_df = hashes_df.groupBy("hash").count().where("count > 1")
    members_df = lookup_join(
        hashes_df.select("hash", "id_key"), counts_df, ["hash"], costly=True
    )
    return materialize(
        members_df.groupBy("id_key").agg(F.expr("floor(sqrt(max(count))) AS slices"))
    )


def _add_slice(candidates_df: DataFrame) -> DataFrame:
    """Add the salt column ``slice``, using the partition id to spread rows that share an id."""
    salt_hash = F.xxhash64("id_key", F.spark_partition_id())
    return candidates_df.withColumn("slice", F.pmod(salt_hash, "slices"))


def _compare_bytes(candidates_df: DataFrame, keep_largest: bool) -> DataFrame:
    """Group identical texts within each slice, then merge their representatives across slices."""
    id_agg, id_order = (
        (F.max, F.desc_nulls_last) if keep_largest else (F.min, F.asc_nulls_last)
    )
    slice_window = Window.partitionBy("hash", "slice")
    ranked_df = candidates_df.withColumns(
        {
            "variant": F.rank().over(slice_window.orderBy("text")),
            "place": F.row_number().over(slice_window.orderBy("text", id_order("id"))),
        }
    )
    members_df = materialize(
        ranked_df.withColumn("leads", F.expr("place = variant")).selectExpr(
            *_VARIANT_KEYS, "id", "carried", "leads", "IF(leads, text, NULL) AS text"
        )
    )
    variants_df = members_df.groupBy(*_VARIANT_KEYS).agg(
        F.max("text").alias("text"),
        id_agg("id").alias("id"),
        F.count("*").alias("rows"),
    )
    text_window = Window.partitionBy("hash", "text")
    groups_df = variants_df.select(
        *_VARIANT_KEYS,
        id_agg("id").over(text_window).alias("keep_id"),
        F.sum("rows").over(text_window).alias("group_size"),
        (F.row_number().over(text_window.orderBy(id_order("id"), "slice")) == 1).alias(
            "wins"
        ),
    )
    return members_df.join(groups_df, _VARIANT_KEYS).selectExpr(
        "id", "keep_id", "group_size", "leads AND wins AS kept", "carried"
    )


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Transform | None = None,
    keep_largest: bool = False,
    carry: Mapping[str, Column] | None = None,
    content_hash: Transform = md5_bytes,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` and the ``carry`` expressions for every row.

    Texts are compared byte for byte after ``normalise``, treating null as empty. Each group keeps
    its smallest id (largest if ``keep_largest``), with null ids last. Repeated rows are all counted,
    but only one is kept. Other columns are ignored, and empty input gives empty output.
    """
    text = normalise(text_or_empty(text_col)) if normalise else text_or_empty(text_col)
    carry = carry or {}
    passthrough = (
        F.struct(*(value.alias(name) for name, value in carry.items()))
        if carry
        else F.lit(0)
    )
    df = docs.select(
        column(id_col).alias("id"), text.alias("text"), passthrough.alias("carried")
    )
    df = df.withColumns(
        {"id_key": F.xxhash64("id"), "hash": content_hash(F.col("text"))}
    )

    hashes_df = materialize(df.drop("text"))
    candidates_df = _find_duplicate_candidates(hashes_df)
    unique_df = lookup_join(
        hashes_df, candidates_df.select("id_key"), ["id_key"], "left_anti"
    ).selectExpr("id", "id AS keep_id", "1L AS group_size", "true AS kept", "carried")
    verified_df = _compare_bytes(
        _add_slice(lookup_join(df, candidates_df, ["id_key"])), keep_largest
    )
    return unique_df.union(verified_df).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        *(F.col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Transform | None = None,
    keep_largest: bool = False,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    keys = build_row_keys(id_col, text_col)
    marked_df = mark_exact_duplicates(
        docs, id_col, text_col, normalise, keep_largest, keys
    )
    return filter_kept_rows(docs, keys, marked_df)
