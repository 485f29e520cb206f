"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import literal, evaluate_once
from acctlens.graph.components import connected_components
from acctlens.llm.columns import column, lower_ascii, text_or_empty
from acctlens.llm.hamming import find_hamming_links
from acctlens.llm.ragged import Ragged
from acctlens.llm.survivors import build_row_keys, filter_kept_rows
from acctlens.llm.workers import with_computed
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import lookup_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)
_MAX_BYTE_VALUE = 255


def _majority_bits(hashes: pa.Array) -> tuple:
    """Compute the bitwise majority of each row's hashes.

    Each addition counts eight bit positions in one-byte lanes, over chunks too short to overflow.
    """
    rows = Ragged.from_arrow(hashes)
    chunk_offsets = np.union1d(
        rows.offsets, np.arange(0, len(rows.values), _MAX_BYTE_VALUE)
    )
    chunks = Ragged(rows.values.view(np.uint64), chunk_offsets)
    first_chunks = np.searchsorted(chunk_offsets, rows.offsets)
    fingerprints = np.zeros((len(rows), 8), np.uint8)
    for bit in range(8):
        lanes = chunks.sums((chunks.values >> np.uint64(bit)) & _LOW_BIT_OF_BYTES)
        cumulative_counts = (
            np.append(np.uint64(0), lanes)
            .view(np.uint8)
            .reshape(-1, 8)
            .cumsum(0, np.int64)
        )
        bit_counts = np.diff(cumulative_counts[first_chunks], axis=0)
        fingerprints |= (2 * bit_counts > rows.lengths[:, None]).astype(np.uint8) << bit
    return (fingerprints.view(np.int64).ravel(),)


def compute_fingerprints(
    docs: DataFrame,
    text_col: str,
    shingle_words: int,
    passthrough: Mapping[str, Column],
) -> DataFrame:
    """Return the ``passthrough`` columns and a SimHash ``fingerprint`` for each document.

    A fingerprint has the bits that are set in more than half of the shingles' XXH64 hashes. Text is
    ASCII-lowercased and split on ASCII whitespace, and repeated shingles count every time. A text
    with too few words forms a single shingle. Null texts and texts with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    passthrough_cols = (value.alias(name) for name, value in passthrough.items())
    next_words_sql = "".join(
        f", get(words, place + {offset})" for offset in range(1, shingle_words)
    )
    hashes = (
        f"transform(slice(words, 1, greatest(size(words) - {shingle_words - 1}, 1)),"
        f" (word, place) -> xxhash64(concat_ws(' ', word{next_words_sql})))"
    )
    hashed = (
        docs.select(
            *passthrough_cols, lower_ascii(text_or_empty(text_col)).alias("text")
        )
        .selectExpr(
            *passthrough,
            f"{evaluate_once(f'regexp_extract_all(text, {literal(_WORD_PATTERN)}, 0)')} AS words",
        )
        .selectExpr(*passthrough, f"{evaluate_once(hashes)} AS hashes")
    )
    fingerprints = with_computed(
        hashed, F.col("hashes"), _majority_bits, "fingerprint bigint"
    )
    return fingerprints.drop("hashes")


def _with_group_leader(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Add ``leader``, the minimum ``rank`` in the row's near-duplicate group.

    Fingerprints are deduplicated before the Hamming distance search.
    """
    distinct_fingerprints = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("code")).agg(
            F.min(rank).alias("leader"), F.count("*").alias("rows")
        )
    )
    edges = find_hamming_links(distinct_fingerprints.select("code"), max_distance)
    components = connected_components(edges.toDF("from_acct", "to_acct")).toDF(
        "code", "root"
    )
    duplicates = materialize(
        distinct_fingerprints.join(components, "code", "left")
        .where("rows > 1 OR root IS NOT NULL")
        .selectExpr("code AS fingerprint", "coalesce(root, code) AS root", "leader")
    )
    leaders = duplicates.groupBy("root").agg(F.min("leader").alias("leader"))
    leader_lookup = lookup_join(
        duplicates.drop("leader"), leaders, ["root"], costly=True
    ).drop("root")
    joined = lookup_join(
        fingerprints, leader_lookup, ["fingerprint"], "left", costly=True
    )
    return joined.withColumn("leader", F.coalesce("leader", rank))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Rows with null ids are linked too, but ``component_id``
    is null only if all ids in the component are null. Texts with no words form one group. Other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, text_col, shingle_words, {"doc_id": column(id_col)})
    )
    return _with_group_leader(fingerprints, F.col("doc_id"), max_distance).selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    keys = build_row_keys(id_col, text_col)
    passthrough = {"doc_id": column(id_col), **keys}
    fingerprints = materialize(
        compute_fingerprints(docs, text_col, shingle_words, passthrough)
    )
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *keys)
    decisions = _with_group_leader(fingerprints, rank, max_distance).withColumn(
        "kept", F.col("leader") == rank
    )
    return filter_kept_rows(docs, keys, decisions)
