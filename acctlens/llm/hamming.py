"""Link 64-bit codes within a Hamming distance using multi-index hashing (Norouzi et al., 2012).

Two codes at most ``d`` bits apart differ by at most ``d // m`` bits in one of ``m`` segments. Each
code is therefore indexed by its segments and probes a small Hamming ball around each one. Index
entries and probes are grouped into buckets, where the full distance is verified.

Near-duplicates cause bucket skew. Oversized buckets are split by an XOR fold of the code into a few
bits. Flipping a code bit flips one bit of the fold, so a probe still only visits a Hamming ball.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.ragged import concat_ranges, slice_by_size
from acctlens.llm.workers import prepare_workers
from acctlens.plans.scratch import materialize_measured
from acctlens.plans.skew import lookup_join

_PAIRS_PER_BATCH = 2**20
# Bucket ids are hashes. Collisions are harmless because every candidate pair is verified.
_BUCKET_EXPR = "xxhash64(mask, (code ^ flips) & mask)"


def _long_literal(bits: int) -> str:
    return f"{int.from_bytes(bits.to_bytes(8), signed=True)}L"


def _expand_hamming_ball(codes_df: DataFrame, segments: int, radius: int) -> DataFrame:
    """Explode rows by segment ``mask`` and all ``flips`` of up to ``radius`` bits within it."""
    mask_flips = []
    for low, high in pairwise(
        64 * segment // segments for segment in range(segments + 1)
    ):
        bits = [1 << bit for bit in range(low, high)]
        for n_flips in range(radius + 1):
            mask_flips += [
                (sum(bits), sum(flipped)) for flipped in combinations(bits, n_flips)
            ]
    structs_sql = ", ".join(
        f"struct({_long_literal(mask)}, {_long_literal(flips)})"
        for mask, flips in mask_flips
    )
    return codes_df.selectExpr("*", f"inline(array({structs_sql})) AS (mask, flips)")


def _split_oversized_buckets(
    bucketed_df: DataFrame,
    codes_df: DataFrame,
    max_distance: int,
    segments: int,
    bucket_size: int,
) -> DataFrame:
    """Split buckets larger than ``bucket_size`` and the neighbouring buckets their entries probe."""
    index_df = _expand_hamming_ball(codes_df, segments, 0).selectExpr(
        "mask AS segment", "code & mask AS code"
    )
    oversized_df, oversized_count = materialize_measured(
        index_df.groupBy("segment", "code").count().where(f"count > {bucket_size}"),
        "count(*)",
    )
    if not oversized_count:
        return bucketed_df
    widths_df = (
        _expand_hamming_ball(oversized_df, segments, max_distance // segments)
        .where("mask = segment")
        .groupBy(F.expr(f"{_BUCKET_EXPR} AS bucket"))
        .agg(F.expr(f"int(ceil(log2(max(count) / {bucket_size}))) AS width"))
    )
    fold_expr = (
        "aggregate(sequence(0, 63, width), 0L, (fold, shift) ->"
        " fold ^ shiftrightunsigned(code ^ flips, shift)) & (shiftleft(1L, width) - 1)"
    )
    radius_expr = f"{max_distance} - bit_count(flips)"
    fold_flips_expr = (
        "aggregate(sequence(0, width - 1), array(0L), (ball, bit) -> ball || transform("
        f"filter(ball, near -> bit_count(near) < {radius_expr}), near -> near | shiftleft(1L, bit)))"
    )
    return (
        lookup_join(bucketed_df, widths_df, ["bucket"], "left")
        .selectExpr("*", f"explode(coalesce({fold_flips_expr}, array(0L))) AS detour")
        .selectExpr(
            f"xxhash64(bucket, ({fold_expr}) ^ detour) AS bucket",
            "code",
            "flips | detour AS flips",
        )
    )


def _align_batches_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket so that no bucket is split across output tables."""
    buffer = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        if last_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_spanning_links(rows: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Verify each row against its bucket's entries and return links spanning each component."""
    buckets, codes, is_entry = (values.to_numpy() for values in rows.columns)
    entry_buckets = buckets[is_entry]
    entry_codes = codes[is_entry]
    starts = np.searchsorted(entry_buckets, buckets)
    counts = np.searchsorted(entry_buckets, buckets, "right") - starts
    codes = codes[counts > 0]
    starts = starts[counts > 0]
    counts = counts[counts > 0]

    nodes = np.unique(codes)
    roots = np.arange(len(nodes))
    for chunk in slice_by_size(counts, _PAIRS_PER_BATCH):
        left = np.repeat(codes[chunk], counts[chunk])
        right = entry_codes[concat_ranges(starts[chunk], counts[chunk])]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        roots = _union_components(
            roots, *np.searchsorted(nodes, [left[is_match], right[is_match]])
        )
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"code": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def find_hamming_links(
    codes_df: DataFrame,
    max_distance: int,
    segments: int | None = None,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``(code, other)`` links between distinct codes.

    The links form the same connected components as all pairs within ``max_distance`` would.

    ``segments`` defaults to the fewest that keep the probe radius at most one. Each should have at
    least about log2(number of codes) bits, or unrelated codes fill the buckets. Buckets larger than
    ``bucket_size`` are split. Neither parameter affects the connected components.
    """
    segments = segments or max_distance // 2 + 1
    if max_distance < 0 or not 1 <= segments <= 64:
        raise ValueError(
            "the distance must not be negative, and there are 1 to 64 segments"
        )
    prepare_workers(codes_df.sparkSession)
    # Pairs are symmetric, so only probe from the side with the larger segment value.
    probes_df = _expand_hamming_ball(
        codes_df, segments, max_distance // segments
    ).where("(code ^ flips) <= code")
    bucketed_df = probes_df.selectExpr(f"{_BUCKET_EXPR} AS bucket", "code", "flips")
    bucketed_df = _split_oversized_buckets(
        bucketed_df, codes_df, max_distance, segments, bucket_size
    )

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_links(table, max_distance)
            for table in _align_batches_to_buckets(batches)
        )

    return (
        bucketed_df.selectExpr("bucket", "code", "flips = 0 AS is_entry")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_partition_links, "code bigint, other bigint")
    )
