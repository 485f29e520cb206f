"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from acctlens.llm import hamming, queries
from acctlens.llm.hamming import find_hamming_links
from acctlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from acctlens.plans.scratch import create_small_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    label_connected_components,
    read_stored_rows,
)


def _reference_simhash(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + shingle_size]), 42) for n in starts],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )


def _compute_expected_groups(rows, shingle_size=3, max_distance=3):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [_reference_simhash(text, shingle_size) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            label_connected_components(
                ids, _find_near_duplicate_pairs(fingerprints, max_distance)
            ),
        )
    )


def _generate_clustered_fingerprints():
    """Generate random walks of 1-6 bit flips per step, plus a cluster with identical low bits."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints += [rng.getrandbits(20) << 44 | 0xABCDEF for _ in range(150)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_size"),
    [
        (3, None, 1024),
        (3, None, 2),
        (5, None, 8),
        (4, 2, 16),
        (3, 4, 4),
        (1, None, 8),
        (0, 1, 8),
    ],
)
def test_hamming_links_match_brute_force_components(
    spark, distance, segments, bucket_size
):
    fingerprints = _generate_clustered_fingerprints()
    fingerprints_df = create_small_df(spark, zip(fingerprints), "code bigint")
    links = find_hamming_links(
        fingerprints_df, distance, segments, bucket_size
    ).collect()
    actual = label_connected_components(
        fingerprints, (map(fingerprints.index, link) for link in links)
    )
    assert actual == label_connected_components(
        fingerprints, _find_near_duplicate_pairs(fingerprints, distance)
    )


def test_splits_oversized_buckets(spark):
    fingerprints_df = spark.range(4096).selectExpr("shiftleft(id, 40) AS code")
    bucketed_df = hamming._expand_hamming_ball(fingerprints_df, 2, 0).selectExpr(
        f"{hamming._BUCKET_EXPR} AS bucket", "code", "flips"
    )
    split_df = hamming._split_oversized_buckets(
        bucketed_df, fingerprints_df, 3, 2, bucket_size=64
    ).where("flips = 0")
    assert max(Counter(row.bucket for row in split_df.collect()).values()) == 64


def test_aligns_batches_to_bucket_boundaries():
    batches = [
        pa.record_batch({"bucket": ids})
        for ids in ([1, 1], [1, 2], [2], [3, 4, 4], [4])
    ]
    actual = [
        table["bucket"].to_pylist()
        for table in hamming._align_batches_to_buckets(batches)
    ]
    assert actual == [[1, 1, 1], [2, 2, 3], [4, 4, 4]]


@pytest.mark.parametrize("size", [1, 3])
def test_groups_match_reference_on_edge_cases(spark, size):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "One"),
        (11, "É\x0btwo"),
        (12, "a\N{NO-BREAK SPACE}b c d e"),
    ]
    actual = near_duplicate_groups(create_docs_df(spark, rows), size).collect()
    assert_rows_equal(
        (
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ),
        _compute_expected_groups(rows, size),
    )


def test_deduplication_keeps_one_row_per_group(spark, as_if_huge):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{generate_text(1, 600)} {doc_id % 40}")
            for doc_id in range(20, 140)
        ),
    ]
    docs_df = create_docs_df(spark, [*rows, *[(None, "alone")] * 2])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in _compute_expected_groups(rows)
        if doc_id == group_id
    }
    assert len(representatives) < 10
    assert_rows_equal(
        (
            (row.doc_id, _reference_simhash(row.text), row.fingerprint)
            for row in deduplicated_df.collect()
        ),
        (
            (*representative, "extra")
            for representative in [
                *representatives,
                (None, _reference_simhash("alone")),
            ]
        ),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    expected = _compute_expected_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir),
        (
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ),
    )
