"""Tests for mapping accounts to numeric IDs."""

from pyspark.sql import functions as F

from acctlens.graph import numbering
from tests.helpers import assert_rows_equal, transfer, make_transfers_df


def test_account_index_skips_seed_with_hash_collisions(spark, monkeypatch):
    original_fingerprint = numbering._fingerprint
    monkeypatch.setattr(
        numbering,
        "_fingerprint",
        lambda name, seed: original_fingerprint(name, seed) if seed else F.length(name),
    )
    edges = [("b", "a"), ("a", "b"), ("b", "cc"), ("a", "a"), ("d", None)]
    account_index = numbering.AccountIndex(
        make_transfers_df(spark, [transfer(*edge) for edge in edges])
    )
    assert_rows_equal(account_index.accounts, [("a", 1), ("b", 2), ("cc", 3), ("d", 4)])
    assert_rows_equal(
        account_index.mutual_edges(), [(1, 2, 2), (2, 1, 2), (2, 3, 1), (3, 2, 1)]
    )
