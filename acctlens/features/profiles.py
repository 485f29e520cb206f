"""Batch and on-demand profiles that define edge case handling in feature computation."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    """Options for handling self-loops, one-way accounts and missing values in features."""

    # Count a self-transfer as one bidirectional leg instead of two legs.
    loops_once: bool
    # With no outgoing legs, use 1 as the in/out ratio's denominator instead of returning null.
    ratio_always_defined: bool
    # If an account has a single non-null amount, count it as large.
    lone_amount_is_large: bool
    # With no non-null amounts, return a total of 0 instead of null.
    total_defaults_to_zero: bool
    # Default channel for legs that have none. ``None`` excludes them from channel counts.
    missing_channel: str | None


# A single profile or a mapping by name. With a mapping, the ``profile`` column selects one per row.
Profiles = Profile | Mapping[str, Profile]

# Used to build full feature tables, and therefore for training.
BATCH = Profile(
    loops_once=False,
    ratio_always_defined=False,
    lone_amount_is_large=True,
    total_defaults_to_zero=False,
    missing_channel="nan",
)

# Used to score requested accounts directly from their transfers.
ON_DEMAND = Profile(
    loops_once=True,
    ratio_always_defined=True,
    lone_amount_is_large=False,
    total_defaults_to_zero=True,
    missing_channel=None,
)

PROFILES = {"batch": BATCH, "on_demand": ON_DEMAND}
