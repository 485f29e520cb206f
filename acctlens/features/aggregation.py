"""Exact, skew-tolerant aggregation of transfer legs into the 28 account features.

Legs are first reduced to *partial aggregates* (partials): rows with mergeable totals and an
``entries`` array for statistics that need the account's full history, namely daily activity, median
amount, and distinct counterparties and channels. Each account is then summarized in one of two ways:

* A non-hub account has a bounded number of legs, so it has one partial, summarized within its row.
* A hub (hot key) has many partials, whose entries are grouped by day, amount, partner and channel.

The features are derived from the summary. Partials can be persisted and merged incrementally.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from acctlens.features.profiles import Profile, Profiles
from acctlens.functions.expressions import exprs, literal, evaluate_once
from acctlens.functions.ids import short_key
from acctlens.operators.amounts import (
    is_large,
    large_threshold_expr,
    compute_thresholds_from_counts,
)
from acctlens.operators.ledger import sum_amount_where
from acctlens.operators.timelines import TRAILING_DAYS
from acctlens.plans.scratch import materialize, materialize_measured
from acctlens.plans.skew import SALT_COL, Salting, lookup_join
from acctlens.schemas import FEATURE_SCHEMA

IS_NIGHT = "txn_hour < 6"

_LEG_COLUMNS = (
    "partner",
    "is_in",
    "is_out",
    "amt_twd",
    "txn_date",
    "txn_hour",
    "self_flag",
    "channel_type",
    "currency_type",
)

# Each column takes at least 8 bytes per shuffled row, so bit-pack low-cardinality columns into one.
_PACK_EXPR = """int(is_in) + 2 * int(is_out) + 4 * coalesce(int(self_flag), 2)
    + 16 * CASE currency_type WHEN 'TWD' THEN 1 WHEN 'USD' THEN 2 ELSE 0 END
    + 64 * coalesce(txn_hour, 24)"""
_UNPACK_EXPRS = {
    "is_in": "packed % 2 = 1",
    "is_out": "packed DIV 2 % 2 = 1",
    "self_flag": "double(nullif(packed DIV 4 % 4, 2))",
    "currency_type": "CASE packed DIV 16 % 4 WHEN 1 THEN 'TWD' WHEN 2 THEN 'USD' END",
    "txn_hour": "int(nullif(packed DIV 64, 24))",
}

# Column name -> (aggregate expression over legs, function that merges partial results).
_TOTAL_AGGREGATES = {
    "txn_count": ("count(*)", "sum"),
    "incoming_count": ("count_if(is_in)", "sum"),
    "outgoing_count": ("count_if(is_out)", "sum"),
    "incoming_amt_twd_sum": (sum_amount_where("is_in"), "sum"),
    "outgoing_amt_twd_sum": (sum_amount_where("is_out"), "sum"),
    "amount_count": ("count(amt_twd)", "sum"),
    "amount_sum": ("sum(amt_twd)", "sum"),
    "max_amt_twd": ("max(amt_twd)", "max"),
    "dated_count": ("count(txn_date)", "sum"),
    "first_day": ("bigint(min(txn_date))", "min"),
    "last_day": ("bigint(max(txn_date))", "max"),
    "hour_count": ("count(txn_hour)", "sum"),
    "hour_sum": ("sum(txn_hour)", "sum"),
    "night_count": (f"count_if({IS_NIGHT})", "sum"),
    "flag_count": ("count(self_flag)", "sum"),
    "flag_sum": ("sum(self_flag)", "sum"),
    "twd_count": ("count_if(currency_type = 'TWD')", "sum"),
    "usd_count": ("count_if(currency_type = 'USD')", "sum"),
}

# An entry is either a single leg or a count of ``legs`` with exactly one non-null grouping column.
_GROUPING_COLUMNS = ("day", "amount", "partner_key", "channel_type")
_LEG_STRUCT = """struct(
    txn_date AS day, amt_twd AS amount, partner AS partner_key, channel_type, 1L AS legs, amt_twd
)"""
_ENTRIES_PER_PART = 2**13
# Numbers a hub's partials. Nondeterministic across retries, so materialize it before any shuffle.
_PART_NUMBER = f"monotonically_increasing_id() DIV {_ENTRIES_PER_PART}"

# Selects the most frequent channel from the ``legs`` counts, breaking ties by the smallest value.
_CHANNEL_MODE = (
    "min(nvl2(channel_type, struct(-legs, channel_type), NULL)).channel_type"
)
_UNKNOWN_CHANNEL = "'UNK'"


def build_partial_aggregates(
    legs: DataFrame,
    profile: Profiles,
    keys: Sequence[str] = ("acct",),
    latest: Mapping[str, str] | None = None,
    costly: bool = False,
    dealt_by: str = "acct",
) -> tuple[DataFrame, bool]:
    """Return partials per group of enriched legs, flagged by ``is_hub``, and whether any hubs exist.

    ``keys`` must include ``acct``. Array keys are exploded, assigning a leg to one group per element.
    Each ``name: column`` in ``latest`` adds ``max(column) AS name``. The legs are scanned to sample
    account IDs, then shuffled once for both hubs and non-hubs. Set ``costly`` to materialize legs
    that are cheaper to store than to recompute. ``dealt_by`` is the partition key: one of ``keys``
    that is constant within an account. Partners are only counted, so short keys replace their IDs.

    Multiple profiles share the sample and the shuffle, and require each self-loop to be one leg.
    """
    latest = latest or {}
    legs = legs.select(*keys, *_LEG_COLUMNS, *latest.values())
    if isinstance(profile, Profile):
        legs = _fill_missing_channel(legs, profile)
    legs = legs.withColumn("partner", F.expr(short_key("partner")))
    legs, row_count = materialize_measured(legs, "count(*)") if costly else (legs, None)
    salting = Salting.of(legs, ["acct"], at_most=row_count)
    # An input partition has only one or two legs per non-hub account, so map-side aggregation
    # would only widen the rows. Repartition first to shuffle the legs unaggregated.
    packed = legs.withColumn("packed", F.expr(_PACK_EXPR)).drop(*_UNPACK_EXPRS)
    partitioned_legs = salting.spread(packed).repartition(
        *salting.on(dealt_by).join_keys
    )
    unpacked = partitioned_legs.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _UNPACK_EXPRS.items())
    )
    if isinstance(profile, Profile):
        return (
            _aggregate_partitioned_legs(unpacked, salting, keys, latest),
            salting.is_needed,
        )
    # Each profile reads the shuffle output in separate tasks, so extra profiles add no legs per task.
    legs_by_profile = {
        name: _apply_profile(unpacked, config) for name, config in profile.items()
    }
    partials = (
        _aggregate_partitioned_legs(profile_legs, salting, keys, latest).withColumn(
            "profile", F.lit(name)
        )
        for name, profile_legs in legs_by_profile.items()
    )
    return reduce(DataFrame.unionByName, partials), salting.is_needed


def _apply_profile(legs: DataFrame, profile: Profile) -> DataFrame:
    """Apply a profile to legs that have raw channel values and one row per self-loop."""
    if not profile.loops_once:
        directions = F.expr(
            "explode(IF(is_in AND is_out, array(true, false), array(is_out)))"
        )
        legs = legs.withColumn("is_out", directions).withColumn(
            "is_in", F.expr("NOT is_out")
        )
    return _fill_missing_channel(legs, profile)


def _aggregate_partitioned_legs(
    partitioned_legs: DataFrame,
    salting: Salting,
    keys: Sequence[str],
    latest: Mapping[str, str],
) -> DataFrame:
    part_number = f"IF(is_hub, {_PART_NUMBER}, 0)" if salting.is_needed else "0"
    partials = (
        _explode_group_keys(salting.mark(partitioned_legs, "is_hub"), keys)
        .withColumn("number", F.expr(part_number))
        .groupBy(*dict.fromkeys([*keys, *salting.join_keys]), "is_hub", "number")
        .agg(
            *(F.expr(sql).alias(name) for name, (sql, _) in _TOTAL_AGGREGATES.items()),
            *(F.max(column).alias(name) for name, column in latest.items()),
            F.expr(f"collect_list({_LEG_STRUCT}) AS entries"),
        )
    )
    return partials.drop(SALT_COL, "number")


def has_legacy_partner_ids(partials: DataFrame) -> bool:
    """Return whether stored partials use the legacy schema, whose entries hold raw partner IDs."""
    return "partner" in partials.schema["entries"].dataType.elementType.names


def migrate_to_partner_keys(partials: DataFrame) -> DataFrame:
    """Migrate legacy partials to the current schema by replacing partner IDs with short keys."""
    entry_expr = f"""struct(entry.day, entry.amount, {short_key("entry.partner")} AS partner_key,
        entry.channel_type, entry.legs, entry.amt_twd)"""
    return partials.withColumn(
        "entries", F.expr(f"transform(entries, entry -> {entry_expr})")
    )


def _build_merge_exprs(latest: Iterable[str]) -> list[Column]:
    merge_funcs = {
        name: func for name, (_, func) in _TOTAL_AGGREGATES.items()
    } | dict.fromkeys(latest, "max")
    return exprs(*(f"{func}({name}) AS {name}" for name, func in merge_funcs.items()))


def _aggregate_grouping_sets(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    entries = partials.selectExpr(*keys, "inline(entries)")
    return (
        entries.groupingSets(
            [[*keys, column] for column in _GROUPING_COLUMNS], *keys, *_GROUPING_COLUMNS
        )
        .agg(*exprs("sum(legs) AS legs", "sum(amt_twd) AS amt_twd"))
        .dropna(how="all", subset=list(_GROUPING_COLUMNS))
    )


def merge_non_hub_partials(
    partials: DataFrame, latest: Iterable[str] = ()
) -> DataFrame:
    """Merge partials into one row per account. The input must not contain hubs."""
    entry_exprs = exprs("false AS is_hub", "flatten(collect_list(entries)) AS entries")
    return (
        partials.repartition("acct")
        .groupBy("acct")
        .agg(*_build_merge_exprs(latest), *entry_exprs)
    )


def compact_hub_partials(partials: DataFrame, latest: Iterable[str] = ()) -> DataFrame:
    """Compact each hub's partials into one row of totals plus rows of pre-aggregated entries."""
    grouped_entries = _aggregate_grouping_sets(partials, ["acct"]).selectExpr(
        "acct",
        f"struct({', '.join(_GROUPING_COLUMNS)}, legs, amt_twd) AS entry",
        f"{_PART_NUMBER} AS number",
    )
    entries_expr = F.expr("collect_list(entry) AS entries")
    entry_chunks = (
        materialize(grouped_entries).groupBy("acct", "number").agg(entries_expr)
    )
    totals = partials.groupBy("acct").agg(*_build_merge_exprs(latest))
    return totals.unionByName(entry_chunks.drop("number"), True).withColumn(
        "is_hub", F.lit(True)
    )


def compute_features_from_partials(
    partials: DataFrame,
    has_hubs: bool,
    profile: Profiles,
    keys: Sequence[str] = ("acct",),
    latest: Iterable[str] = (),
) -> DataFrame:
    """Compute each group's features. Only groups flagged ``is_hub`` may have multiple partials."""
    if isinstance(profile, Profile):
        feature_exprs = _build_feature_exprs(profile)
    else:
        feature_exprs, keys = _build_feature_exprs_by_profile(profile), [
            *keys,
            "profile",
        ]
    columns = [
        *keys,
        *(f"{feature_exprs.get(name, name)} AS {name}" for name in FEATURE_SCHEMA),
        *latest,
    ]
    if not has_hubs:
        return _summarize_non_hubs(partials).selectExpr(*columns)
    # A single pass computes non-hub features and stages hub partials for separate aggregation.
    staged = partials.selectExpr(
        "* EXCEPT (entries)",
        f"IF(is_hub, struct({', '.join(_TOTAL_AGGREGATES)}, entries), NULL) AS part",
        "IF(is_hub, NULL, entries) AS entries",
    )
    materialized = materialize(
        _summarize_non_hubs(staged).selectExpr(*columns, "is_hub", "part")
    )
    hub_summaries = _summarize_hubs(
        materialized.where("is_hub").select(*keys, *latest, "part.*"), keys, latest
    )
    return (
        materialized.where("NOT is_hub")
        .drop("is_hub", "part")
        .union(hub_summaries.selectExpr(*columns))
    )


def aggregate_features(
    legs: DataFrame,
    profile: Profiles,
    keys: Sequence[str] = ("acct",),
    costly: bool = False,
) -> DataFrame:
    """Compute features for each group of enriched legs using ``build_partial_aggregates``."""
    return compute_features_from_partials(
        *build_partial_aggregates(legs, profile, keys, costly=costly), profile, keys
    )


def _fill_missing_channel(legs: DataFrame, profile: Profile) -> DataFrame:
    """Fill null ``channel_type`` values with the profile's default channel, if it has one."""
    channel = F.coalesce("channel_type", F.lit(profile.missing_channel))
    return legs.withColumn("channel_type", channel)


def compute_channel_mode(legs: DataFrame, profile: Profile) -> DataFrame:
    """Compute only ``channel_type_mode``, which is much cheaper than computing all 28 features."""
    grouped = _fill_missing_channel(legs, profile).groupBy("acct", "channel_type")
    mode = F.expr(f"coalesce({_CHANNEL_MODE}, {_UNKNOWN_CHANNEL}) AS channel_type_mode")
    return grouped.agg(F.expr("count(*) AS legs")).groupBy("acct").agg(mode)


def _explode_group_keys(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        if isinstance(legs.schema[key].dataType, ArrayType):
            legs = legs.withColumn(key, F.explode(key))
    return legs


def _summarize_non_hubs(partials: DataFrame) -> DataFrame:
    entry_arrays = partials.selectExpr(
        "* EXCEPT (entries)",
        "sort_array(arrays_zip(entries.day, entries.legs, entries.amt_twd)) AS days",
        "sort_array(entries.amount) AS amounts",
        "entries.channel_type AS channels",
        "bigint(size(array_except(entries.partner_key, array(NULL)))) AS unique_counterparty",
    )

    def tail_expr(sorted_array: str, count: str) -> str:
        """Build SQL for the last ``count`` elements. Nulls sort first, so non-null values are last."""
        return f"slice({sorted_array}, size({sorted_array}) - {count} + 1, {count})"

    non_null_arrays = entry_arrays.selectExpr(
        "* EXCEPT (days, amounts)",
        f"{tail_expr('days', 'dated_count')} AS calendar",
        f"{tail_expr('amounts', 'amount_count')} AS amounts",
        "array_except(channels, array(NULL)) AS used",
    )
    add_squared_deviation = (
        "(total, amount) -> total + pow(amount - amount_sum / amount_count, 2)"
    )
    variance = (
        f"try_divide(aggregate(amounts, 0D, {add_squared_deviation}), amount_count - 1)"
    )
    lower_index = "int((amount_count - 1) DIV 2)"
    upper_index = "int(amount_count DIV 2)"
    median = f"get(amounts, {lower_index}) / 2 + get(amounts, {upper_index}) / 2"
    non_matching_count = "size(array_remove(channels, channel))"
    return (
        non_null_arrays.selectExpr(
            "*", f"IF(get(amounts, 0) = max_amt_twd, 0D, sqrt({variance})) AS spread"
        )
        .selectExpr(
            "*",
            f"{evaluate_once(large_threshold_expr(median, 'spread'))} AS threshold_twd",
        )
        .selectExpr(
            "*",
            f"bigint(size(filter(amounts, amount -> {is_large('amount')}))) AS large_count",
            "bigint(size(used)) AS unique_channel",
            f"array_min(transform(used, channel -> ({non_matching_count} AS others, channel AS name))).name"
            " AS top_channel",
        )
    )


def _summarize_hubs(
    partials: DataFrame, keys: Sequence[str], latest: Iterable[str]
) -> DataFrame:
    grouped_entries = materialize(_aggregate_grouping_sets(partials, keys))
    amount_counts = grouped_entries.where("amount IS NOT NULL").selectExpr(
        *keys, "amount AS amt_twd", "legs"
    )
    entry_stats = (
        lookup_join(
            grouped_entries,
            compute_thresholds_from_counts(amount_counts, keys),
            keys,
            "left",
            costly=True,
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                """sort_array(collect_list(struct(day, legs, amt_twd))
                    FILTER (WHERE day IS NOT NULL)) AS calendar""",
                "max(spread) AS spread",
                f"sum(IF({is_large('amount')}, legs, 0)) AS large_count",
                "count(partner_key) AS unique_counterparty",
                "count(channel_type) AS unique_channel",
                f"{_CHANNEL_MODE} AS top_channel",
            )
        )
    )
    return (
        partials.groupBy(*keys)
        .agg(*_build_merge_exprs(latest))
        .join(entry_stats, list(keys))
    )


def _build_feature_exprs(profile: Profile) -> dict[str, str]:
    """Build SQL expressions over the summary for the features it does not already contain.

    ``calendar`` lists ``(day, legs, amt_twd)`` by ascending day. A day may have several entries.
    """
    outgoing_count = (
        "greatest(outgoing_count, 1)"
        if profile.ratio_always_defined
        else "outgoing_count"
    )
    total_amount = (
        "coalesce(amount_sum, 0D)" if profile.total_defaults_to_zero else "amount_sum"
    )
    min_amount_count = 1 if profile.lone_amount_is_large else 2

    # The gaps between consecutive legs sum to the calendar's span. Same-day legs have a gap of 0,
    # so the day differences between entries are enough to compute the sum of squared gaps.
    span = "(last_day - first_day)"
    num_gaps = "(dated_count - 1)"
    previous_day = "calendar[greatest(index - 1, 0)].day"
    day_diffs = (
        f"transform(calendar, (entry, index) -> double(entry.day) - {previous_day})"
    )
    sum_of_squares = f"aggregate({day_diffs}, 0D, (total, step) -> total + step * step)"
    gap_variance = f"greatest({sum_of_squares} - pow({span}, 2) / {num_gaps}, 0D) / ({num_gaps} - 1)"

    feature_exprs = {
        "total_amt_twd": total_amount,
        "avg_amt_twd": "try_divide(amount_sum, amount_count)",
        "amt_twd_std": "IF(amount_count >= 2, spread, NULL)",
        "big_amt_count_twd": f"IF(amount_count >= {min_amount_count}, large_count, 0)",
        "incoming_outgoing_ratio": f"try_divide(incoming_count, {outgoing_count})",
        "hour_mean": "try_divide(hour_sum, hour_count)",
        "self_txn_ratio": "try_divide(flag_sum, flag_count)",
        "night_ratio": "night_count / txn_count",
        "interarrival_days_mean": f"IF({num_gaps} >= 1, {span} / {num_gaps}, NULL)",
        "interarrival_days_std": f"IF({num_gaps} >= 2, sqrt({gap_variance}), NULL)",
        "channel_type_mode": f"coalesce(top_channel, {_UNKNOWN_CHANNEL})",
        "ratio_twd": "twd_count / txn_count",
        "ratio_usd": "usd_count / txn_count",
        "ratio_other": "(txn_count - twd_count - usd_count) / txn_count",
    }
    for days in TRAILING_DAYS:
        feature_exprs[f"txn_count_{days}d"] = trailing_sum("legs", "0L", days)
        feature_exprs[f"amt_twd_sum_{days}d"] = trailing_sum("amt_twd", "0D", days)
    return feature_exprs


def _build_feature_exprs_by_profile(profiles: Mapping[str, Profile]) -> dict[str, str]:
    """Build feature expressions that branch on the ``profile`` column where the profiles differ."""
    profile_exprs = {
        name: _build_feature_exprs(profile) for name, profile in profiles.items()
    }
    feature_exprs = {}
    for feature, first_expr in next(iter(profile_exprs.values())).items():
        cases = " ".join(
            f"WHEN {literal(name)} THEN {profile_exprs[name][feature]}"
            for name in profile_exprs
        )
        all_equal = all(
            profile_exprs[name][feature] == first_expr for name in profile_exprs
        )
        feature_exprs[feature] = (
            first_expr if all_equal else f"CASE profile {cases} END"
        )
    return feature_exprs


def trailing_sum(field: str, zero_value: str, days: int) -> str:
    """Build SQL that sums ``field`` over the ``calendar`` entries on or after ``last_day - days``."""
    condition = f"entry.day >= last_day - {days} AND entry.{field} IS NOT NULL"
    merge_func = f"(total, entry) -> IF({condition}, total + entry.{field}, total)"
    return f"coalesce(aggregate(calendar, {zero_value}, {merge_func}), {zero_value})"
