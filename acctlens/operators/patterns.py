"""Detection of money laundering patterns that span multiple transfers."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from acctlens.functions.clock import to_elapsed_seconds
from acctlens.functions.expressions import exprs
from acctlens.operators.ledger import UNORDERED_PAIR
from acctlens.plans.scratch import materialize
from acctlens.plans.shipping import ship_package
from acctlens.plans.skew import lookup_join

# In Taiwan, a single cash transaction of at least this amount in TWD must be reported.
REPORTING_LIMIT = 500_000.0

_NOON = "'12:00:00'"
_ROWS_PER_BATCH = 10_000


def _filter_valid_payments(transfers: DataFrame) -> DataFrame:
    """Keep transfers with a sender, a date and a positive ``amt_twd``, excluding self-loops."""
    return transfers.where(
        "from_acct IS NOT NULL AND from_acct IS DISTINCT FROM to_acct"
        " AND txn_date IS NOT NULL AND amt_twd > 0"
    ).selectExpr("*", "bigint(txn_date) AS day")


def find_structured_payments(
    transfers: DataFrame,
    limit_twd: float = REPORTING_LIMIT,
    span: int = 2,
    floor_twd: float = 0.0,
) -> DataFrame:
    """Find the days on which an account's payments below the limit add up to a reportable total.

    A payment qualifies if it is at least ``floor_twd`` and below ``limit_twd``. For each day with a
    qualifying payment, the rolling total covers that day and the preceding ``span`` days. Payments
    are pre-aggregated by day, so window partitions stay small even for high-volume accounts.
    """
    limit = f"{float(limit_twd)!r}D"
    window = f"OVER (PARTITION BY acct ORDER BY day RANGE {span} PRECEDING)"
    return (
        _filter_valid_payments(transfers)
        .where(f"amt_twd >= {float(floor_twd)!r}D AND amt_twd < {limit}")
        .groupBy(*exprs("from_acct AS acct", "day"))
        .agg(
            *exprs(
                "count(*) AS pieces", "sum(amt_twd) AS total", "max(amt_twd) AS largest"
            )
        )
        .selectExpr(
            "acct",
            "int(day) AS txn_date",
            f"sum(pieces) {window} AS txn_count",
            f"sum(total) {window} AS amt_twd_sum",
            f"max(largest) {window} AS max_amt_twd",
        )
        .where(f"round(amt_twd_sum, 4) >= {limit}")
    )


def _match_returns(events: Iterable[tuple], tolerance: float) -> Iterator[tuple]:
    """Match returns to earlier payments in a time-ordered sequence of events.

    Each event is ``(sent_second, sent_twd, returned_second, returned_twd)`` with only the sent or
    the returned fields set. A return matches the open payment closest in amount within
    ``tolerance``, taking the latest among equal amounts. Unmatched events are passed through.
    """
    amounts, times_by_amount = [], {}
    for sent_second, sent, *returned in events:
        if sent is not None:
            if sent not in times_by_amount:
                insort(amounts, sent)
            times_by_amount.setdefault(sent, []).append(sent_second)
            continue
        insertion_point = bisect_left(amounts, returned[1])
        neighbours = range(
            max(insertion_point - 1, 0), min(insertion_point + 1, len(amounts))
        )
        diffs = [
            (round(abs(returned[1] / amounts[index] - 1), 9), index)
            for index in neighbours
        ]
        if not diffs or not min(diffs)[0] <= tolerance:
            yield None, None, *returned
            continue
        sent = amounts[index := min(diffs)[1]]
        yield times_by_amount[sent].pop(), sent, *returned
        if not times_by_amount[sent]:
            del times_by_amount[sent], amounts[index]
    yield from (
        (time, sent, None, None) for sent in amounts for time in times_by_amount[sent]
    )


def _match_returns_at_lag(
    unmatched: DataFrame, lag_days: int, tolerance: float
) -> DataFrame:
    """Match each account pair's daily payments to the returns made ``lag_days`` later."""
    keys = ["from_acct", "to_acct", "day"]
    aligned = unmatched.withColumn(
        "day", *exprs(f"day - nvl2(sent_twd, 0, {lag_days})")
    )
    schema = to_arrow_schema(aligned.schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            (*key, *trip)
            for key, events in groupby(rows, itemgetter(0, 1, 2))
            for trip in _match_returns((event[3:] for event in events), tolerance)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema)

    # Returns sort first on equal timestamps, since a return must come strictly after its payment.
    sort_keys = exprs(
        "coalesce(sent_second, returned_second)", "sent_twd", "returned_twd"
    )
    ordered = aligned.repartition(*keys).sortWithinPartitions(*keys, *sort_keys)
    results = ordered.mapInArrow(match_partition, aligned.schema)
    return materialize(
        results.withColumn("day", *exprs(f"day + nvl2(sent_twd, 0, {lag_days})"))
    )


def _day_bitmask_expr(first: int, last: int) -> str:
    """Build a SQL bitmask of days ``day + first`` to ``day + last``. Days 64 apart share a bit."""
    offsets = sorted({offset % 64 for offset in range(first, last + 1)})
    return (
        f"({' | '.join(f'shiftleft(1L, int(pmod(day + {n}, 64)))' for n in offsets)})"
    )


def _with_return_day_mask(payments: DataFrame, span: int) -> DataFrame:
    """Prefilter to the payments of account pairs that paid both ways within ``span`` days.

    Adds ``days_back``, a bitmask of the days with a payment in the opposite direction. Pairs are
    keyed by hash. Collisions between pairs or days can only cause false positives.
    """
    hashed = payments.selectExpr("*", "xxhash64(low, high) AS pair")
    day_masks = hashed.groupBy("pair").agg(
        *exprs(
            f"bit_or(IF(ascends, {_day_bitmask_expr(0, 0)}, 0)) AS up",
            f"bit_or(IF(ascends, 0, {_day_bitmask_expr(0, 0)})) AS down",
            f"bit_or(IF(ascends, {_day_bitmask_expr(-span, span)}, 0)) AS around_up",
        )
    )
    reciprocal_pairs = day_masks.where("(around_up & down) != 0").drop("around_up")
    joined = lookup_join(hashed, reciprocal_pairs, ["pair"], costly=True)
    return joined.selectExpr(*payments.columns, "IF(ascends, down, up) AS days_back")


def find_round_trips(
    transfers: DataFrame, span: int = 3, tolerance: float = 0.1
) -> DataFrame:
    """Find payments returned by their receiver, within a relative ``tolerance`` on the amount.

    A return must occur later on the same day or within the next ``span`` days, and shorter lags
    are matched first. Each transfer is matched at most once as a payment and once as a return.
    Missing or invalid times default to noon. To avoid a self-join, each account pair and day is
    matched in one sorted pass, so high-volume pairs are partitioned by day. Only payments with an
    opposite-direction payment within ``span`` days are considered.
    """
    ship_package(transfers.sparkSession)
    timestamp = f"coalesce({to_elapsed_seconds('day', 'txn_time')}, {to_elapsed_seconds('day', _NOON)}) AS moment"
    payments = _filter_valid_payments(
        transfers.where("to_acct IS NOT NULL")
    ).selectExpr(
        *UNORDERED_PAIR, "from_acct < to_acct AS ascends", "day", timestamp, "amt_twd"
    )
    unmatched = _with_return_day_mask(payments, span).selectExpr(
        """stack(2,
            IF(ascends, low, high), IF(ascends, high, low), day, moment, amt_twd, NULL, NULL,
            IF(ascends, high, low), IF(ascends, low, high), day, NULL, NULL, moment, amt_twd
        ) AS (from_acct, to_acct, day, sent_second, sent_twd, returned_second, returned_twd)""",
        "days_back",
    )
    window_mask = (
        f"nvl2(sent_twd, {_day_bitmask_expr(0, span)}, {_day_bitmask_expr(-span, 0)})"
    )
    unmatched = unmatched.where(f"(days_back & {window_mask}) != 0").drop("days_back")
    trips = []
    is_matched = "sent_twd IS NOT NULL AND returned_twd IS NOT NULL"
    for lag_days in range(span + 1):
        results = _match_returns_at_lag(unmatched, lag_days, tolerance)
        trips.append(results.where(is_matched))
        unmatched = results.where(f"NOT ({is_matched})")
    return reduce(DataFrame.union, trips).selectExpr(
        "from_acct",
        "to_acct",
        "int(day) AS txn_date",
        "* EXCEPT (from_acct, to_acct, day)",
    )
