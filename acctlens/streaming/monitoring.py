"""Streaming event-time aggregations: hourly volume and per-account activity bursts.

Neither uses a watermark. A watermark drops rows depending on how they were batched, and these
results must be independent of batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from acctlens.functions.clock import to_elapsed_seconds
from acctlens.functions.expressions import exprs
from acctlens.operators.currency import convert_currency
from acctlens.operators.ledger import sum_amount_where, enrich, to_legs
from acctlens.plans.skew import Salting
from acctlens.sources.batches import KeyedTable
from acctlens.streaming.runner import StreamJob, foreach_batch_once


class HourlyVolume(StreamJob):
    """Counts and sums transfers per hour, with 24 rows of state for each day.

    Rows that arrive more than ``grace_days`` after their transaction date only add to
    ``late_count``. They are written to ``set_aside``, as are rows without a date or a valid time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rates: DataFrame, grace_days: int = 3
    ) -> None:
        super().__init__(spark, folder)
        self.rates = rates
        self.grace_days = grace_days
        self.hours = KeyedTable(spark, f"{folder}/hours", ["txn_date", "txn_hour"])

    def writers(self, transfers: DataFrame) -> dict[str, DataStreamWriter]:
        validated = enrich(transfers, self.rates).selectExpr(
            "*",
            f"""CASE WHEN txn_date IS NULL OR txn_hour IS NULL THEN 'untimed'
                     WHEN load_day > txn_date + {self.grace_days}L THEN 'too_late' END AS reason""",
        )
        volume = (
            validated.where("reason IS DISTINCT FROM 'untimed'")
            .groupBy(*self.hours.keys)
            .agg(
                *exprs(
                    "count_if(reason IS NULL) AS txn_count",
                    f"{sum_amount_where('reason IS NULL')} AS amt_twd_sum",
                    "count_if(reason = 'too_late') AS late_count",
                )
            )
        )
        rejected = validated.where("reason IS NOT NULL").select(
            *transfers.columns, "reason"
        )
        return {
            "hours": foreach_batch_once(
                volume, self.hours.has, self.hours.upsert
            ).outputMode("update"),
            "set_aside": self._append_to("set_aside", rejected),
        }

    def result(self) -> DataFrame:
        return self.hours.read()


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge stored sessions and new partial sessions that are at most ``gap_seconds`` apart.

    Returns new or updated sessions, plus tombstones (``absorbed``) for stored sessions that were
    merged into an earlier one. Unchanged sessions are omitted.
    """

    def window_up_to(frame_end: str) -> str:
        window_spec = "PARTITION BY acct ORDER BY start_second, is_new"
        return f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    gap_end_expr = f"max(end_second) {window_up_to('1 PRECEDING')} + {gap_seconds}"
    session_window = "OVER (PARTITION BY acct, run_start)"
    return (
        sessions.selectExpr(
            "*", f"coalesce(start_second > {gap_end_expr}, true) AS opens"
        )
        .selectExpr(
            "*",
            f"max(IF(opens, start_second, NULL)) {window_up_to('CURRENT ROW')} AS run_start",
        )
        .selectExpr(
            "acct",
            "start_second",
            f"max(end_second) {session_window} AS end_second",
            f"sum(leg_count) {session_window} AS leg_count",
            f"sum(amt_twd_sum) {session_window} AS amt_twd_sum",
            "NOT is_new AND start_second != run_start AS absorbed",
            f"opens AND bool_or(is_new) {session_window} AS changed",
        )
        .where("changed OR absorbed")
        .drop("changed")
    )


class ActivityBursts(StreamJob):
    """Sessionizes each account's legs, allowing at most ``gap_seconds`` between consecutive legs.

    Sessions of every length are stored, since a late row may extend one or merge two. Spark's
    session window would hold them all in executor state and send every leg of a hot account to one
    task. Here those legs are pre-aggregated into buckets of ``gap_seconds``, a few dozen per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rates: DataFrame,
        gap_seconds: int = 1800,
        min_legs: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.rates = rates
        self.gap_seconds = gap_seconds
        self.fewest_legs = min_legs
        keys = ["acct", "start_second"]
        self.runs = KeyedTable(spark, f"{folder}/runs", keys, removed="absorbed")

    def writers(self, transfers: DataFrame) -> dict[str, DataStreamWriter]:
        with_event_time = convert_currency(transfers, self.rates).selectExpr(
            "from_acct",
            "to_acct",
            "amt_twd",
            f"{to_elapsed_seconds('txn_date', 'txn_time')} AS moment",
        )
        legs = to_legs(with_event_time.where("moment IS NOT NULL")).select(
            "acct", "moment", "amt_twd"
        )
        return {"runs": foreach_batch_once(legs, self.runs.has, self._merge)}

    def _pieces(self, legs: DataFrame) -> DataFrame:
        """Build partial sessions, pre-aggregating only the legs of hot accounts.

        Other accounts rarely have two legs in a time bucket, so each leg is its own partial session.
        """
        salting = Salting.of(legs, ["acct"])
        flagged_legs = salting.mark(legs, "is_hub")
        single_leg_sessions = flagged_legs.where("NOT is_hub").selectExpr(
            "acct",
            "moment AS start_second",
            "moment AS end_second",
            "1L AS leg_count",
            "coalesce(amt_twd, 0D) AS amt_twd_sum",
        )
        if not salting.is_needed:
            return single_leg_sessions
        bucketed_sessions = (
            flagged_legs.where("is_hub")
            .groupBy(*exprs("acct", f"floor(moment / {self.gap_seconds}) AS slot"))
            .agg(
                *exprs(
                    "min(moment) AS start_second",
                    "max(moment) AS end_second",
                    "count(*) AS leg_count",
                    f"{sum_amount_where()} AS amt_twd_sum",
                )
            )
        )
        return single_leg_sessions.unionByName(bucketed_sessions.drop("slot"))

    def _merge(self, batch_id: int, legs: DataFrame) -> None:
        sessions = self._pieces(legs).selectExpr("*", "true AS is_new")
        if self.runs.exists():
            # Sessions only grow, so files of sessions that ended before this batch can be skipped.
            min_event_time = legs.selectExpr("coalesce(min(moment), 0)").first()[0]
            gap_filter = f"end_second >= {min_event_time - self.gap_seconds}L"
            stored = self.runs.read(matching=legs.select("acct"), where=gap_filter)
            sessions = sessions.unionByName(
                stored.selectExpr("* EXCEPT (absorbed)", "false AS is_new")
            )
        self.runs.upsert(batch_id, _merge_sessions(sessions, self.gap_seconds))

    def result(self) -> DataFrame:
        # Filter pushdown is safe: sessions only grow, and tombstones carry the merged leg count.
        return self.runs.read(where=f"leg_count >= {self.fewest_legs}").drop("absorbed")
