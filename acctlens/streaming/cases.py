"""Join the alert and transfer streams to collect the transfers in each alert's lookback window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from acctlens.functions.expressions import exprs
from acctlens.operators.currency import convert_currency
from acctlens.operators.ledger import DIRECTED_AMOUNTS, DIRECTED_COUNTS, to_legs
from acctlens.plans.skew import lookup_join
from acctlens.sources.batches import BatchTable, KeyedTable
from acctlens.streaming.runner import StreamJob, foreach_batch_once

_CASE_KEY = ["acct", "alert_day"]


class AlertLookback(StreamJob):
    """Stores the legs within a lookback window of ``days`` for each case ``(acct, alert_day)``.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict rows from
    executor state. Both streams are persisted to Parquet instead. Each batch joins its new legs to
    all cases, and its new cases to only the earlier legs within their lookback windows. A small
    index table maps date periods to batches, so irrelevant batches are never read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rates: DataFrame, days: int = 30
    ) -> None:
        super().__init__(spark, folder)
        self.rates = rates
        self.days = days
        self.transfers = BatchTable(spark, f"{folder}/transfers")
        self.periods = KeyedTable(spark, f"{folder}/periods", ["period", "arrival"])
        self.cases = KeyedTable(spark, f"{folder}/cases", _CASE_KEY)
        self.case_legs = BatchTable(spark, f"{folder}/case_legs")

    def writers(
        self, transfers: DataFrame, alerts: DataFrame
    ) -> dict[str, DataStreamWriter]:
        transfer_events = convert_currency(
            transfers.where("txn_date IS NOT NULL"), self.rates
        ).selectExpr(
            "struct(from_acct, to_acct, txn_date, txn_time, amt_twd) AS transfer"
        )
        events = transfer_events.unionByName(
            alerts.select(*_CASE_KEY), allowMissingColumns=True
        )
        return {
            "case_legs": foreach_batch_once(events, self.case_legs.has, self._match)
        }

    def _match(self, batch_id: int, events: DataFrame) -> None:
        new_cases = events.select(*_CASE_KEY).dropna().distinct()
        if self.cases.exists():
            new_cases = new_cases.join(self.cases.read(), _CASE_KEY, "left_anti")
        self.cases.upsert(
            batch_id, new_cases.withColumn("arrival", F.lit(batch_id).cast("bigint"))
        )
        self.transfers.write(
            batch_id, events.where("transfer IS NOT NULL").select("transfer.*")
        )
        new_transfers = self.transfers.read([batch_id])
        batch_periods = new_transfers.selectExpr(
            f"{self._period('txn_date')} AS period", "batch AS arrival"
        )
        self.periods.upsert(batch_id, batch_periods.distinct())

        matches = self._legs_of(self.cases.read(), new_transfers)
        new_cases = self.cases.read(where=f"arrival = {batch_id}")
        if earlier_batch_ids := self._batches_covering(new_cases, before=batch_id):
            min_day, max_day = new_cases.selectExpr(
                "min(alert_day)", "max(alert_day)"
            ).first()
            date_filter = f"txn_date BETWEEN {min_day - self.days} AND {max_day}"
            history = self.transfers.read(earlier_batch_ids).where(date_filter)
            matches = matches.unionByName(self._legs_of(new_cases, history))
        self.case_legs.write(batch_id, matches)

    def _period(self, day_expr: str) -> str:
        return f"floor(({day_expr}) / {self.days + 1})"

    def _lookbacks(self, cases: DataFrame) -> DataFrame:
        """Explode cases by ``period``. A lookback is one period long, so it overlaps at most two."""
        first_period, last_period = map(
            self._period, (f"alert_day - {self.days}L", "alert_day")
        )
        return cases.selectExpr(
            *_CASE_KEY, f"explode(sequence({first_period}, {last_period})) AS period"
        )

    def _batches_covering(self, cases: DataFrame, before: int) -> list[int]:
        batch_periods = self.periods.read(
            self._lookbacks(cases).select("period"), f"arrival < {before}"
        )
        return sorted(
            row.arrival for row in batch_periods.select("arrival").distinct().collect()
        )

    def _legs_of(self, cases: DataFrame, transfers: DataFrame) -> DataFrame:
        legs = to_legs(transfers).selectExpr(
            "*", f"{self._period('txn_date')} AS period"
        )
        return (
            lookup_join(legs, self._lookbacks(cases), ["acct", "period"])
            .where(f"txn_date BETWEEN alert_day - {self.days}L AND alert_day")
            .select(
                *_CASE_KEY,
                "partner",
                "is_in",
                "is_out",
                "txn_date",
                "txn_time",
                "amt_twd",
            )
        )

    def result(self) -> DataFrame:
        legs = self.case_legs.read()
        return legs.groupBy(*_CASE_KEY).agg(*exprs(*DIRECTED_COUNTS, *DIRECTED_AMOUNTS))
