"""Per-account tables updated incrementally from a stream of transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from acctlens.evaluation.decisions import apply_threshold
from acctlens.evaluation.metrics import DEFAULT_THRESHOLD
from acctlens.features.aggregation import IS_NIGHT, trailing_sum
from acctlens.features.store import IncrementalFeatures
from acctlens.functions.expressions import exprs
from acctlens.learning.model import RiskModel
from acctlens.operators.ledger import sum_amount_where, enrich, to_legs
from acctlens.sources.batches import KeyedTable
from acctlens.streaming.runner import StreamJob, foreach_batch_once

_RECENT_DAYS = 7

# Aggregates over legs that can be summed across batches.
_ADDITIVE_AGGREGATES = {
    "txn_count": "count(*)",
    "incoming_count": "count_if(is_in)",
    "outgoing_count": "count_if(is_out)",
    "incoming_amt_twd_sum": sum_amount_where("is_in"),
    "outgoing_amt_twd_sum": sum_amount_where("is_out"),
    "night_count": f"count_if({IS_NIGHT})",
}


def _build_daily_states(legs: DataFrame) -> DataFrame:
    """Aggregate legs into one partial state per account and day."""
    agg_exprs = (f"{sql} AS {name}" for name, sql in _ADDITIVE_AGGREGATES.items())
    return (
        legs.groupBy(*exprs("acct", "bigint(txn_date) AS last_day"))
        .agg(
            *exprs(
                *agg_exprs,
                "max(amt_twd) AS max_amt_twd",
                f"{sum_amount_where()} AS amt_twd",
            )
        )
        .selectExpr(
            "* EXCEPT (amt_twd)",
            "array(struct(last_day AS day, txn_count AS legs, amt_twd)) AS calendar",
        )
    )


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge each account's partial states and evict days outside the trailing window."""
    recent_days_expr = (
        f"array_distinct(filter(entries.day, day -> day >= last_day - {_RECENT_DAYS}))"
    )

    def sum_for_day(field: str, zero: str) -> str:
        merge_expr = (
            f"(total, entry) -> total + IF(entry.day = day, entry.{field}, {zero})"
        )
        return f"aggregate(entries, {zero}, {merge_expr}) AS {field}"

    entry_expr = f"struct(day AS day, {sum_for_day('legs', '0L')}, {sum_for_day('amt_twd', '0D')})"
    return (
        states.groupBy("acct")
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in _ADDITIVE_AGGREGATES),
                "max(max_amt_twd) AS max_amt_twd",
                "max(last_day) AS last_day",
                "flatten(collect_list(calendar)) AS entries",
            )
        )
        .selectExpr(
            "* EXCEPT (entries)",
            f"transform({recent_days_expr}, day -> {entry_expr}) AS calendar",
        )
    )


class LiveFeatures(StreamJob):
    """Updates the flow, night and trailing-week features without rereading past transfers.

    Each account's row holds its full state: running totals and daily totals for its last eight
    days. Batches are pre-aggregated by account and day before the shuffle, then merged into those
    rows. A stateful function would instead receive every leg of a hot account in one task.
    """

    def __init__(self, spark: SparkSession, folder: str, rates: DataFrame) -> None:
        super().__init__(spark, folder)
        self.rates = rates
        self.accounts = KeyedTable(spark, f"{folder}/accounts", ["acct"])

    def writers(self, transfers: DataFrame) -> dict[str, DataStreamWriter]:
        legs = to_legs(enrich(transfers, self.rates))
        projected_legs = legs.select(
            "acct", "is_in", "is_out", "amt_twd", "txn_date", "txn_hour"
        )
        return {
            "accounts": foreach_batch_once(
                projected_legs, self.accounts.has, self._merge
            )
        }

    def _merge(self, batch_id: int, legs: DataFrame) -> None:
        states = _build_daily_states(legs)
        if self.accounts.exists():
            states = states.unionByName(
                self.accounts.read(matching=legs.select("acct"))
            )
        self.accounts.upsert(batch_id, _merge_states(states))

    def result(self) -> DataFrame:
        return self.accounts.read().selectExpr(
            "* EXCEPT (night_count, last_day, calendar)",
            "night_count / txn_count AS night_ratio",
            "int(last_day) AS last_day",
            f"{trailing_sum('legs', '0L', _RECENT_DAYS)} AS txn_count_{_RECENT_DAYS}d",
            f"{trailing_sum('amt_twd', '0D', _RECENT_DAYS)} AS amt_twd_sum_{_RECENT_DAYS}d",
        )


class LiveScores(StreamJob):
    """Rescores the accounts in each batch with a saved model, using all 28 features."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rates: DataFrame,
        model_dir: str,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.model = RiskModel.load(spark, model_dir)
        self.threshold = threshold
        self.scores = IncrementalFeatures(spark, folder, rates, finish=self._score)

    def _score(self, features: DataFrame) -> DataFrame:
        predictions = apply_threshold(self.model.score(features), self.threshold)
        return predictions.select("acct", "txn_count", "last_load_day", "prob", "label")

    def writers(self, transfers: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "accounts": foreach_batch_once(
                transfers, self.scores.accounts.has, self.scores.apply
            )
        }

    def result(self) -> DataFrame:
        return self.scores.read()
