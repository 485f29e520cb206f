"""Entry point for running a streaming job on a landing directory."""

from pyspark.sql import SparkSession

from acctlens.operators.screening import Watchlist
from acctlens.schemas import ALERT_SCHEMA, DELIVERED_TRANSFER_SCHEMA, to_ddl
from acctlens.sources.files import Source
from acctlens.sources.lists import read_account_list
from acctlens.sources.rates import read_rates
from acctlens.streaming.accounts import LiveFeatures, LiveScores
from acctlens.streaming.cases import AlertLookback
from acctlens.streaming.monitoring import ActivityBursts, HourlyVolume
from acctlens.streaming.runner import StreamJob, read_landing_stream
from acctlens.streaming.screening import (
    RouteCounters,
    TransferScreening,
    UploadScreening,
    read_upload_stream,
)

# Stream name -> (job class, required inputs other than the landing directory).
STREAMS = {
    "routes": (TransferScreening, ["alerts"]),
    "route-counts": (RouteCounters, ["alerts"]),
    "uploads": (UploadScreening, ["alerts"]),
    "features": (LiveFeatures, ["rates"]),
    "scores": (LiveScores, ["rates", "model_dir"]),
    "hourly-volume": (HourlyVolume, ["rates"]),
    "bursts": (ActivityBursts, ["rates"]),
    "lookback": (AlertLookback, ["rates", "alert_landing"]),
}


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    out_dir: str,
    every: str | None = None,
    **inputs: Source,
) -> StreamJob:
    """Process the files that have arrived since the stream last ran.

    Transfers and alerts arrive as Parquet, uploads as raw CSV. If ``every`` is set to a trigger
    interval such as ``"1 minute"``, the stream polls for new files until it is stopped.
    """
    job_class, required_inputs = STREAMS[name]
    if set(inputs) != set(required_inputs):
        raise ValueError(
            f"the stream {name} takes exactly these inputs: {', '.join(required_inputs)}"
        )
    if job_class is UploadScreening:
        streams = [read_upload_stream(spark, landing)]
    else:
        streams = [
            read_landing_stream(spark, landing, to_ddl(DELIVERED_TRANSFER_SCHEMA))
        ]
    if "alert_landing" in inputs:
        streams.append(
            read_landing_stream(
                spark, inputs.pop("alert_landing"), to_ddl(ALERT_SCHEMA)
            )
        )
    if "alerts" in inputs:
        inputs["watchlist"] = Watchlist.from_alerts(
            read_account_list(spark, inputs.pop("alerts"))
        )
    if "rates" in inputs:
        inputs["rates"] = read_rates(spark, inputs["rates"])

    job = job_class(spark, out_dir, **inputs)
    if every is None:
        job.catch_up(*streams)
    else:
        job.follow(*streams, every=every)
    return job
