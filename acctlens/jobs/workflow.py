"""Resumable workflow that builds features, trains a model and scores accounts."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import SparkSession

from acctlens import filesystem
from acctlens.evaluation.metrics import DEFAULT_THRESHOLD
from acctlens.jobs.datasets import PREDICT, TRAIN, VALID, build_datasets
from acctlens.jobs.scoring import predict_accounts
from acctlens.jobs.training import train_and_evaluate
from acctlens.learning.params import BoostingParams
from acctlens.plans.concurrency import run_together
from acctlens.sources.files import Source
from acctlens.sources.specs import FeatureSpec, read_feature_spec

log = logging.getLogger(__name__)

STAGES = ("build", "train", "score")


def _fingerprint_source(source: Source) -> str:
    """Return a path as is, or a DataFrame's row count and order-independent checksum."""
    if isinstance(source, str):
        return source
    checksum = "sum(CAST(xxhash64(*) AS decimal(28)))"
    return "{} rows, checksum {}".format(
        *source.selectExpr("count(*)", checksum).first()
    )


def build_train_score(
    spark: SparkSession,
    transfers: Source,
    rates: Source,
    alerts: Source,
    cohort: Source,
    out_dir: str,
    *,
    valid_ratio: float = 0.2,
    quarantine: bool = False,
    spec: FeatureSpec | str = FeatureSpec(),
    params: BoostingParams = BoostingParams(),
    calibrate: bool = False,
    threshold: float = DEFAULT_THRESHOLD,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Train a model with the cohort held out, score the cohort and return the executed stages.

    Stages exchange data through ``out_dir``. After writing all its output, each stage saves its
    settings in a completion marker and is skipped on later runs if they match. Rerunning a stage
    first invalidates its own marker and those of downstream stages. DataFrames are fingerprinted
    by content and files by path, so new data at the same paths needs a new ``out_dir``.
    """
    spec = read_feature_spec(spark, spec)
    fingerprints = run_together(
        spark, _fingerprint_source, (transfers, rates, alerts, cohort)
    )
    build_options = {"valid_ratio": valid_ratio, "quarantine": quarantine}
    settings = {
        "build": {"inputs": fingerprints, **build_options},
        "train": {
            "spec": asdict(spec),
            "params": asdict(params),
            "calibrate": calibrate,
        },
        "score": {"threshold": threshold},
    }
    stage_runners = {
        "build": lambda: build_datasets(
            spark, transfers, rates, alerts, out_dir, cohort, cohort, **build_options
        ),
        "train": lambda: train_and_evaluate(
            spark,
            f"{out_dir}/{TRAIN}",
            f"{out_dir}/{VALID}",
            out_dir,
            spec,
            params,
            calibrate,
        ),
        "score": lambda: predict_accounts(
            spark,
            out_dir,
            out_dir,
            features=f"{out_dir}/{PREDICT}",
            threshold=threshold,
        ),
    }

    def get_marker_path(stage: str) -> str:
        return f"{out_dir}/_finished/{stage}.json"

    executed_stages = []
    for index, stage in enumerate(STAGES[: STAGES.index(stop_after) + 1]):
        path = get_marker_path(stage)
        settings_json = json.dumps(settings[stage], indent=2)
        if (
            filesystem.exists(spark, path)
            and filesystem.read_text(spark, path) == settings_json
        ):
            log.info("stage %s has finished before", stage)
            continue
        for stale_stage in reversed(STAGES[index:]):
            filesystem.write_text(spark, get_marker_path(stale_stage), "")
        stage_runners[stage]()
        filesystem.write_text(spark, path, settings_json)
        executed_stages.append(stage)
    return executed_stages
