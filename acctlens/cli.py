"""Command-line interface for account risk analytics over bank transfers."""

import logging
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from acctlens.catalog import get_queries
from acctlens.features.profiles import PROFILES
from acctlens.jobs.datasets import build_datasets
from acctlens.jobs.deliveries import load_upload_folder, merge_delivery
from acctlens.jobs.scoring import explain_accounts, predict_accounts
from acctlens.jobs.screening import rescreen_transactions, screen_transactions
from acctlens.jobs.streams import STREAMS, run_stream
from acctlens.jobs.training import train_and_evaluate, tune_and_save
from acctlens.jobs.workflow import STAGES, build_train_score
from acctlens.learning.params import METRICS, BoostingParams
from acctlens.session import get_or_create_session
from acctlens.sources.sinks import FORMAT_OPTIONS, write_table

log = logging.getLogger(__name__)


def _parse_pos_weight(text: str) -> float | str:
    return text if text == "auto" else float(text)


_OPTIONS = {
    "transfers": {"help": "transfers, as Parquet or headed CSV"},
    "rates": {"help": "a JSON rate sheet or a table of rates"},
    "alerts": {"help": "the alerted accounts"},
    "exclude": {"help": "accounts whose transfers must stay out of training"},
    "predict": {"help": "accounts to build the predict table for"},
    "cohort": {"help": "accounts to score and to keep out of training"},
    "train": {"help": "the feature table to learn from"},
    "valid": {"help": "the feature table to stop early and to evaluate on"},
    "features": {"help": "a feature table to score"},
    "acct": {"help": "one account to score"},
    "roster": {"help": "a table of accounts to score, in the column acct"},
    "spec": {"help": "a JSON feature spec; all 28 features by default"},
    "model_dir": {"help": "the output folder of a training run"},
    "uploads": {"help": "a folder of raw CSV files"},
    "landing": {"help": "the folder in which transfers or uploads arrive"},
    "alert_landing": {"help": "the folder in which alerts arrive"},
    "every": {"help": "keep running and look for files this often, such as '1 minute'"},
    "load_day": {"type": int, "help": "the day of the delivery"},
    "tables": {"help": "a folder of Parquet tables"},
    "out_dir": {"help": "the folder to write to"},
    "file_format": {"choices": FORMAT_OPTIONS},
    "profile": {"choices": PROFILES},
    "stop_after": {"choices": STAGES},
    "metric": {"choices": METRICS},
    "pos_weight": {"type": _parse_pos_weight, "help": "a number, or auto"},
    "valid_ratio": {"type": float, "help": "the share of accounts to hold out"},
    "threshold": {
        "type": float,
        "help": "the probability from which an account is flagged",
    },
    "calibrate": {
        "action": "store_true",
        "help": "fit the probabilities to the validation rows",
    },
    "quarantine": {
        "action": "store_true",
        "help": "set malformed CSV lines aside, and go on",
    },
    "leaf_counts": {
        "type": int,
        "nargs": "+",
        "help": "the values of --num-leaves to try",
    },
    "leaf_minimums": {
        "type": int,
        "nargs": "+",
        "help": "those of --min-child-samples to try",
    },
    "learning_rate": {"type": float},
    "max_rounds": {"type": int, "help": "the most trees to grow"},
    "patience": {
        "type": int,
        "help": "the trees to grow after the best one before stopping",
    },
    "report_every": {"type": int, "help": "the trees between two reports of progress"},
    "num_leaves": {"type": int},
    "max_depth": {"type": int},
    "min_child_samples": {"type": int, "help": "the fewest rows in a leaf"},
    "row_share": {"type": float, "help": "the share of rows that a tree sees"},
    "feature_share": {
        "type": float,
        "help": "the share of features that a split considers",
    },
    "max_bin": {"type": int},
    "seed": {"type": int},
}

_LEARNER_OPTIONS = [field.name for field in fields(BoostingParams)]


def run_query(
    spark: SparkSession, name: str, tables: str, out_dir: str, **output
) -> None:
    """Run a built-in query and write the result to a table of the same name."""
    row_count = write_table(get_queries()[name](spark, tables), out_dir, name, **output)
    log.info("%s: %d rows", name, row_count)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="acctlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, required: Sequence[str], optional: Sequence[str]
    ):
        summary = job.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=SUPPRESS
        )
        subparser.set_defaults(job=job)
        for option in (*required, "out_dir", *optional):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, required=option not in optional, **_OPTIONS[option]
            )
        return subparser

    inputs = ["transfers", "rates", "alerts"]
    scoring_inputs = ["features", "acct", "roster", "transfers", "rates"]
    file_options = ["file_format", "quarantine"]
    add_command(
        "build",
        build_datasets,
        inputs,
        ["exclude", "predict", "valid_ratio", *file_options],
    )
    model_options = ["spec", *_LEARNER_OPTIONS]
    train_parser = add_command(
        "train", train_and_evaluate, ["train"], ["valid", "calibrate", *model_options]
    )
    train_parser.set_defaults(valid=None)
    add_command(
        "tune",
        tune_and_save,
        ["train", "valid"],
        ["leaf_counts", "leaf_minimums", *model_options],
    )
    add_command(
        "score",
        predict_accounts,
        ["model_dir"],
        [*scoring_inputs, "spec", "threshold", "profile", *file_options],
    )
    add_command("explain", explain_accounts, ["model_dir", "features"], ["file_format"])
    add_command(
        "build-train-score",
        build_train_score,
        [*inputs, "cohort"],
        [
            "valid_ratio",
            "quarantine",
            "calibrate",
            "threshold",
            "stop_after",
            *model_options,
        ],
    )
    add_command("screen", screen_transactions, ["transfers", "alerts"], file_options)
    add_command("rescreen", rescreen_transactions, ["alerts"], ["transfers"])
    add_command("load-uploads", load_upload_folder, ["uploads"], [])
    add_command(
        "merge", merge_delivery, ["transfers", "rates", "load_day"], ["quarantine"]
    )
    stream_inputs = ["alerts", "rates", "model_dir", "alert_landing"]
    stream_parser = add_command(
        "stream", run_stream, ["landing"], [*stream_inputs, "every"]
    )
    stream_parser.add_argument("name", choices=STREAMS)
    query_parser = add_command("query", run_query, ["tables"], ["file_format"])
    query_parser.add_argument(
        "name", choices=get_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def _run_job(job: Callable, **options) -> None:
    if hyperparams := {
        name: options.pop(name) for name in _LEARNER_OPTIONS if name in options
    }:
        options["params"] = BoostingParams(**hyperparams)
    if "profile" in options:
        options["profile"] = PROFILES[options["profile"]]
    job(get_or_create_session(), **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with an error message and status 1 on missing or invalid input."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("acctlens").setLevel(logging.INFO)
    try:
        _run_job(**options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"acctlens: {error}") from error
