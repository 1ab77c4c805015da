"""Command-line interface with one subcommand per job. Arguments are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from claimspark.jobs import (
    etl,
    governance,
    intake,
    memory,
    preparation,
    release,
    synthetic,
    training,
    warehouse,
)
from claimspark.session import build_session
from claimspark.streaming import assistant, claims, monitoring, serving
from claimspark.streaming.io import StreamConfig

COMMANDS = {
    "generate-claims": synthetic.write_claims_extract,
    "generate-training-set": synthetic.write_training_set,
    "daily-run": etl.run_etl,
    "build-models": warehouse.build_models,
    "load-strictly": warehouse.load_with_strict_schema,
    "merge-extract": warehouse.merge_extract,
    "dashboard": warehouse.refresh_dashboard,
    "validate": intake.validate_claims,
    "quarantine": intake.quarantine_claims,
    "import-files": intake.import_claim_files,
    "screen-requests": intake.screen_requests,
    "encode": preparation.encode_claims,
    "standardize": preparation.standardize_claims,
    "split": preparation.split_claims,
    "train": training.train_and_select,
    "reduce": release.reduce_models,
    "roll-out": release.roll_out,
    "train-and-serve": release.train_and_serve,
    "score": release.score_claims,
    "latency-report": release.benchmark_latency,
    "anonymize": governance.anonymize_file,
    "audit-fairness": governance.audit_fairness,
    "drift-report": governance.report_drift,
    "explain": governance.explain_fraud,
    "stream-claims": claims.load_claims,
    "stream-months": claims.track_monthly_totals,
    "stream-claimants": claims.pseudonymize_claimants,
    "serve": serving.serve_requests,
    "monitor": monitoring.monitor_service,
    "model-status": monitoring.track_model_status,
    "assist": assistant.run_assistant,
    "track-exchanges": assistant.track_exchanges,
    "remember": memory.remember_chats,
}

# argparse options for each supported parameter type. Parameters of other types keep their defaults.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
}


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is StreamConfig:
            parser.add_argument(
                "--every", help='keep running at this pace, such as "30 seconds"'
            )
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--state-partitions",
                type=int,
                help="fixed when the stream first starts",
            )
        elif parameter.annotation not in _ARGPARSE_OPTIONS_BY_TYPE:
            continue
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation])
        else:
            flag = "--" + name.replace("_", "-")
            help_text = "default: %(default)s"
            parser.add_argument(
                flag,
                default=parameter.default,
                help=help_text,
                **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
            )


def parse_arguments(argv: Sequence[str] | None = None) -> tuple[Callable, dict]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="claimspark",
        description="Insurance claims analytics and fraud scoring on Spark.",
        epilog="An argument @FILE is read from that file. Pass salts and secrets that way.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                command, help=description.splitlines()[0], description=description
            ),
            job,
        )
    arguments = vars(parser.parse_args(argv))
    if "every" in arguments:
        arguments["pace"] = StreamConfig(
            *map(arguments.pop, ("every", "files_per_batch", "state_partitions"))
        )
    return COMMANDS[arguments.pop("command")], arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result."""
    job, arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimspark").setLevel(logging.INFO)
    job(build_session(), **arguments).show(truncate=40)
