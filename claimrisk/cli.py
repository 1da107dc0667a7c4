"""Command-line interface. Each command maps to a job function, whose parameters become its CLI arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from claimrisk.distributed.scratch import freeing_stashes
from claimrisk.operators.scoring import ScoringRules
from claimrisk.plans import (
    exchange,
    feeds,
    intake,
    reporting,
    scoring,
    stages,
    training,
)
from claimrisk.queries import catalog
from claimrisk.session import build_session
from claimrisk.sources import csv_files, tables, versions

COMMANDS: dict[str, Callable[..., object]] = {
    "load-csv": exchange.load_csv_files,
    "export-csv": exchange.export_claims_by_date,
    "upsert": intake.upsert_submissions,
    "refresh-totals": intake.refresh_monthly_totals,
    "history": intake.record_claim_history,
    "label": scoring.label_claims,
    "score": scoring.score_claims,
    "score-csv": scoring.score_csv_files,
    "route": scoring.route_claims,
    "freeze-baseline": scoring.freeze_baseline,
    "score-new": scoring.score_new_claims,
    "train": training.train_and_validate,
    "evaluate": training.evaluate_model,
    "fit": training.fit_model,
    "predict": training.predict_new_claims,
    "apply-bundle": training.apply_bundle,
    "dashboards": reporting.export_dashboards,
    "republish": reporting.republish_dashboards,
    "bi-dashboards": reporting.export_bi_dashboards,
    "profile": reporting.profile_claims,
    "overview": reporting.overview_report,
    "run-all": stages.run_all_stages,
    "run-stage": stages.run_stage,
    "stream": feeds.follow_feed,
    "stream-review-alerts": feeds.alert_on_new_claims,
    "query": catalog.run_query,
    "show": tables.open_table,
    "show-csv": csv_files.read_csv_inferred,
    "locate": versions.resolve,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimrisk").setLevel(logging.INFO)
    job = COMMANDS[options["command"]]
    spark = build_session(options["master"], dict(options["conf"]))
    with freeing_stashes(spark):
        try:
            result = job(
                spark,
                *(_value(parameter, options) for parameter in _get_job_parameters(job)),
            )
        except (FileNotFoundError, ValueError) as exc:
            print(f"claimrisk {options['command']}: {exc}", file=sys.stderr)
            return 1
        _print_result(result, options["show"])
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimrisk",
        description="Find risky reimbursement claims with Apache Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of the result to print; 0 for none",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices = {
        "stage": list(stages.STAGES),
        "table": list(feeds.FEED_JOBS),
        "query": sorted(catalog.all_queries()),
    }
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if parameter.name in choices:
                allowed = choices[parameter.name]
                subparser.add_argument(
                    parameter.name,
                    choices=allowed,
                    metavar=parameter.name,
                    help="%(choices)s",
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, help="path or URI")
            else:
                _add_options(subparser, parameter)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for the parameter, or one option per field if it is a ``ScoringRules``."""
    is_rules = isinstance(parameter.default, ScoringRules)
    for name, default in (
        asdict(parameter.default) if is_rules else {parameter.name: parameter.default}
    ).items():
        option = f"--{name.replace('_', '-')}"
        subparser.add_argument(
            option, type=type(default), default=default, help="default: %(default)r"
        )


def _get_job_parameters(job: Callable[..., object]) -> list[inspect.Parameter]:
    _session, *parameters = inspect.signature(job).parameters.values()
    return parameters


def _value(parameter: inspect.Parameter, options: Mapping[str, object]) -> object:
    if isinstance(parameter.default, ScoringRules):
        return ScoringRules(
            **{name: options[name] for name in asdict(parameter.default)}
        )
    return options[parameter.name]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _print_result(result: object, num_rows: int) -> None:
    if isinstance(result, Mapping):
        for name, table in result.items():
            print(name)
            _print_result(table, num_rows)
    elif not isinstance(result, DataFrame):
        print(result)
    elif num_rows:
        result.show(num_rows, truncate=40)
