"""CLI to run a stage and its dependencies, rescore or monitor saved models, or ingest branch extracts."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.errors import HoldfastError
from holdfast.plans.ingest import ingest_folder
from holdfast.plans.monitoring import monitor_drift
from holdfast.plans.rescoring import rescore
from holdfast.plans.run import Inputs, RetentionRun
from holdfast.runtime import session_builder
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

_STAGES = {
    "load": (
        RetentionRun.load,
        "clean the order lines and roll them up to transactions",
    ),
    "rfm": (RetentionRun.rfm, "summarise purchase histories and label churn"),
    "value": (RetentionRun.value, "fit the value models and score lifetime value"),
    "features": (RetentionRun.features, "build the churn model's inputs"),
    "churn": (RetentionRun.churn, "tune, calibrate and apply the churn model"),
    "allocate": (
        RetentionRun.allocation,
        "divide the retention budget, after all the other stages",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 1 on a user-fixable error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_toml(arguments.settings) if arguments.settings else DEFAULTS
        )
        workspace = Workspace(session_builder().getOrCreate(), arguments.workspace)
        arguments.run(arguments, workspace, settings).show(5)
    except HoldfastError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--workspace",
        required=True,
        metavar="PATH",
        help="folder for tables, reports and models",
    )
    common_parser.add_argument(
        "--settings", metavar="FILE", help="TOML file that overrides default settings"
    )

    parser = argparse.ArgumentParser(
        prog="holdfast", description="From order lines to a retention plan, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (stage, help_text) in _STAGES.items():
        aliases = ["all"] if name == "allocate" else []
        subparser = subparsers.add_parser(
            name, aliases=aliases, parents=[common_parser], help=help_text
        )
        subparser.add_argument(
            "--order-lines",
            nargs="+",
            default=[],
            metavar="PATH",
            help="sheets to use instead of ingested lines",
        )
        subparser.add_argument(
            "--playbook", metavar="PATH", help="table of the action for each segment"
        )
        subparser.add_argument(
            "--features",
            metavar="PATH",
            help="use this feature table instead of building one",
        )
        subparser.add_argument(
            "--values", metavar="PATH", help="allocate on these customer values"
        )
        subparser.add_argument(
            "--risks", metavar="PATH", help="allocate on these churn scores"
        )
        subparser.add_argument(
            "--force",
            action="store_true",
            help="rebuild stages even if they are finished",
        )
        subparser.set_defaults(run=_run_stage, stage=stage)

    subparser = subparsers.add_parser(
        "rescore",
        parents=[common_parser],
        help="score the loaded customers with the saved models",
    )
    subparser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        metavar="DATE",
        help="the new cut-off",
    )
    subparser.set_defaults(
        run=lambda arguments, workspace, settings: rescore(
            workspace, arguments.as_of, settings
        )
    )

    subparser = subparsers.add_parser(
        "drift",
        parents=[common_parser],
        help="report how far inputs and churn scores have moved",
    )
    subparser.add_argument(
        "--as-of",
        required=True,
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="cut-offs",
    )
    subparser.set_defaults(
        run=lambda arguments, workspace, settings: monitor_drift(
            workspace, arguments.as_of, settings
        )
    )

    subparser = subparsers.add_parser(
        "ingest", parents=[common_parser], help="load a folder's new CSV extracts"
    )
    subparser.add_argument(
        "--extracts", required=True, metavar="PATH", help="folder of CSV files"
    )
    subparser.set_defaults(run=_ingest)
    return parser


def _run_stage(
    arguments: argparse.Namespace, workspace: Workspace, settings: Settings
) -> DataFrame:
    inputs = Inputs(
        order_lines=tuple(arguments.order_lines),
        playbook=arguments.playbook,
        features=arguments.features,
        customer_values=arguments.values,
        risk_scores=arguments.risks,
    )
    return arguments.stage(RetentionRun(inputs, workspace, settings, arguments.force))


def _ingest(
    arguments: argparse.Namespace, workspace: Workspace, _settings: Settings
) -> DataFrame:
    return ingest_folder(arguments.extracts, workspace)
