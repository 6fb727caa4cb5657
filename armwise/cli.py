"""Analyse the A/B experiments in a folder of daily CSV exports."""

import argparse
from collections.abc import Iterator, Sequence
from dataclasses import fields
from itertools import groupby
from typing import Any

from armwise.plans.analysis import analyse_folder, export_figures
from armwise.plans.loading import load_folder
from armwise.plans.study import Study
from armwise.queries.catalogue import REPORTS, get_report_description
from armwise.session import session_builder
from armwise.settings import Settings
from armwise.sources.exports import read_folder
from armwise.sources.store import Store, Version
from armwise.streaming.jobs import watch_export_folder

_EFFECT_SUFFIXES = {
    None: "",
    "positive": ", with a positive effect",
    "negative": ", but the effect is negative",
    "mixed": ", but effects point both ways: weigh them before rolling out",
}
# Data quality table -> (filter for the rows that trigger a warning, description of those rows).
_WARNING_CHECKS = {
    "rejected_files": ("status <> 'ignored'", "exports that could not be loaded"),
    "quarantine": ("true", "unreadable fields"),
    "duplicate_payments": ("true", "payment ids sent more than once"),
    "rapid_payments": ("n_dropped > 0", "days with payments in rapid succession"),
    "arm_changes": ("true", "experiments whose users changed or lost their arm"),
    "underpowered": ("true", "tests with too few users"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    store = Store(session_builder().getOrCreate(), args.store)
    match args.command:
        case "analyse":
            analyse_folder(
                args.folder, store, args.strict, **_build_study_options(args)
            )
        case "figures":
            exports = read_folder(store.spark, args.folder, strict=args.strict)
            export_figures(Study(exports, **_build_study_options(args)), store)
        case "load":
            load_folder(args.folder, store, _build_settings(args), args.strict)
        case "watch":
            watch_export_folder(args.folder, store, args.every).awaitTermination()
        case "report":
            report_df = REPORTS[args.name](store.spark, args.tables)
            with store.commit() as commit:
                commit.replace(args.name, report_df).show()
    if args.command in ("analyse", "show"):
        for line in format_analysis(store.current()):
            print(line)


def format_analysis(analysis: Version) -> Iterator[str]:
    """Yield a published analysis as text lines: each verdict with its evidence, then warnings."""
    evidence_df = analysis.read("report").drop("verdict")
    joined_df = analysis.read("verdicts").join(evidence_df, "experiment", "left")
    sorted_rows = joined_df.orderBy("experiment", "line_no").toLocalIterator()
    for (experiment, verdict, effect), lines in groupby(
        sorted_rows, key=lambda row: row[:3]
    ):
        yield f"{experiment}: {verdict}{_EFFECT_SUFFIXES[effect]}"
        for line in lines:
            if line.line_no:
                outcome = f"{line.decision} {line.direction or ''}".strip()
                yield f"  {line.metric}, {line.test_name}: {outcome} ({line.reason})"
    for table, (condition, description) in _WARNING_CHECKS.items():
        if table in analysis.tables and (
            count := analysis.read(table).where(condition).count()
        ):
            yield f"Warning: {description}: {count} (see table {table})"


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _build_study_options(args: argparse.Namespace) -> dict[str, Any]:
    filters = {
        name: getattr(args, name, None) for name in ("metrics", "tests", "experiments")
    }
    return {"settings": _build_settings(args)} | {
        name: value for name, value in filters.items() if value
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="armwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    analyse = subparsers.add_parser(
        "analyse", help="run all tests, publish and print the verdicts"
    )
    figures = subparsers.add_parser(
        "figures", help="publish the numbers behind the result figures"
    )
    load = subparsers.add_parser("load", help="publish the cleaned activity table")
    watch = subparsers.add_parser("watch", help="load each export once, as it arrives")
    show = subparsers.add_parser(
        "show", help="print the verdicts of a published analysis"
    )
    report = subparsers.add_parser(
        "report",
        help="publish a ready-made report over Parquet tables",
        epilog="reports:\n"
        + "\n".join(
            f"  {name}\n      {get_report_description(name)}" for name in REPORTS
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )

    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    report.add_argument("tables", help="folder of the input tables")
    for command in (analyse, figures, load, watch):
        command.add_argument("folder", help="folder of daily CSV exports")
    for command in (analyse, figures, load, watch, show, report):
        command.add_argument("store", help="folder of the published tables")
    for command in (analyse, figures, load):
        command.add_argument(
            "--strict", action="store_true", help="fail on an unloadable export"
        )
        command.add_argument(
            "--corrected", action="store_true", help="use the sound rules"
        )
        for field in fields(Settings):
            if field.type is not bool:
                flag = f"--{field.name.replace('_', '-')}"
                help_text = f"default: {field.default}"
                command.add_argument(
                    flag, type=field.type, default=field.default, help=help_text
                )
    for command in (analyse, figures):
        command.add_argument(
            "--experiments", nargs="+", help="default: all that are found"
        )
        command.add_argument("--metrics", nargs="+", help="default: all three")
    analyse.add_argument("--tests", nargs="+", help="default: all four")
    watch.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    return parser
