"""CLI with one subcommand per job. Arguments are derived from the job function's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from purser.catalog import QUERIES
from purser.jobs import analyses, chain, maintenance, stages, streams, words
from purser.jobs.stages import PREVIEW_ROWS, Report
from purser.session import build_session
from purser.sources.folders import join_path, glob_paths, require_no_overlap
from purser.sources.tables import read_table, write_table


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> Report:
    """Run a named query on a data directory and preview or write the result."""
    if output is not None:
        require_no_overlap(spark, output, *glob_paths(spark, join_path(data_dir, "*")))
    result = QUERIES[name](spark, data_dir)
    report = {"query": name, "columns": dict(result.dtypes)}
    if output is None:
        result.show(PREVIEW_ROWS, truncate=False)
        return report
    return report | {"rows": write_table(result, output)}


def show(spark: SparkSession, table: str) -> Report:
    """Preview a stored table and report its schema and row count."""
    df = read_table(spark, table)
    df.show(PREVIEW_ROWS, truncate=False)
    return {"columns": dict(df.dtypes), "rows": df.count()}


JOBS: tuple[Callable[..., Report], ...] = (
    stages.merge,
    stages.clean,
    stages.process,
    stages.stats,
    stages.charts,
    stages.export,
    stages.quarantine,
    chain.chain,
    chain.run_all,
    analyses.analyse,
    words.word_count,
    words.word_mean,
    words.word_median,
    words.word_standard_deviation,
    words.word_report,
    maintenance.create_store,
    maintenance.upsert,
    maintenance.refresh,
    maintenance.rewind,
    maintenance.predict,
    streams.follow_deliveries,
    streams.follow_labels,
    streams.follow_updates,
    streams.follow_survival,
    streams.follow_quality,
    streams.follow_word_counts,
    streams.follow_word_lengths,
    query,
    show,
)


def build_argument_parser() -> argparse.ArgumentParser:
    """Build the CLI parser: keyword-only parameters become options, and the rest are positional."""
    parser = argparse.ArgumentParser(prog="purser")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if parameter.kind is parameter.KEYWORD_ONLY:
        action = "store_true" if default is False else "store"
        parser.add_argument(
            f"--{name.replace('_', '-')}", action=action, default=default
        )
    elif name == "name":
        parser.add_argument(
            name, choices=sorted(QUERIES), metavar=name, help="%(choices)s"
        )
    elif default is parameter.empty:
        parser.add_argument(name)
    else:
        parser.add_argument(
            name, nargs="?", default=default, help="default: %(default)s"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its report as JSON."""
    arguments = vars(build_argument_parser().parse_args(argv))
    job = arguments.pop("job")
    report = job(build_session(f"purser {job.__name__}"), **arguments)
    print(json.dumps(report, indent=2))
