"""Command-line interface: ``python -m tracegrid <command> --help``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tracegrid.operators.minutes import Network
from tracegrid.plans.ingest import report_published
from tracegrid.plans.l0 import LogScope, MonthRange, reprocess_l0, run_l0
from tracegrid.plans.l1 import refresh_l1, run_l1
from tracegrid.plans.migrate import import_published_archive, convert_sheets
from tracegrid.plans.publish import Publication, Store
from tracegrid.queries.registry import get_all_queries
from tracegrid.session import start_session
from tracegrid.sinks.exports import (
    DEFAULT_NETWORK,
    DEFAULT_TOPIC,
    Exporter,
    AnnotatedFileWriter,
)
from tracegrid.sources.tables import Dataset
from tracegrid.sources.text import FileSelection, FileTree
from tracegrid.streaming.logs import LivePublisher
from tracegrid.streaming.watch import LogWatcher
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer

Command = Callable[[SparkSession, argparse.Namespace], None]


def _build_analyzer(options: argparse.Namespace) -> Analyzer:
    field_names = ("auxiliaries", "date_formats", "skip_lines")
    return Analyzer(
        **{
            name: tuple(getattr(options, name))
            for name in field_names
            if name in options
        }
    )


def _build_letterhead(
    spark: SparkSession, options: argparse.Namespace
) -> AnnotatedFileWriter:
    return AnnotatedFileWriter(
        Dataset(spark, options.config)["site_descriptions"], options.network_name
    )


def _setup(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Network, Store, Exporter | None]:
    """Build the network, store and optional exporter for a run, all configured with the same variables."""
    network = Dataset(spark, options.config).network(_build_analyzer(options))
    if options.extras:
        network = network.with_extras()
    exporter = None
    if options.exports:
        layout_args = (
            network.catalog,
            options.topic,
            network.analyzer,
            options.omit_valve,
        )
        exporter = Exporter(
            options.exports,
            _build_letterhead(spark, options),
            *layout_args,
            getattr(options, "reports", True),
        )
    return network, Store(spark, options.store, network.analyzer), exporter


def _print_publication_summary(publication: Publication) -> None:
    if publication.run.resumed:
        print("Finished an interrupted run. Run again to take in newer input.")
    print(
        f"Published {publication.entries.count()} site-months of {publication.level}."
    )


def _l0(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge logs into the 1-minute series from each site's mark."""
    scope = LogScope(options.logs, options.sites, options.months, options.exclude)
    _print_publication_summary(run_l0(scope, *_setup(spark, options)))


def _reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a range of months from their logs, replacing what is stored."""
    scope = LogScope(options.logs, options.sites, options.months, options.exclude)
    _print_publication_summary(reprocess_l0(scope, *_setup(spark, options)))


def _l1(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute the coarser means of the months that are due."""
    _, store, exporter = _setup(spark, options)
    _print_publication_summary(
        run_l1(
            store,
            Dataset(spark, options.config)["thresholds"],
            exporter,
            options.sites,
            options.rounding,
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the coarser means of the months that changed since, and of chosen ones."""
    _, store, exporter = _setup(spark, options)
    thresholds = Dataset(spark, options.config)["thresholds"]
    _print_publication_summary(
        refresh_l1(
            store, thresholds, options.months, exporter, options.sites, options.rounding
        )
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the 1-minute series from just the logs that are new since the last time."""
    publisher = LivePublisher(f"{options.store}/watch", *_setup(spark, options))
    tree = FileTree(
        spark, options.logs, FileSelection(exclude=options.exclude, sites=options.sites)
    )
    watcher = LogWatcher(tree, f"{publisher.folder}/journal", tuple(options.skip_lines))
    streaming_query = publisher.start(watcher.lines(), options.every)
    if options.every:
        watcher.keep_announcing(options.every)
        spark.streams.awaitAnyTermination()
    else:
        streaming_query.awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a missing-data report beside every published L0 file."""
    report_published(
        spark, options.published, _build_letterhead(spark, options), options.omit_valve
    )


def _sheets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn CSV copies of configuration sheets into configuration tables."""
    convert_sheets(spark, options.sheets, options.config)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a store from a tree of published files."""
    analyzer = _build_analyzer(options)
    if options.config:
        analyzer = (
            Dataset(spark, options.config).network(analyzer).with_extras().analyzer
        )
    import_published_archive(options.published, Store(spark, options.store, analyzer))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = get_all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_month_range(text: str) -> MonthRange:
    first, _, last = text.partition(":")
    try:
        return MonthRange(first, last or first)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="folder of the stored series and the ledger"
    )
    store_parser.add_argument(
        "--auxiliaries",
        nargs="*",
        default=DEFAULT_ANALYZER.auxiliaries,
        help="other log columns to average",
    )

    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", required=True, help="folder of the configuration tables"
    )
    config_parser.add_argument(
        "--network-name", default=DEFAULT_NETWORK, help="first line of every banner"
    )
    config_parser.add_argument(
        "--omit-valve",
        action="store_true",
        help="leave MPVPosition out of missing-data reports",
    )

    run_parser = argparse.ArgumentParser(
        add_help=False, parents=[store_parser, config_parser]
    )
    run_parser.add_argument(
        "--sites", nargs="+", default=(), help="sites to process; default: all"
    )
    run_parser.add_argument(
        "--exports", help="folder for text files and reports; default: write none"
    )
    run_parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="last part of exported file names"
    )
    run_parser.add_argument(
        "--no-extras",
        dest="extras",
        action="store_false",
        help="ignore the catalog's other variables",
    )

    logs_parser = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    logs_parser.add_argument(
        "--logs", required=True, help="tree of logs, with one folder per site"
    )
    logs_parser.add_argument(
        "--exclude", help="leave out logs with this term in their path, in any case"
    )
    logs_parser.add_argument(
        "--date-formats",
        nargs="+",
        default=(),
        help="other date patterns in logs, such as M/d/yyyy",
    )
    logs_parser.add_argument(
        "--skip-lines",
        nargs="+",
        default=(),
        type=int,
        help="lines to ignore in every log, from 0",
    )

    means_parser = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    means_parser.add_argument(
        "--unrounded", dest="rounding", action="store_false", help="keep all decimals"
    )
    means_parser.add_argument(
        "--no-reports",
        dest="reports",
        action="store_false",
        help="export no missing-data reports",
    )

    parser = argparse.ArgumentParser(
        prog="tracegrid", description="Greenhouse-gas time series from analyzer logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        command_parser.set_defaults(command=command)
        return command_parser

    months_kwargs = {
        "type": _parse_month_range,
        "help": "local months, as 2024-03 or 2024-03:2024-08",
    }
    add_command("l0", _l0, logs_parser).add_argument("--months", **months_kwargs)
    add_command("reprocess", _reprocess, logs_parser).add_argument(
        "--months", required=True, **months_kwargs
    )
    add_command("l1", _l1, means_parser)
    add_command("refresh", _refresh, means_parser).add_argument(
        "--months", **months_kwargs
    )
    add_command("watch", _watch, logs_parser).add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    adopt_parser = add_command("adopt", _adopt, store_parser)
    adopt_parser.add_argument(
        "--config",
        help="folder of the configuration tables, to adopt the catalog's extras too",
    )
    for subparser in (add_command("report", _report, config_parser), adopt_parser):
        subparser.add_argument(
            "--published",
            required=True,
            help="tree of published files, with one folder per site",
        )

    sheets_parser = add_command("sheets", _sheets)
    sheets_parser.add_argument(
        "--sheets", required=True, help="folder of the CSV sheets"
    )
    sheets_parser.add_argument(
        "--config", required=True, help="folder for the configuration tables"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help=", ".join(get_all_queries()),
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; default: show the first rows",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, starting one if needed."""
    options = _build_parser().parse_args(arguments)
    options.command(SparkSession.getActiveSession() or start_session(), options)
