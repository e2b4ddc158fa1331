"""Command-line interface for the catalog jobs: `python -m waxledger COMMAND --help`."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from waxledger.functions.conventions import NO_LABEL_PREFIX
from waxledger.plans import (
    build,
    conversion,
    facts,
    label_analysis,
    label_clusters,
    labels,
)
from waxledger.queries import discover_queries
from waxledger.queries.output import write_output_table
from waxledger.session import create_session_builder
from waxledger.sources.catalog import CatalogError, load_validated_tables
from waxledger.sources.csv_files import CsvFileError, read_folder

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any CSV file failed, and 2 for usage errors or invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return options.command(options) or 0
    except (CatalogError, CsvFileError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _convert(options: argparse.Namespace) -> int:
    """Convert a folder of CSV files to one Parquet table each."""
    return _report_conversions(
        conversion.convert_folder(_spark(), options.input, options.output)
    )


def _build(options: argparse.Namespace) -> None:
    """Build the six catalog tables from a folder of raw Parquet tables."""
    config = _read_options(build.BuildOptions, options)
    _show(
        build.build_report(
            build.build_catalog(
                _spark(), options.input, options.output, config, options.resume
            )
        )
    )


def _ingest(options: argparse.Namespace) -> int:
    """Convert a folder of CSV files and build the catalog from them."""
    config = _read_options(build.BuildOptions, options)
    conversions, catalog = conversion.build_from_csv(
        _spark(), options.input, options.output, config
    )
    _show(build.build_report(catalog))
    return _report_conversions(conversions)


def _stage(options: argparse.Namespace) -> None:
    """Store a folder of CSV files as the `csv_records` table of a catalog, for the delivery queries."""
    records = read_folder(_spark(), options.input, options.damaged_as_lines)
    _show(
        write_output_table(records, "csv_records", options.output)
        .groupBy("file_name")
        .count()
    )


def _write_facts(options: argparse.Namespace) -> None:
    """Write the flat fact table from a folder of raw Parquet tables."""
    filters = _read_options(facts.FactFilters, options)
    facts_df = facts.write_release_facts(
        _spark(), options.input, options.output, filters
    )
    print(f"{facts_df.count() / 1e6:.3f} million rows")


def _analyse(options: argparse.Namespace) -> None:
    """Write established labels, release profiles, both count tables and clusters from a written fact table."""
    config = _read_options(label_clusters.ClusterOptions, options)
    label_filters = options.small_label_releases, options.no_label_prefix
    tables = label_analysis.analyse_labels(
        _spark(), options.input, options.output, config, *label_filters
    )
    _show(label_analysis.analysis_report(tables))
    _show(label_clusters.cluster_summary(tables["label_clusters"]))


def _cluster(options: argparse.Namespace) -> None:
    """Write each label's cluster straight from a folder of raw Parquet tables."""
    tables = load_validated_tables(_spark(), options.input, facts.INPUT_COLUMNS)
    entries = labels.build_label_entries(tables, options.no_label_prefix)
    config = _read_options(label_clusters.ClusterOptions, options)
    clusters = label_clusters.cluster_labels(
        labels.style_genre_counts(entries, options.small_label_releases), config
    )
    output_df = write_output_table(
        clusters.orderBy("cluster", "label_name"), "label_clusters", options.output
    )
    _show(label_clusters.cluster_summary(output_df))


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a catalog folder and show its first rows."""
    query = discover_queries()[options.name]
    if "output_dir" in inspect.signature(query).parameters:
        _show(query(_spark(), options.input, options.output))
    elif options.output:
        _show(
            write_output_table(
                query(_spark(), options.input), options.name, options.output
            )
        )
    else:
        _show(query(_spark(), options.input))


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waxledger", description="Spark jobs for large music catalogs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *path_args: str, option_class: type | None = None
    ) -> argparse.ArgumentParser:
        epilog = inspect.getdoc(option_class) if option_class else None
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, epilog=epilog
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if option_class:
            _add_options(subparser, option_class)
        return subparser

    add_command("convert", _convert, "input", "output")
    add_command("ingest", _ingest, "input", "output", option_class=build.BuildOptions)
    add_command(
        "build", _build, "input", "output", option_class=build.BuildOptions
    ).add_argument(
        "--resume",
        action="store_true",
        help="reuse the tables that a stopped build finished",
    )
    add_command("stage", _stage, "input", "output").add_argument(
        "--damaged-as-lines",
        action="store_true",
        help="take each line of a file with broken quoting for a record",
    )
    add_command(
        "facts", _write_facts, "input", "output", option_class=facts.FactFilters
    )
    for name, handler in [("analyse", _analyse), ("cluster", _cluster)]:
        analysis_parser = add_command(
            name, handler, "input", "output", option_class=label_clusters.ClusterOptions
        )
        analysis_parser.add_argument(
            "--no-label-prefix", default=NO_LABEL_PREFIX, help="default: %(default)s"
        )
        analysis_parser.add_argument(
            "--small-label-releases",
            type=int,
            default=labels.SMALL_LABEL_RELEASES,
            help="default: %(default)s",
        )
    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("input")
    query_parser.add_argument("--output", help="folder to write the result into")
    return parser


def _add_options(parser: argparse.ArgumentParser, option_class: type) -> None:
    """Add a command-line flag for each field of a dataclass."""
    for field in fields(option_class):
        flag = "--" + field.name.replace("_", "-")
        if field.type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = float if field.type is float else int
            parser.add_argument(
                flag, type=arg_type, default=field.default, help="default: %(default)s"
            )


def _read_options(option_class: type, options: argparse.Namespace):
    return option_class(
        **{field.name: getattr(options, field.name) for field in fields(option_class)}
    )


def _report_conversions(conversions: list[conversion.ConversionResult]) -> int:
    conversion.conversion_report(_spark(), conversions).show(
        len(conversions), truncate=False
    )
    return int(any(result.error for result in conversions))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or create_session_builder().getOrCreate()
