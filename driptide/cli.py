"""Command-line interface to build the derived tables, preview a table, or run a named query."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from driptide.definitions import load_sql_definition, get_query_sql
from driptide.jobs import build
from driptide.jobs import queries as job_queries
from driptide.jobs.imports import build_from_export_files
from driptide.jobs.script import build_script
from driptide.models import queries as model_queries
from driptide.operators.joins import union_by_name
from driptide.plans import queries as plan_queries
from driptide.plans import stages
from driptide.session import get_session
from driptide.sources import catalog
from driptide.sources.schemas import SchemaError
from driptide.sources.tables import read_events
from driptide.streaming import queries as stream_queries
from driptide.workspace import temporary_scratch


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, data_dir)`` query functions, keyed by name."""
    return {
        name: function
        for module in (job_queries, stages, plan_queries, stream_queries, model_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _create_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (AnalysisException, SchemaError, catalog.TableExistsError) as exc:
        parser.exit(1, f"driptide: {str(exc).splitlines()[0]}\n")


def _create_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="driptide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    build_parser = add_command("build", _build)
    source_help = "intake rows: a catalog table, or a path with a slash"
    build_parser.add_argument("sources", nargs="+", metavar="source", help=source_help)
    script_parser = add_command("script", _script)
    script_parser.add_argument("source", help=source_help)
    import_parser = add_command("import", _import)
    import_parser.add_argument("source", help="a folder of comma-separated files")
    preview_parser = add_command("preview", _preview)
    preview_parser.add_argument(
        "--table",
        choices=[build.RATES_TABLE, build.AMOUNTS_TABLE],
        default=build.AMOUNTS_TABLE,
    )
    preview_parser.add_argument("--rows", type=int, default=1000)
    for subparser in (build_parser, script_parser, import_parser, preview_parser):
        subparser.add_argument("namespace", help="the namespace of the derived tables")
        subparser.add_argument(
            "--location", help="its folder, if the catalog doesn't know it yet"
        )
    mode_group = build_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="finish a stopped build"
    )
    for group in (mode_group, import_parser):
        group.add_argument(
            "--overwrite", action="store_true", help="replace existing tables"
        )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "query", choices=get_named_queries(), metavar="query", help="see 'list'"
    )
    run_parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input table"
    )
    run_parser.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )

    queries_with_sql = [
        name for name, query in get_named_queries().items() if get_query_sql(query)
    ]
    add_command("sql", _sql).add_argument(
        "query", choices=queries_with_sql, metavar="query"
    )
    add_command("list", _list)
    return parser


def _build(options: Namespace) -> None:
    """Build fluid_rates and fluid_amounts from one or more intake tables."""
    spark = _open_namespace(options)
    events = union_by_name(*(read_events(spark, source) for source in options.sources))
    if options.resume:
        for table, outcome in build.resume_derived_build(
            events, options.namespace
        ).items():
            print(f"{table}: {outcome}")
    else:
        build.build_derived_tables(
            events, options.namespace, mode=_get_save_mode(options)
        )
    build.build_summary(spark, options.namespace).show(truncate=False)


def _script(options: Namespace) -> None:
    """Print a Spark SQL script that builds fluid_rates and fluid_amounts without this library."""
    print(build_script(options.source, options.namespace, options.location), end="")


def _sql(options: Namespace) -> None:
    """Print a query's fully expanded DuckDB SQL, using the default table names."""
    print(load_sql_definition(options.query), end="")


def _import(options: Namespace) -> None:
    """Build fluid_rates and fluid_amounts from a directory of export files."""
    spark = _open_namespace(options)
    build_from_export_files(
        spark, options.source, options.namespace, mode=_get_save_mode(options)
    )
    build.build_summary(spark, options.namespace).show(truncate=False)


def _preview(options: Namespace) -> None:
    """Preview the rows of a derived table."""
    spark = _open_namespace(options)
    table = f"{options.namespace}.{options.table}"
    catalog.preview_table(spark, table, options.rows).show(options.rows, truncate=False)


def _run(options: Namespace) -> None:
    """Run a query on a data directory."""
    spark = get_session()
    with temporary_scratch(spark):
        result = get_named_queries()[options.query](spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=False)


def _list(_: Namespace) -> None:
    """List the available queries."""
    for name, query in get_named_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _open_namespace(options: Namespace) -> SparkSession:
    """Return a session with the namespace and derived tables registered, even with no metastore."""
    spark = get_session()
    if not spark.catalog.databaseExists(options.namespace):
        catalog.create_namespace(spark, options.namespace, options.location)
        for table in (build.RATES_TABLE, build.AMOUNTS_TABLE):
            catalog.recover_table(spark, f"{options.namespace}.{table}")
    return spark


def _get_save_mode(options: Namespace) -> str:
    return "overwrite" if options.overwrite else "error"
