"""The command line: load and query the warehouse, import healthcare tables, or run any job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.jobs import all_jobs
from smeltery.plans.imports import import_table
from smeltery.plans.warehouse.incremental import MERGE_FUNCTIONS
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.loading import load_warehouse, merge_delivery
from smeltery.runtime.session import build_session
from smeltery.schemas import BRONZE_SCHEMAS, HEALTHCARE_SCHEMAS
from smeltery.sources.csv_files import delivery_paths
from smeltery.sources.inputs import AS_OF_SETTING, DEFAULT_AS_OF


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    options.command(options)


def _run_load(options: argparse.Namespace) -> None:
    load = load_warehouse(
        _resolve_source_files(options),
        _build_warehouse(options),
        options.load_time,
        resume=options.resume,
    )
    load.report().show(truncate=False)


def _run_merge(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    load = merge_delivery(
        _resolve_source_files(options),
        warehouse,
        options.delivery,
        options.load_time,
        options.tables,
    )
    load.report().show(truncate=False)


def _run_sql(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    warehouse.declare()
    _output_result(warehouse.spark.sql(options.query), options)


def _run_import(options: argparse.Namespace) -> None:
    table = import_table(
        build_session(options.master), options.table, options.source, options.data
    )
    print(f"{table.location} holds {table.read().count()} rows")


def _run_job(options: argparse.Namespace) -> None:
    settings = {AS_OF_SETTING: options.as_of.isoformat()} if options.as_of else {}
    result_df = all_jobs()[options.job](
        build_session(options.master, settings), options.data
    )
    _output_result(
        result_df.filter(options.where) if options.where else result_df, options
    )


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:34} {job.__doc__.splitlines()[0]}")


def _resolve_source_files(options: argparse.Namespace) -> dict[str, str]:
    return (
        delivery_paths(options.source, BRONZE_SCHEMAS) if options.source else {}
    ) | dict(options.file)


def _parse_table_path(argument: str) -> tuple[str, str]:
    table, _, path = argument.partition("=")
    if table not in BRONZE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(BRONZE_SCHEMAS)}"
        )
    return table, path


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(options.master), options.target, options.catalog_prefix
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--target", required=True, help="folder of the warehouse"
    )
    warehouse_parser.add_argument(
        "--catalog-prefix", default="", help="put before the database names"
    )

    delivery_parser = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_parser]
    )
    delivery_parser.add_argument("--source", help="folder of <table>*.csv files")
    delivery_parser.add_argument(
        "--file",
        type=_parse_table_path,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="a table's file, folder or glob under any name, in place of its files in --source",
    )
    delivery_parser.add_argument(
        "--load-time", type=datetime.fromisoformat, help="default: now"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: print it"
    )
    output_parser.add_argument("--rows", type=int, default=20, help="rows to print")

    load_parser = subparsers.add_parser(
        "load", parents=[delivery_parser], help="reload all three layers"
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="finish the load that stopped last"
    )
    load_parser.set_defaults(command=_run_load)

    merge_parser = subparsers.add_parser(
        "merge", parents=[delivery_parser], help="merge in a later delivery"
    )
    merge_parser.add_argument(
        "--delivery", required=True, help="a name that no other delivery has"
    )
    merge_parser.add_argument(
        "--tables",
        nargs="+",
        choices=list(MERGE_FUNCTIONS),
        default=list(MERGE_FUNCTIONS),
    )
    merge_parser.set_defaults(command=_run_merge)

    sql_parser = subparsers.add_parser(
        "sql", parents=[warehouse_parser, output_parser], help="query the three layers"
    )
    sql_parser.add_argument(
        "query", help="Spark SQL, such as 'SELECT * FROM gold.fact_sales'"
    )
    sql_parser.set_defaults(command=_run_sql)

    import_parser = subparsers.add_parser(
        "import", help="store CSV files as a healthcare table"
    )
    import_parser.add_argument("table", choices=list(HEALTHCARE_SCHEMAS))
    import_parser.add_argument("--source", required=True, help="file, folder or glob")
    import_parser.add_argument(
        "--data", required=True, help="folder of tables to store it in"
    )
    import_parser.set_defaults(command=_run_import)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job on a folder of tables"
    )
    run_parser.add_argument(
        "job", choices=list(all_jobs()), metavar="job", help="see the jobs command"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of input tables, or a raw layer"
    )
    run_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help=f"the present; default: {DEFAULT_AS_OF}",
    )
    run_parser.add_argument(
        "--where", help="SQL condition on the result, such as 'cst_id = 42'"
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
