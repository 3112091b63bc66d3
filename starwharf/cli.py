"""The command line: `python -m starwharf`, or this package's __main__.py under spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from starwharf.catalog import discover_jobs
from starwharf.operators.quality import RulesByTable, read_rules
from starwharf.sales import RAW_TABLES, STAR_TABLES
from starwharf.session import build_session
from starwharf.sources.dataset import Dataset
from starwharf.sources.files import ConcurrentWrite, SharedPath
from starwharf.sources.jdbc import JdbcSource
from starwharf.sources.landing import preview_lines
from starwharf.warehouse import (
    FULL_LOAD,
    INCREMENTAL,
    Warehouse,
    build_star_table,
    extract_table,
    load_table,
    refresh_all,
)
from starwharf.warehouse.extract import Source
from starwharf.warehouse.refresh import changes_to_df
from starwharf.warehouse.star import RECIPES, update_fact

log = logging.getLogger("starwharf")

OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--source": {
        "required": True,
        "help": "a JDBC URL, or a folder of src_<table>.parquet",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "a local JSON file of JDBC options, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel JDBC connections per table",
    },
    "--until": {"help": "leave rows after this date for a later run"},
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "read this many days before the mark again",
    },
    "--rules": {
        "help": "a JSON file of quality rules to use instead of the standard ones"
    },
    "--changed-only": {
        "action": "store_true",
        "help": "redo only the fact's changed orders, without its checks",
    },
    "--result": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
SOURCE_OPTIONS = (
    "--source",
    "--jdbc-options",
    "--connections",
    "--until",
    "--lookback-days",
)


def refresh(args: argparse.Namespace) -> None:
    """Run every extract, load and build."""
    warehouse = _build_warehouse(args)
    report = refresh_all(
        _build_source(args),
        warehouse,
        _load_rules(args),
        args.until,
        args.lookback_days,
        args.changed_only,
    )
    changes_to_df(warehouse.spark, report.changes).show()


def extract(args: argparse.Namespace) -> None:
    """Land one source table as a batch of CSV files."""
    warehouse = _build_warehouse(args)
    warehouse.control.seed()
    extract_table(
        _build_source(args),
        warehouse,
        args.table,
        args.load_type,
        args.until,
        args.lookback_days,
    )


def load(args: argparse.Namespace) -> None:
    """Upsert one table's waiting batches into the raw zone."""
    load_table(_build_warehouse(args), args.table, args.skip_rejected)


def build(args: argparse.Namespace) -> None:
    """Check and clean raw tables and upsert them into their star table."""
    if not args.changed_only:
        build_star_table(_build_warehouse(args), args.table, _load_rules(args))
    elif args.table == "orders":
        update_fact(_build_warehouse(args))
    else:
        raise ValueError("--changed-only applies to orders alone")


def compact(args: argparse.Namespace) -> None:
    """Rewrite a raw or star table as evenly sized files, and list the files that it no longer needs."""
    warehouse = _build_warehouse(args)
    table = (
        warehouse.raw(args.table)
        if args.table in RAW_TABLES
        else warehouse.star(args.table)
    )
    table.compact()
    print(*table.superseded_files(), sep="\n")


def marks(args: argparse.Namespace) -> None:
    """Show the extracts, newest first, with their high-water marks."""
    _write_or_show(
        _build_warehouse(args)
        .control.extract_log()
        .orderBy("run_no", "table_name", ascending=False),
        args,
    )


def preview(args: argparse.Namespace) -> None:
    """Show the first lines of a table's newest landed batch."""
    warehouse = _build_warehouse(args)
    batches = warehouse.control.batches(args.table)
    if not batches:
        raise ValueError(f"no batch of {args.table} has landed")
    print(*preview_lines(warehouse.spark, warehouse.batch_path(batches[-1])), sep="\n")


def sql(args: argparse.Namespace) -> None:
    """Query the raw and star tables."""
    _write_or_show(_build_warehouse(args).sql(args.query), args)


def views(args: argparse.Namespace) -> None:
    """Print SQL that lets DuckDB query the raw and star tables as they are now."""
    print(_build_warehouse(args).view_script())


def run(args: argparse.Namespace) -> None:
    """Run a ready-made job or report over a folder of tables."""
    job = discover_jobs().get(args.job)
    if job is None:
        raise ValueError(
            f"there is no job {args.job!r}; the command `catalog` lists them"
        )
    if args.out_dir and "out_dir" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} stores nothing, so it takes no --out-dir")
    _write_or_show(
        job(
            build_session(),
            args.data,
            **({"out_dir": args.out_dir} if args.out_dir else {}),
        ),
        args,
    )


def catalog(args: argparse.Namespace) -> None:
    """List the ready-made jobs and reports."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, AnalysisException, ConcurrentWrite) as refusal:
        log.error("%s", str(refusal).partition("\n")[0])
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starwharf", description="A sales warehouse on PySpark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        for option in options:
            arguments.add_argument(option, **OPTIONS[option])
        return arguments

    add(refresh, "--warehouse", *SOURCE_OPTIONS, "--rules", "--changed-only")
    extracting = add(extract, "--warehouse", *SOURCE_OPTIONS)
    extracting.add_argument("table")
    extracting.add_argument("load_type", choices=[FULL_LOAD, INCREMENTAL])
    loading = add(load, "--warehouse")
    loading.add_argument("table", choices=RAW_TABLES)
    loading.add_argument(
        "--skip-rejected", action="store_true", help="report a bad batch and go on"
    )
    add(build, "--warehouse", "--rules", "--changed-only").add_argument(
        "table", choices=RECIPES
    )
    add(compact, "--warehouse").add_argument("table", choices=RAW_TABLES | STAR_TABLES)
    add(marks, "--warehouse", "--result")
    add(preview, "--warehouse").add_argument("table")
    add(sql, "--warehouse", "--result").add_argument("query")
    add(views, "--warehouse")
    running = add(run, "--result")
    running.add_argument("job")
    running.add_argument("--data", required=True, help="the folder of tables")
    running.add_argument(
        "--out-dir", help="where the job keeps its tables, files or model"
    )
    add(catalog)
    return parser


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_source(args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return Dataset(build_session(), args.source)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return JdbcSource(build_session(), args.source, options, args.connections)


def _load_rules(args: argparse.Namespace) -> RulesByTable | None:
    return read_rules(SharedPath(build_session(), args.rules)) if args.rules else None


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        rows.write.parquet(args.result)
    else:
        rows.show(truncate=40)
