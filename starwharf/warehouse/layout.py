"""Storage layout of the warehouse zones. All state is persisted, so any process can open the warehouse."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starwharf.operators.constraints import conform
from starwharf.operators.quality import RULE_RESULTS_SCHEMA
from starwharf.operators.views import query_views
from starwharf.sales import RAW_TABLES, STAR_TABLES
from starwharf.schema import TableSpec
from starwharf.session import run_concurrently, create_small_df
from starwharf.sources.dataset import QUARANTINE_SCHEMA
from starwharf.sources.files import SharedPath
from starwharf.sources.scratch import scratch_dir
from starwharf.sources.table import StoredTable
from starwharf.warehouse.control import ControlEntry, ControlTable

REPORT_SCHEMAS = {
    "loads": "table_name string, batch_folder string, rows_matched bigint, cause string, rejection string",
    "quality": RULE_RESULTS_SCHEMA,
}


def build_zone_views(
    raw: Mapping[str, DataFrame], star: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Tables by their names in SQL, such as raw_zone.orders, raw_orders and processed_zone.fact_sales."""
    raw_views = {
        prefix + name: df
        for name, df in raw.items()
        for prefix in ("raw_zone.", "raw_")
    }
    return raw_views | {f"processed_zone.{name}": df for name, df in star.items()}


class Warehouse:
    """A directory containing control, landing, staging, quarantine, raw_zone, processed_zone and reports.

    If `path` is omitted, a new warehouse is created in scratch space for the lifetime of the application.
    `raw_tables` declares additional tables to load, or overrides the default tables of the same name.

    Raw and star tables are clustered by key and enforce column types and lengths on write. Raw tables also
    reject nulls in required columns; in star tables, the quality rules report them instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        raw_tables: Iterable[TableSpec] = (),
    ):
        self.spark = spark
        self.raw_tables = RAW_TABLES | {spec.name: spec for spec in raw_tables}
        self.root = SharedPath(spark, path or scratch_dir(spark, "warehouse"))
        self.control = ControlTable(self.root / "control")

    def create(self) -> None:
        """Create the control table and the typed raw, staging and star tables that do not exist yet."""
        tables = [
            get_table(name)
            for get_table in (self.raw, self.staging)
            for name in self.raw_tables
        ]
        tables += [self.star(name) for name in STAR_TABLES]
        run_concurrently(
            self.spark, [self.control.seed, *(table.create for table in tables)]
        )

    def landing(self, table_name: str) -> SharedPath:
        return self.root / "landing" / table_name

    def batch_path(self, batch: ControlEntry) -> str:
        return (self.landing(batch.table_name) / batch.batch_folder).path

    def staging(self, table_name: str, slot: int = 0) -> StoredTable:
        folder = self.root / "staging" / table_name / str(slot)
        return StoredTable(self.spark, folder.path, self.raw_tables[table_name].ddl)

    def quarantine(self) -> StoredTable:
        """Return the table of individually quarantined archive records, each with the check it failed."""
        return StoredTable(
            self.spark, (self.root / "quarantine").path, QUARANTINE_SCHEMA
        )

    def raw(self, table_name: str) -> StoredTable:
        return self._table("raw_zone", self.raw_tables, table_name, allow_nulls=False)

    def star(self, table_name: str) -> StoredTable:
        return self._table("processed_zone", STAR_TABLES, table_name, allow_nulls=True)

    def views(self) -> dict[str, DataFrame]:
        """Return the current raw and star tables, keyed by SQL view name."""
        raw = {name: self.raw(name).read() for name in self.raw_tables}
        return build_zone_views(
            raw, {name: self.star(name).read() for name in STAR_TABLES}
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the tables returned by `views`."""
        return query_views(query, self.views())

    def view_script(self) -> str:
        """Return SQL that creates a DuckDB view over each populated table's current files, for use without Spark."""
        tables = {f"raw_zone.{name}": self.raw(name) for name in self.raw_tables}
        tables |= {f"processed_zone.{name}": self.star(name) for name in STAR_TABLES}
        statements = [
            "CREATE SCHEMA IF NOT EXISTS raw_zone;",
            "CREATE SCHEMA IF NOT EXISTS processed_zone;",
        ]
        for name, table in tables.items():
            if files := ", ".join(
                "'" + file.replace("'", "''") + "'" for file in table.current_files()
            ):
                query = f"SELECT {', '.join(table.schema.names)} FROM read_parquet([{files}], union_by_name = true)"
                statements.append(f"CREATE OR REPLACE VIEW {name} AS {query};")
        return "\n".join(statements)

    def add_report(self, report_type: str, records: Iterable[NamedTuple]) -> None:
        """Write a small set of job results, such as quality check results, with the run timestamp."""
        now = datetime.now(UTC).isoformat()
        json_lines = "".join(
            json.dumps({**record._asdict(), "reported_at": now}) + "\n"
            for record in records
        )
        if json_lines:
            (self.root / "reports" / report_type / f"{uuid4().hex}.json").publish(
                json_lines.encode()
            )

    def read_reports(self, report_type: str) -> DataFrame:
        """Return all records for one of the report types in `REPORT_SCHEMAS`."""
        folder = self.root / "reports" / report_type
        schema = f"{REPORT_SCHEMAS[report_type]}, reported_at timestamp"
        return (
            self.spark.read.json(folder.path, schema)
            if folder.exists()
            else create_small_df(self.spark, [], schema)
        )

    def _table(
        self,
        zone: str,
        specs: Mapping[str, TableSpec],
        table_name: str,
        allow_nulls: bool,
    ) -> StoredTable:
        if table_name not in specs:
            raise ValueError(
                f"{zone} has no table {table_name!r}; choose from {', '.join(specs)}"
            )
        spec = specs[table_name]
        enforce_schema = partial(conform, spec=spec, allow_nulls=allow_nulls)
        return StoredTable(
            self.spark,
            (self.root / zone / table_name).path,
            spec.ddl,
            spec.keys,
            enforce_schema,
        )
