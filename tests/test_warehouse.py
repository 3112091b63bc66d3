"""Test the extract, load, build and refresh jobs with synthetic orders and deliberately malformed records."""

from datetime import date
from decimal import Decimal

import duckdb
import pytest
from pyspark.errors import PySparkException

from starwharf.operators.quality import QualityRule, read_rules
from starwharf.operators.upsert import AmbiguousMatchError
from starwharf.plans.refresh import refresh_restart_after_stop
from starwharf.sales import ORDERDETAILS, ORDERS, PAYMENTS, RAW_TABLES, STAR_TABLES
from starwharf.sources.dataset import Dataset
from starwharf.sources.files import SharedPath
from starwharf.warehouse import (
    BatchRejected,
    Warehouse,
    build_star_table,
    load_table,
    refresh_all,
    star,
)
from starwharf.warehouse.load import restore_batches
from starwharf.warehouse.star import merge_into_star, update_fact
from tests.odd_tables import make_archive_rows
from tests.support import assert_rows_equal, line, make_order


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.control.seed()
    return warehouse


@pytest.fixture
def source_with(spark, make_dataset):
    return lambda *orders, **tables: Dataset(
        spark, make_dataset(src_orders=orders, **tables)
    )


class TestExtract:

    def test_reseeding_preserves_watermarks(self, warehouse):
        warehouse.control.set_mark("orders", "2024-01-02")
        warehouse.control.seed()
        assert warehouse.control.current("orders").mark == "2024-01-02"


class TestLoad:
    @pytest.fixture
    def land(self, spark, warehouse, make_dataset):
        def land_batches(*batches, table_name="orders"):
            files = [
                (table_name, date(2024, 2, day), batch)
                for day, batch in enumerate(batches, 1)
            ]
            lines_df = Dataset(
                spark, make_dataset(landed_lines=make_archive_rows(*reversed(files)))
            )["landed_lines"]
            restore_batches(warehouse, lines_df, table_name)

        return land_batches

    def test_batches_load_once_in_date_order_and_preserve_insert_only_columns(
        self, warehouse, land
    ):
        land(
            [make_order(1, 1)],
            [make_order(1, 9, "Held", customer=2), make_order(2, 2), make_order(2, 2)],
        )
        assert [load.rows_matched for load in load_table(warehouse, "orders")] == [0, 1]
        assert load_table(warehouse, "orders") == []
        assert_rows_equal(
            warehouse.raw("orders").read(),
            [make_order(1, 1, "Held"), make_order(2, 2), make_order(2, 2)],
        )
        assert warehouse.staging("orders").count() == 0
        assert warehouse.staging("orders").superseded_files() == []

    @pytest.mark.parametrize(
        "fault", [['"2","cut off'], [""], [make_order(1, 1), make_order(1, 1)]]
    )
    def test_rejected_batch_is_not_applied_and_blocks_load_until_skipped(
        self, warehouse, land, fault
    ):
        land([make_order(1, 1)], [make_order(2, 2), *fault], [make_order(3, 3)])
        for _ in range(2):
            with pytest.raises(BatchRejected):
                load_table(warehouse, "orders")
        assert_rows_equal(warehouse.raw("orders").read(), [make_order(1, 1)])
        assert warehouse.staging("orders").count() == 0

        loads = load_table(warehouse, "orders", skip_rejected=True)
        assert [bool(load.rejection) for load in loads] == [True, False]
        assert_rows_equal(
            warehouse.raw("orders").read(), [make_order(1, 1), make_order(3, 3)]
        )
        assert (
            warehouse.read_reports("loads").filter("rejection IS NOT NULL").count() == 3
        )

    def test_skipped_batch_is_not_retried(self, warehouse, land):
        land(['"1","cut off'])
        load_table(warehouse, "orders", skip_rejected=True)
        assert load_table(warehouse, "orders") == []

    def test_record_matching_header_is_loaded(self, warehouse, land):
        column_names = tuple(RAW_TABLES["productlines"].columns)
        land([column_names], table_name="productlines")
        load_table(warehouse, "productlines")
        assert_rows_equal(warehouse.raw("productlines").read(), [column_names])

    def test_unknown_table_is_rejected(self, warehouse):
        with pytest.raises(ValueError, match="no table 'payments'"):
            load_table(warehouse, "payments")

    @pytest.mark.parametrize("blank", ["", "  \t"])
    def test_blank_line_in_external_file_fails_format_check(self, warehouse, blank):
        batch = warehouse.control.add_batch(
            warehouse.control.current("productlines"), "foreign", None
        )
        content = f'header\r\n"Trams","","",""\r\n{blank}\r\n"Ships","","",""\r\n'
        (warehouse.landing("productlines") / batch.batch_folder / "lines.csv").publish(
            content.encode()
        )
        with pytest.raises(BatchRejected, match="1 unsound record.* format"):
            load_table(warehouse, "productlines")

    def test_raw_table_rejects_null_key_on_append_but_allows_it_in_initial_data(
        self, warehouse, frame
    ):
        null_key_df = frame(ORDERS.ddl, make_order(None, 1))
        raw_table = warehouse.raw("orders")
        with pytest.raises(PySparkException, match="orders.ordernumber is required"):
            raw_table.append(null_key_df)
        raw_table.start_with(null_key_df)
        assert_rows_equal(raw_table.read(), [make_order(None, 1)])


@pytest.mark.parametrize(
    ("table_name", "text"),
    [
        ("dim_customers", "city"),
        ("dim_products", "productname"),
        ("fact_sales", "status"),
    ],
)
def test_merge_into_star_validates_input_and_reports_merge_actions(
    warehouse, frame, table_name, text
):
    spec = STAR_TABLES[table_name]
    table = warehouse.star(table_name)

    def make_df(*pairs: tuple):
        source_columns = {**dict.fromkeys(spec.keys, "key"), text: "text"}
        exprs = (
            f"CAST({source_columns.get(field.name, 'NULL')} AS {field.type}) AS {field.name}"
            for field in spec.fields
        )
        return frame("key int, text string", *pairs).selectExpr(*exprs)

    table.append(make_df((1, "old"), (1, "older"), (2, "old"), (None, "old")))
    table.append(make_df((3, "same"), (4, "old")))
    files_before = table.current_files()
    with pytest.raises(AmbiguousMatchError):
        merge_into_star(
            warehouse, table_name, make_df((2, "new"), (2, "new"), (5, "new"))
        )
    with pytest.raises(PySparkException, match=f"{text} is too long"):
        merge_into_star(warehouse, table_name, make_df((5, "x" * 71)))
    with pytest.raises(PySparkException, match="cannot be resolved"):
        merge_into_star(warehouse, table_name, make_df((5, "new")).drop(text))
    assert (table.current_files(), table.superseded_files()) == (files_before, [])

    batch_df = make_df(
        (1, "new"), (2, None), (3, "same"), (5, "new"), (5, "new"), (None, "new")
    )
    assert_rows_equal(
        merge_into_star(warehouse, table_name, batch_df).selectExpr(
            f"int({spec.keys[0]})", text, "merge_action"
        ),
        [
            (1, "new", "updated"),
            (1, "new", "updated"),
            (2, None, "updated"),
            (3, "same", "updated"),
        ]
        + [(5, "new", "inserted"), (5, "new", "inserted"), (None, "new", "inserted")]
        + [(4, "old", "kept"), (None, "old", "kept")],
    )


class TestBuild:
    @pytest.fixture
    def build(self, warehouse, frame):
        def build_fact(orders, lines, rules=None):
            warehouse.raw("orders").replace(frame(ORDERS.ddl, *orders))
            warehouse.raw("orderdetails").replace(
                frame(ORDERDETAILS.ddl, *((*row, None) for row in lines))
            )
            return build_star_table(warehouse, "orders", rules)

        return build_fact

    def test_updates_all_columns_of_matched_rows_without_deleting(
        self, warehouse, build
    ):
        build([make_order(1, 1), make_order(2, 2)], [line(1), line(2)])
        result = build([make_order(1, 5, customer=7)], [line(1, quantity=4), line(3)])
        assert result.rows_matched == 1
        assert_rows_equal(
            warehouse.sql(
                "SELECT ordernumber, day(orderdate), customernumber, totalprices FROM fact_sales"
            ),
            [
                (1, 5, 7, Decimal("10.00")),
                (2, 2, 1, Decimal("2.50")),
                (3, None, None, Decimal("2.50")),
            ],
        )
        assert {
            (f.table_name, f.rule_name) for f in result.findings if f.issue_count
        } == {("fact_sales", "null ordernumber + productcode + customernumber values")}

    def test_unchanged_rows_do_not_trigger_file_rewrites(
        self, warehouse, build, as_if_large
    ):
        build([make_order(1, 1)], [line(1)])
        build([make_order(1, 1), make_order(2, 2)], [line(1), line(2)])
        assert warehouse.star("fact_sales").superseded_files() == []

    def test_incremental_update_applies_new_and_changed_rows_from_both_tables(
        self, warehouse, frame, as_if_large
    ):
        def load_increment(orders, lines):
            warehouse.raw("orders").upsert(frame(ORDERS.ddl, *orders), ORDERS.keys)
            lines_df = frame(ORDERDETAILS.ddl, *((*row, None) for row in lines))
            warehouse.raw("orderdetails").upsert(lines_df, ORDERDETAILS.keys)
            update_fact(warehouse)

        load_increment(
            [make_order(1, 1), make_order(5, 5)], [line(1), line(2), line(5)]
        )
        load_increment([make_order(1, 1, "Held"), make_order(2, 2)], [])
        load_increment([], [line(5, quantity=3), line(6)])
        assert_rows_equal(
            warehouse.sql(
                "SELECT ordernumber, status, quantityordered FROM fact_sales"
            ),
            [(1, "Held", 1), (2, "Open", 1), (5, "Open", 3), (6, None, 1)],
        )

    def test_incremental_update_reprocesses_only_new_and_changed_orders(
        self, warehouse, build, frame, monkeypatch
    ):
        build([make_order(n, 1) for n in range(100)], [line(n) for n in range(100)])
        update_fact(warehouse)
        changes_df = frame(
            ORDERDETAILS.ddl,
            (*line(0, quantity=7), None),
            (*line(50), None),
            (*line(100), None),
        )
        warehouse.raw("orderdetails").upsert(changes_df, ORDERDETAILS.keys)

        captured_dfs = []
        original_sales_rows = star.sales_rows
        monkeypatch.setattr(
            star,
            "sales_rows",
            lambda *dfs: captured_dfs.extend(dfs) or original_sales_rows(*dfs),
        )
        assert update_fact(warehouse).rows_matched == 1
        assert [
            sorted(row.ordernumber for row in df.collect()) for df in captured_dfs
        ] == [[0], [0, 100]]
        assert_rows_equal(
            warehouse.sql("SELECT count(*), sum(quantityordered) FROM fact_sales"),
            [(101, 107)],
        )

    def test_failed_build_leaves_table_unchanged(self, warehouse, build):
        build([make_order(1, 1)], [line(1)])
        rows_before = warehouse.star("fact_sales").read().collect()
        with pytest.raises(PySparkException, match="does not fit"):
            build([make_order(1, 2)], [line(1, 2), line(2, 2, "99999999.99")])
        assert_rows_equal(warehouse.star("fact_sales").read(), rows_before)

    def test_sql_rules_support_zone_qualified_table_names(self, warehouse, build):
        rules = {
            "orders": [
                QualityRule("headers", sql="SELECT COUNT(*) FROM raw_zone.orders;")
            ],
            "fact_sales": [
                QualityRule(
                    "facts",
                    sql="SELECT COUNT(orderNumber) FROM processed_zone.fact_sales",
                )
            ],
        }
        build([make_order(1, 1), make_order(1, 1)], [line(1)], rules)
        report_df = warehouse.read_reports("quality").select("rule_name", "issue_count")
        assert_rows_equal(report_df, [("headers", 2), ("facts", 1)])

    def test_unsupported_table_name_is_rejected(self, warehouse):
        with pytest.raises(ValueError, match="no star table"):
            build_star_table(warehouse, "orderdetails")


class TestRefresh:
    def test_refresh_is_idempotent(self, spark, warehouse, odd_dir):
        first_run = refresh_all(Dataset(spark, odd_dir), warehouse)
        rows_before = {
            name: df.collect() for name, df in warehouse.views().items() if "." in name
        }
        second_run = refresh_all(Dataset(spark, odd_dir), warehouse)

        assert len(first_run.findings) == 19
        assert second_run.findings == first_run.findings
        assert {change.table_name for change in second_run.changes} == {
            *RAW_TABLES,
            *STAR_TABLES,
        }
        assert [change.mark_after for change in second_run.changes] == [
            change.mark_after for change in first_run.changes
        ]
        views_after = warehouse.views()
        for name, rows in rows_before.items():
            assert_rows_equal(views_after[name], rows)

    def test_daily_refresh_with_lookback_rewrites_only_affected_files(
        self, warehouse, source_with, as_if_large
    ):
        def refresh(last_day: int, quantity: int, **options):
            order_numbers = range(20 * last_day)
            lines = [line(n, quantity if n >= 20 * 29 else 1) for n in order_numbers]
            source = source_with(
                *(make_order(n, n // 20 + 1) for n in order_numbers),
                src_orderdetails=lines,
            )
            return {
                change.table_name: change
                for change in refresh_all(source, warehouse, **options).changes
            }

        tables = (
            warehouse.raw("orderdetails"),
            warehouse.star("fact_sales"),
            warehouse.raw("orders"),
        )
        refresh(30, quantity=1)
        files_before = [set(table.current_files()) for table in tables]
        changes = refresh(31, quantity=2, lookback_days=1, changed_only=True)
        assert [len(files) for files in files_before] == [8, 8, 8]
        assert [
            len(files & set(table.current_files()))
            for files, table in zip(files_before, tables)
        ] == [7, 7, 8]
        assert [
            changes[name][1:4] for name in ("orders", "orderdetails", "fact_sales")
        ] == [(600, 20, 620)] * 3
        with duckdb.connect() as conn:
            conn.sql(warehouse.view_script())
            assert conn.sql(
                "SELECT sum(quantityordered) FROM processed_zone.fact_sales"
            ).fetchall() == [(660,)]

    @pytest.mark.parametrize(
        ("content", "reported"),
        [
            (None, [("is readable", None)]),
            (
                """{"raw_zone.orders": [{"rule": "misspelt", "check": "not_nul", "columns": ["status"]}],
                    "daily": [{"rule": "facts", "sql": "SELECT count(*) FROM fact_sales"}]}""",
                [("misspelt", None), ("facts", 1)],
            ),
        ],
    )
    def test_bad_rule_file_is_reported_without_failing_refresh(
        self, warehouse, source_with, tmp_path, content, reported
    ):
        rules_file = SharedPath(warehouse.spark, tmp_path / "rules.json")
        if content:
            rules_file.publish(content.encode())
        refresh_all(
            source_with(make_order(1, 1), src_orderdetails=[line(1)]),
            warehouse,
            read_rules(rules_file),
        )
        assert_rows_equal(
            warehouse.read_reports("quality").select("rule_name", "issue_count"),
            reported,
        )
        assert warehouse.star("fact_sales").count() == 1

    def test_failed_dimension_blocks_fact_but_not_other_dimension(
        self, warehouse, source_with
    ):
        long_name_product = (
            "P1",
            "x" * 71,
            "Trams",
            "1:43",
            "Acme",
            "",
            1,
            Decimal("1.00"),
            Decimal("2.00"),
        )
        customer = (1, *["a"] * 10, None, None)
        source = source_with(
            make_order(1, 1),
            src_orderdetails=[line(1)],
            src_products=[long_name_product],
            src_customers=[customer],
        )
        with pytest.raises(BatchRejected, match="length"):
            refresh_all(source, warehouse)
        assert [warehouse.star(name).count() for name in STAR_TABLES] == [1, 0, 0]

    def test_restarted_refresh_matches_uninterrupted_run(
        self, spark, warehouse, odd_dir, tmp_path
    ):
        refresh_all(Dataset(spark, odd_dir), warehouse)
        fact_df = refresh_restart_after_stop(spark, odd_dir, str(tmp_path / "stopped"))
        restarted_warehouse = Warehouse(spark, str(tmp_path / "stopped"))

        assert_rows_equal(fact_df, warehouse.star("fact_sales").read().collect())
        assert (
            restarted_warehouse.read_reports("loads").filter("rows_matched > 0").count()
            == 0
        )
        for name in ("orders", "orderdetails"):
            assert_rows_equal(
                restarted_warehouse.raw(name).read(),
                warehouse.raw(name).read().collect(),
            )
            assert (
                restarted_warehouse.control.current(name).mark
                == warehouse.control.current(name).mark
            )
