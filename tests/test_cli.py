import pyarrow.parquet as pq

from starwharf.cli import main
from tests.support import fetch_one_row


def test_extract_load_build_and_query(spark, odd_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    for table in ("orders", "orderdetails"):
        assert (
            main(
                [
                    "extract",
                    table,
                    "incremental",
                    "--source",
                    odd_dir,
                    "--until",
                    "2024-06-30",
                    *warehouse_args,
                ]
            )
            == 0
        )
        assert main(["load", table, *warehouse_args]) == 0
    assert main(["build", "orders", *warehouse_args]) == 0
    assert main(["compact", "fact_sales", *warehouse_args]) == 0
    assert main(["build", "orders", "--changed-only", *warehouse_args]) == 0
    assert main(["marks", *warehouse_args]) == 0
    assert main(["preview", "orders", *warehouse_args]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT concat('newest ', max(orderdate)) FROM processed_zone.fact_sales",
                *warehouse_args,
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "rows_landed" in output
    assert '"ordernumber","orderdate"' in output
    assert "newest 2024-06-30" in output


def test_run_writes_report_as_parquet(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "stock_cover",
                "--data",
                odd_dir,
                "--result",
                str(tmp_path / "stock"),
            ]
        )
        == 0
    )
    (product_count,) = fetch_one_row(odd_dir, "SELECT count(*) FROM src_products")
    assert pq.read_table(tmp_path / "stock").num_rows == product_count


def test_invalid_commands_log_error_and_return_exit_code_1(
    spark, odd_dir, tmp_path, caplog
):
    assert (
        main(
            [
                "extract",
                "customers",
                "incremental",
                "--source",
                odd_dir,
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert main(["run", "no_such_job", "--data", odd_dir]) == 1
    assert (
        main(["sql", "SELECT nothing FROM fact_sales", "--warehouse", str(tmp_path)])
        == 1
    )
    assert "has no load column" in caplog.text


def test_catalog_lists_jobs(capsys):
    assert main(["catalog"]) == 0
    assert "refresh_warehouse " in capsys.readouterr().out
