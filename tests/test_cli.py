from datetime import datetime
from decimal import Decimal

import pytest

from orderloom import cli
from tests.support import collect_sorted_rows


def run(spark, command, *paths):
    return cli.main(command.format(*paths).split(), spark)


@pytest.mark.parametrize("kind", ["report", "job", "stream"])
def test_help_lists_all_subcommands(kind, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([kind, "--help"])
    subcommands = {"report": cli.REPORTS, "job": cli.JOBS, "stream": cli.STREAMS}[kind]
    help_text = capsys.readouterr().out
    assert all(function.__name__ in help_text for function in subcommands)


def test_options_are_parsed_using_parameter_types():
    command = "job publish_prices --warehouse w --run-id night --rate 0.035 --at 2026-04-01T06:00"
    args = cli.build_parser().parse_args(command.split())
    assert (args.rate, args.at, args.user) == (
        Decimal("0.035"),
        datetime(2026, 4, 1, 6),
        None,
    )


def test_report_exports_to_csv(spark, make_tables, tmp_path):
    tables = make_tables(
        customers=[(1,)],
        sales_orders=[(1, 1)],
        order_lines=[(1, 1, 4, "AAA", 6), (1, 1, 4, "HSK")],
    )
    command = (
        "report full_range_buyers --data {} --makers AAA BBB --out {} --format csv"
    )
    assert run(spark, command, tables.folder, tmp_path / "out") == 0
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        output_file.read_text()
        == "customer_num,lname,manu_code,stock_num,units\n1,,AAA,4,6\n"
    )


def test_job_and_stream_read_feeds_from_separate_directories(
    spark, make_tables, make_warehouse, capsys
):
    warehouse = make_warehouse(customers=[(1,)])
    batch_feeds = make_tables(customer_changes=[(1, 2, "Monday")])
    stream_feeds = make_tables(customer_changes=[(1, 2, "Monday"), (2, 1, "Tuesday")])
    job_command = "job apply_customer_changes --warehouse {} --data {} --feeds {}"
    assert (
        run(spark, job_command, warehouse.root, warehouse.folder, batch_feeds.folder)
        == 0
    )
    stream_command = "stream stream_customer_changes --warehouse {} --feeds {}"
    assert run(spark, stream_command, warehouse.root, stream_feeds.folder) == 0

    audit_rows = collect_sorted_rows(
        warehouse.latest()["customer_audit"], "audit_id", "lname"
    )
    assert audit_rows == [(1, "Monday"), (2, "Tuesday")]
    assert run(spark, "table customers --warehouse {}", warehouse.root) == 0
    assert "Tuesday" in capsys.readouterr().out


def test_sql_can_query_source_imported_and_empty_log_tables(
    spark, make_warehouse, tmp_path
):
    warehouse = make_warehouse(products=[(1, "aaa "), (2, "AAA"), (3, "BBB")])
    (tmp_path / "manufacturers.json").write_text(
        '{"manu_code": "Aaa", "manu_name": " Oar Co "}'
    )
    job_command = "job import_tables --warehouse {} --data {} --feeds {} --feeds-format json --names {}"
    assert (
        run(
            spark,
            job_command,
            warehouse.root,
            warehouse.folder,
            tmp_path,
            "manufacturers",
        )
        == 0
    )

    query = """SELECT manu_name, count(*) AS listed,
                      (SELECT count(*) FROM customer_audit) AS audited
               FROM products JOIN manufacturers USING (manu_code) GROUP BY manu_name"""
    options = [
        "--warehouse",
        warehouse.root,
        "--out",
        str(tmp_path / "out"),
        "--format",
        "csv",
    ]
    assert cli.main(["sql", query, *options], spark.newSession()) == 0
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text() == "manu_name,listed,audited\n Oar Co ,2,0\n"


def test_validation_error_fails_job_and_reports_customer(spark, make_warehouse, capsys):
    warehouse = make_warehouse(customers=[(42, "x" * 16)])
    command = "job segment_customers --warehouse {} --data {}"
    assert run(spark, command, warehouse.root, warehouse.folder) == 1
    assert "customer 42   : fname_too_wide" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("table x --data {}", "UnknownTable: x"),
        ("table products --data {}", "PATH_NOT_FOUND"),
    ],
)
def test_missing_table_fails_with_error_message(
    spark, tmp_path, capsys, command, complaint
):
    assert run(spark, command, tmp_path) == 1
    assert complaint in capsys.readouterr().err
