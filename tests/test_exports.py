"""Test that tables round-trip through every export format. All text values are synthetic."""

import pytest

from orderloom import Warehouse
from orderloom.jobs.loading import import_tables
from orderloom.sources.exports import FORMATS, ExportedTables, export
from orderloom.sources.tables import SchemaMismatch
from orderloom.streaming.feeds import stream_customer_changes
from tests.support import feed, make_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " both ",
    "a,b",
    'say "hi"',
    '""',
    "back\\",
    "\\N",
    "null",
    "#1",
]
EDGE_CASE_TEXTS += [
    "two\nlines",
    "two\r\nlines",
    "end\r",
    "tab\t",
    "Zoë 🙂",
    "z" * 5000,
]
CHANGES_HEADER = "seq,customer_num,lname,fname,company\n"


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    rows = [
        (2**62 + i, None, text, "2024-03-31 02:30:00.000001", text, "-0.05", None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    history_df = feed(spark, "price_history", [*rows, ()])
    export(history_df, f"{tmp_path}/price_history.{file_format}", file_format)
    exported = ExportedTables(spark, tmp_path, file_format)
    assert collect_sorted_rows(
        exported.verified("price_history")
    ) == collect_sorted_rows(history_df)
    assert collect_sorted_rows(exported["customer_audit"]) == []


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("stock_num,description\n1,oar\ntwo,net\n", "MALFORMED_RECORD"),
        ("description,stock_num\n1,2\n", "header does not conform"),
    ],
)
def test_malformed_csv_aborts_entire_import(spark, tmp_path, text, complaint):
    (tmp_path / "product_types.csv").write_text(text)
    (tmp_path / "manufacturers.csv").write_text(
        "manu_code,manu_name,lead_time\naaa ,,3\n"
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    exported = ExportedTables(spark, tmp_path, "csv")
    with pytest.raises(Exception, match=complaint):
        import_tables(warehouse, exported, ["manufacturers", "product_types"])
    assert warehouse.latest().version == 0

    import_tables(warehouse, exported, ["manufacturers"])
    assert collect_sorted_rows(warehouse.stored("manufacturers")) == [("AAA", None, 3)]


def test_csv_export_rejects_nul_string_that_would_read_as_null(spark, tmp_path):
    with pytest.raises(Exception, match="CSV cannot hold the NUL in description"):
        export(
            feed(spark, "product_types", [(1, "\0")]),
            f"{tmp_path}/product_types.csv",
            "csv",
        )


def test_csv_reader_strips_crlf_line_endings(spark, tmp_path):
    (tmp_path / "product_types.csv").write_bytes(
        b"stock_num,description\r\n1,oar\r\n2,\r\n"
    )
    exported = ExportedTables(spark, tmp_path, "csv")
    assert collect_sorted_rows(exported["product_types"]) == [(1, "oar"), (2, None)]


def test_orc_type_mismatch_raises_schema_error(spark, tmp_path):
    export(
        make_df(spark, [("1",)], history_id="string"),
        f"{tmp_path}/history_deletes.orc",
        "orc",
    )
    with pytest.raises(
        SchemaMismatch, match="history_id should be bigint but is string"
    ):
        ExportedTables(spark, tmp_path, "orc").verified("history_deletes")


def test_streams_customer_changes_from_csv_files(spark, make_warehouse, tmp_path):
    warehouse = make_warehouse()
    input_dir = tmp_path / "customer_changes.csv"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(CHANGES_HEADER + '2,7,"Last, Jr","",\n')
    (input_dir / "second.csv").write_text(CHANGES_HEADER + "1,7,Early,,\n")
    stream_df = ExportedTables(spark, tmp_path, "csv").stream("customer_changes")
    stream_customer_changes(warehouse, stream_df).awaitTermination()
    names = collect_sorted_rows(
        warehouse.latest()["customers"], "lname", "fname", "company"
    )
    assert names == [("Last, Jr", "", None)]
