"""Tests for ingesting CSV folders with schema drift in the headers. The malformed lines are synthetic."""

import pytest

from tests.builders import product, table
from tillroll import schemas
from tillroll.plans import exports
from tillroll.plans.refresh import FACT_TABLE
from tillroll.sources.csv_exports import read_export_folder
from tillroll.sources.tables import reload_table

HEADER = "transaction_id,customer_id,product_id,transaction_date,price"
HEADER_WITH_BOM = (
    chr(0xFEFF)
    + "Price,Till No,Transaction Date, PRODUCT ID ,Customer Id,Transaction Id"
)
FILES = {
    "a shop+1.csv": [
        HEADER,
        "1,11,104,1/3/2024,N/A",
        "",
        '2,11,104,"cut off',
        "3,11,104,never,5",
        "4,11",
    ],
    "b.CSV": [
        HEADER_WITH_BOM,
        "7,9,1/3/2024,104,11,1",
        HEADER_WITH_BOM,
        "8,9,1/3/2024,104,11,2",
        "9,9,1/3/2024,104,11,3",
    ],
    "c.csv": [HEADER + ",Price", "5,11,104,1/3/2024,1,2"],
    "d.csv": [HEADER],
    "notes.txt": ["not a feed"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("exports")
    for name, lines in FILES.items():
        (path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    return str(path)


def test_every_line_is_parsed_or_quarantined_with_reason(spark, folder, tmp_path):
    exports.ingest_exports(spark, folder, str(tmp_path))
    parsed_df = reload_table(spark, str(tmp_path), exports.RAW_TABLE)
    assert sorted(
        parsed_df.select(
            "file_name", "line_no", "transaction_id", "price", "city"
        ).collect()
    ) == [
        ("a shop+1.csv", 2, 1, None, None),
        ("a shop+1.csv", 5, 3, 5.0, None),
        ("b.CSV", 2, 1, 7.0, None),
        ("b.CSV", 4, 2, 8.0, None),
        ("b.CSV", 5, 3, 9.0, None),
    ]
    quarantine_df = reload_table(spark, str(tmp_path), exports.QUARANTINE_TABLE)
    assert sorted(quarantine_df.drop("line_text").collect()) == [
        ("a shop+1.csv", 3, "skipped", "the line is blank"),
        ("a shop+1.csv", 4, "malformed", "the line has broken quotes"),
        ("a shop+1.csv", 6, "malformed", "the line has too few fields"),
        ("b.CSV", 3, "skipped", "the line repeats the header"),
        ("c.csv", 2, "bad_header", "the header names a column twice"),
    ]


def test_deduplication_follows_file_name_order_and_ignores_malformed_lines(
    spark, folder, tmp_path
):
    products = table(
        spark, [product(104, "pen", "stationery", 2.5)], schemas.CATALOG_SCHEMA
    )
    output_tables = exports.curate_exports(spark, folder, products, str(tmp_path))
    fact = output_tables[FACT_TABLE]
    assert fact.columns == schemas.FACT_SCHEMA.names
    assert sorted(
        fact.select(
            "transaction_id", "source", "product_name", "revenue", "phone_masked"
        ).collect()
    ) == [
        (1, "a shop+1.csv", "Pen", 2.5, "**********"),
        (2, "b.CSV", "Pen", 8.0, "**********"),
    ]
    assert sorted(output_tables[exports.FILE_REPORT_TABLE].collect()) == [
        ("a shop+1.csv", 5, 1, 2, 1, 1),
        ("b.CSV", 4, 1, 0, 2, 1),
        ("c.csv", 1, 0, 1, 0, 0),
        ("d.csv", 0, 0, 0, 0, 0),
    ]


def test_line_numbers_are_preserved_when_file_spans_multiple_partitions(
    spark, tmp_path
):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines = read_export_folder(session, str(tmp_path)).collect()
    assert sorted(lines) == [
        (name, n, str(n)) for name in ("a.csv", "b.csv") for n in range(1, 3001)
    ]
