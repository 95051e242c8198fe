"""Test source readers: column name resolution, type casting and row numbering."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from tillroll import schemas
from tillroll.sources.readers import conform_to_schema, load_sources, read_table

CATALOG_HEADER = "product_id,product_name,category,price\n"


def test_columns_are_matched_by_normalized_name_and_cast(spark):
    schema = "`Price ` string, `ROW NO` int, `shelf.no` int, category string, `Product Name` string, product_id double"
    raw_df = make_df(
        spark,
        [
            (" 2.50", 1, 9, "Toys", "Ball", 7.0),
            ("N/A", 2, 9, None, "Kite", float("nan")),
        ],
        schema,
    )
    typed_df = conform_to_schema(raw_df, schemas.CATALOG_SCHEMA)
    assert typed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.CATALOG_SCHEMA
    ]
    assert typed_df.collect() == [
        (1, 7, "Ball", "Toys", 2.5),
        (2, None, "Kite", None, None),
    ]


@pytest.mark.parametrize(
    ("ids", "data_type"),
    [(["7.0", "70", "7.5", "7.0E+09"], "string"), ([7.0, 70.0, 7.5, 1e30], "double")],
)
def test_id_cast_accepts_decimal_point_but_nulls_fractional_values(
    spark, ids, data_type
):
    typed_df = conform_to_schema(
        make_df(spark, zip(ids), f"transaction_id {data_type}"), schemas.SALE_SCHEMA[:1]
    )
    assert [row.transaction_id for row in typed_df.collect()] == [7, 70, None, None]


def test_rejects_columns_with_same_normalized_name(spark):
    with pytest.raises(ValueError, match="'Product Name' and 'product_name'"):
        conform_to_schema(
            make_df(spark, [], "`Product Name` string, product_name string"),
            schemas.CATALOG_SCHEMA,
        )


def test_rejects_duplicate_columns_in_csv_header(spark, tmp_path):
    (tmp_path / "list.csv").write_text("product_id,product_name,category,price,Price\n")
    with pytest.raises(ValueError, match="'price' and 'Price'"):
        read_table(spark, str(tmp_path), schemas.CATALOG_SCHEMA, "csv")


def test_only_optional_columns_may_be_missing(spark):
    feed_df = spark.createDataFrame([], schemas.FEED_SCHEMA)
    assert (
        conform_to_schema(
            feed_df.drop(*schemas.OPTIONAL_COLUMNS), schemas.FEED_SCHEMA
        ).columns
        == schemas.FEED_SCHEMA.names
    )
    with pytest.raises(ValueError, match="quantity"):
        conform_to_schema(feed_df.drop("quantity"), schemas.FEED_SCHEMA)


@pytest.mark.parametrize(
    ("value", "data_type", "text"),
    [
        (date(2024, 3, 5), "date", "2024-03-05"),
        (datetime(2024, 3, 5, 9, 8, 7, 600), "timestamp_ntz", "2024-03-05 09:08:07"),
    ],
)
def test_dates_and_timestamps_are_formatted_as_parseable_strings(
    spark, value, data_type, text
):
    typed_df = make_df(spark, [(value,)], f"transaction_date {data_type}")
    assert conform_to_schema(typed_df, schemas.SALE_SCHEMA[9:10]).collect() == [(text,)]


def test_csv_rows_are_numbered_in_file_order_across_splits(spark, tmp_path):
    for name, ids in (("b.csv", range(501, 2001)), ("a.csv", range(1, 501))):
        (tmp_path / name).write_text(
            CATALOG_HEADER + "".join(f'{n},"Pen, ""{n}""",Toys,1\n' for n in ids)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    rows = read_table(session, str(tmp_path), schemas.CATALOG_SCHEMA, "csv").collect()
    assert sorted(rows) == [(n, n, f'Pen, "{n}"', "Toys", 1.0) for n in range(1, 2001)]


def test_reader_options_support_custom_delimiter_and_multiline_fields(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        CATALOG_HEADER.replace(",", ";") + '1;"Pen\nblue";Toys;2\n2;Ink;Toys;3\n'
    )
    rows = read_table(
        spark,
        str(tmp_path),
        schemas.CATALOG_SCHEMA,
        "csv",
        {"sep": ";", "multiLine": "true"},
    ).collect()
    assert sorted(rows) == [
        (1, 1, "Pen\nblue", "Toys", 2.0),
        (2, 2, "Ink", "Toys", 3.0),
    ]


def test_parquet_rows_are_numbered_in_file_order(spark, tmp_path):
    for name, ids in (("b", range(31, 101)), ("a", range(1, 31))):
        rows = [
            {"product_id": n, "product_name": "Pen", "category": "Toys", "price": 1.0}
            for n in ids
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet", row_group_size=16
        )
    rows = (
        read_table(spark, str(tmp_path), schemas.CATALOG_SCHEMA)
        .select("row_no", "product_id")
        .collect()
    )
    assert sorted(rows) == [(n, n) for n in range(1, 101)]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CATALOG_HEADER + "1,Pen,Toys,2\n")
    (tmp_path / "b.csv").write_text(
        "price,product_name,category,product_id\n2,Pen,Toys,1\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(spark, str(tmp_path), schemas.CATALOG_SCHEMA, "csv").collect()


@pytest.mark.parametrize(
    "line",
    ["2,Ink", '2,"Ink\nblue",Toys,3', "2,Ink,Toys,3,4"],
    ids=["cut", "line break", "long"],
)
def test_rejects_malformed_csv_record_despite_column_pruning(spark, tmp_path, line):
    (tmp_path / "list.csv").write_text(
        f"row_no,{CATALOG_HEADER}1,1,Pen,Toys,2\n2,{line}\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_table(spark, str(tmp_path), schemas.CATALOG_SCHEMA, "csv").select(
            "product_id"
        ).collect()


def test_parquet_column_name_variants_are_allowed_across_files_but_not_within_a_file(
    spark, tmp_path
):
    def write_parquet(name: str, id_columns: dict) -> None:
        row = id_columns | {"product_name": "Pen", "category": "Toys", "price": 1.0}
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / f"{name}.parquet")

    for name, id_columns in {
        "a": {"product_id": 1},
        "b": {"Product ID": "2"},
        "c": {"PRODUCT_ID": 3},
    }.items():
        write_parquet(name, id_columns)
    rows = (
        read_table(spark, str(tmp_path), schemas.CATALOG_SCHEMA)
        .select("row_no", "product_id")
        .collect()
    )
    assert sorted(rows) == [(1, 1), (2, 2), (3, 3)]

    write_parquet("d", {"product_id": 4, "Product ID": "5"})
    with pytest.raises(Exception, match=r"all mean 'product_id' in \S*d.parquet"):
        read_table(spark, str(tmp_path), schemas.CATALOG_SCHEMA).collect()


def test_rejects_unsupported_formats_and_missing_feeds(spark):
    with pytest.raises(ValueError, match="xlsx"):
        load_sources(spark, {"shop": "shop.xlsx"}, "list.xlsx", "xlsx")
    with pytest.raises(ValueError, match="at least one feed"):
        load_sources(spark, {}, "list.parquet")
