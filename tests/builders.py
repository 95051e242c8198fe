"""Builders for small test tables. All names and contact details in the tests are synthetic."""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.plans.curation import curate
from tillroll.sources.readers import conform_to_schema
from tillroll.sources.scratch import materialize

TABLE_SCHEMAS = {
    "retail_data1": schemas.FEED_SCHEMA,
    "retail_data2": StructType(schemas.FEED_SCHEMA.fields[::-1]),
    "product_details": schemas.CATALOG_SCHEMA,
    "city_regions": schemas.CITY_REGIONS_SCHEMA,
    "feed_deliveries": schemas.DELIVERIES_SCHEMA,
    "product_updates": schemas.CATALOG_UPDATES_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
}


def sale(transaction_id: int | None, **changes: object) -> dict:
    """Build a valid raw sale record for one pen, with column overrides from ``changes``."""
    return {
        "transaction_id": transaction_id,
        "customer_id": 11,
        "customer_name": "Ada Example",
        "product_id": 104,
        "price": 10.0,
        "product_name": "Pen",
        "category": "Stationery",
        "purchase_location": "online",
        "city": "Pune",
        "transaction_date": "01/03/2024",
        "quantity": 1.0,
        "payment_method": "upi",
        "discount": 0.0,
        "payment_status": "paid",
        "email": "ada@mail.example",
        "phone": "0012345678",
    } | changes


def make_delivery(
    delivery_id: int, day: int, transaction_id: int | None, **changes: object
) -> dict:
    """Build a delivery record for a `sale` received on the given day of January 2025."""
    metadata = {
        "delivery_id": delivery_id,
        "received_at": datetime(2025, 1, day),
        "feed_name": "shop",
    }
    return metadata | sale(transaction_id, **changes)


def product(
    product_id: int | None, name: str | None, category: str | None, price: float | None
) -> dict:
    return {
        "product_id": product_id,
        "product_name": name,
        "category": category,
        "price": price,
    }


def add_row_numbers(rows: Iterable[dict]) -> list[dict]:
    return [{"row_no": row_no} | row for row_no, row in enumerate(rows, start=1)]


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.FEED_SCHEMA
) -> DataFrame:
    """Build a source DataFrame as the readers would return it, with rows numbered in input order."""
    return conform_to_schema(
        spark.createDataFrame(to_arrow_table(add_row_numbers(rows), schema), schema),
        schema,
    )


def make_fact(
    spark: SparkSession, sales: Iterable[dict], products: Iterable[dict] = ()
) -> DataFrame:
    """Build and materialize the fact table for a single feed."""
    return materialize(
        curate(
            {"shop": table(spark, sales)},
            table(spark, products, schemas.CATALOG_SCHEMA),
        )
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Tuples under column definitions such as ``'id bigint, name string'``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        to_arrow_table((dict(zip(schema.names, row)) for row in rows), schema), schema
    )


def evaluate_rule(
    spark: SparkSession, rule: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = make_df(spark, enumerate(values), f"position int, value {data_type}")
    return [result for _, result in sorted(df.select("position", rule).collect())]


def write_source_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(add_row_numbers(tables.get(name, ())), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit; previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the records an action reads from files, using Spark's stage input metrics."""
    context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .toList()
        )
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    previous_stages = get_input_records_by_stage()
    action()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id not in previous_stages
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle exchange in the plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]
