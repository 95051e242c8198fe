"""Star schema for the dashboard: the fact table with date, product, customer and city dimensions.

Every sale matches exactly one row in each dimension, even if its product is unknown or its city is missing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    make_date,
    sequence,
    to_date,
)

from tillroll.functions.columns import explode_records, alias_columns
from tillroll.functions.dates import calendar_columns
from tillroll.operators.catalog import current_catalog
from tillroll.operators.dedup import dedup_keep_last
from tillroll.operators.feeds import stack
from tillroll.plans.refresh import fact_table
from tillroll.quality.validation import ValidationError, count_unmasked_contacts
from tillroll.reports.regions import get_latest_city_regions
from tillroll.reports.totals import build_rollup_aggregates, aggregate_measures
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import commit_tables, stage_tables


def publish_star_schema(
    sales: DataFrame, products: DataFrame, city_regions: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the fact table, ``dim_date``, ``dim_product``, ``dim_customer`` and ``dim_city`` as one unit.

    The staged tables are validated before the commit. Returns each ``member`` of each ``dimension`` with its
    ``label``, ``parent``, order count and revenue.
    """
    spark = sales.sparkSession
    table = fact_table(spark, output_dir)
    staged_fact = table.stage(sales)
    fact = table.read(staged_fact)
    staged_dims = stage_tables(
        spark, build_dimensions(fact, products, city_regions), output_dir
    )
    members = materialize(
        _count_dimension_members(
            fact, {dim.name: dim.read(commit) for dim, commit in staged_dims.items()}
        )
    )

    if invalid := members.filter("rows <> 1").first():
        raise ValidationError(
            f"The {invalid.dimension} dimension has {invalid.rows} rows for {invalid.member!r}"
        )
    if any(unmasked := count_unmasked_contacts(fact).first()):
        raise ValidationError(f"The fact has readable contacts: {unmasked}")
    commit_tables({table: staged_fact} | staged_dims)
    return members.drop("rows")


def build_dimensions(
    fact: DataFrame, products: DataFrame, city_regions: DataFrame
) -> dict[str, DataFrame]:
    """Build the date, product, customer and city dimensions.

    They cover every day of each year with sales, all listed or sold products, and the customers and cities in the
    fact table. Each customer's name comes from their latest sale.
    """
    first_day, last_day = (
        make_date("year", lit(month), lit(day)) for month, day in ((1, 1), (12, 31))
    )
    days = (
        fact.select("year")
        .distinct()
        .select(explode(sequence(first_day, last_day)).alias("date"))
    )
    customer_sales = fact.select(
        "customer_id", "customer_name", "transaction_date", "transaction_id"
    )
    latest_sales = dedup_keep_last(
        customer_sales, "customer_id", ["transaction_date", "transaction_id"]
    )
    return {
        "dim_date": days.withColumns(calendar_columns("date")),
        "dim_product": current_catalog(products).join(
            fact.select("product_id").distinct(), "product_id", "full"
        ),
        "dim_customer": latest_sales.select("customer_id", "customer_name"),
        "dim_city": fact.select("city")
        .distinct()
        .join(get_latest_city_regions(city_regions), "city", "left"),
    }


def _count_dimension_members(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the dimension row count (``rows``) and sales totals for each key in the fact table or a dimension."""

    def select_members(
        name: str, key_col: str, label_col: str, parent: Column
    ) -> DataFrame:
        columns = {
            "dimension": lit(name),
            "member": col(key_col).cast("string"),
            "label": col(label_col),
        }
        return dimensions[f"dim_{name}"].select(
            *alias_columns(columns | {"parent": parent, "is_row": lit(True)})
        )

    keys = {
        "date": to_date("transaction_date"),
        "product": col("product_id"),
        "customer": col("customer_id"),
        "city": col("city"),
    }
    foreign_keys = explode_records(
        {"dimension": name, "member": key.cast("string")} for name, key in keys.items()
    )
    member_dfs = [
        aggregate_measures(
            fact.select("revenue", foreign_keys),
            "dimension",
            "member",
            measures=["orders", "revenue"],
        ),
        select_members("date", "date", "month_name", concat_ws("-", "year", "quarter")),
        select_members("product", "product_id", "product_name", col("category")),
        select_members("customer", "customer_id", "customer_name", lit(None)),
        select_members("city", "city", "city", col("region_name")),
    ]
    attribute_aggs = [F.max(name).alias(name) for name in ("label", "parent")]
    by_member = stack(member_dfs).groupBy("dimension", "member")
    return by_member.agg(
        *attribute_aggs,
        *build_rollup_aggregates("orders", "revenue"),
        count("is_row").alias("rows"),
    )
