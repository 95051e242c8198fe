"""Product catalog preparation and sales enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, max_by, when

from tillroll.functions.columns import is_distinct_from, alias_columns
from tillroll.functions.text import is_blank
from tillroll.operators.cleaning import standardize_text
from tillroll.operators.lookup import lookup
from tillroll.operators.running import as_of_join

PRODUCT_LABELS = ("product_name", "category")

# Maps each sales column that the catalog can fill to the corresponding column added by `join_catalog`.
CATALOG_COLUMN_MAP = {
    "price": "standard_price",
    "product_name": "catalog_name",
    "category": "catalog_category",
}

# Sort key that orders catalog updates by when they took effect.
UPDATE_ORDER = ("changed_at", "update_id")


def current_catalog(products: DataFrame) -> DataFrame:
    """Return the cleaned last row per product id from the manually maintained catalog, preserving null values."""
    last_values = {name: max_by(name, "row_no") for name in (*PRODUCT_LABELS, "price")}
    entries = (
        products.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*alias_columns(last_values))
    )
    return standardize_text(entries, PRODUCT_LABELS)


def needs_catalog_lookup() -> Column:
    """Return a predicate matching raw rows with a missing value in any `CATALOG_COLUMN_MAP` column."""
    return isnull("price") | is_blank("product_name") | is_blank("category")


def join_catalog(
    sales: DataFrame, catalog: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Left join sales to a `current_catalog` result, adding ``in_catalog`` and the `CATALOG_COLUMN_MAP` columns.

    ``key_source`` is passed through to `lookup`.
    """
    catalog_cols = [
        col(sales_col).alias(catalog_col)
        for sales_col, catalog_col in CATALOG_COLUMN_MAP.items()
    ]
    entries = catalog.select("product_id", *catalog_cols, lit(True).alias("in_catalog"))
    joined = lookup(
        sales, entries, "product_id", spread_by="transaction_id", key_source=key_source
    )
    return joined.fillna({"in_catalog": False})


def fill_price(sales: DataFrame) -> DataFrame:
    """After `join_catalog`, fill null prices with the list price. Zero and negative prices are unchanged."""
    return sales.withColumn("price", coalesce("price", "standard_price"))


def enrich_products(sales: DataFrame, prefer_catalog: bool = False) -> DataFrame:
    """After `join_catalog`, fill missing names and categories. With ``prefer_catalog``, also override existing ones."""

    def coalesce_label(sales_col: str) -> Column:
        catalog_col = CATALOG_COLUMN_MAP[sales_col]
        return (
            coalesce(catalog_col, sales_col)
            if prefer_catalog
            else coalesce(sales_col, catalog_col)
        )

    return sales.withColumns({name: coalesce_label(name) for name in PRODUCT_LABELS})


def conform_products(sales: DataFrame) -> DataFrame:
    """After `join_catalog`, conform each sale's name and category to the catalog and flag changed values."""

    def is_overridden(sales_col: str) -> Column:
        return isnotnull(CATALOG_COLUMN_MAP[sales_col]) & is_distinct_from(
            CATALOG_COLUMN_MAP[sales_col], sales_col
        )

    flags = {
        "name_changed": is_overridden("product_name"),
        "category_changed": is_overridden("category"),
    }
    conformed = enrich_products(sales.withColumns(flags), prefer_catalog=True)
    return conformed.select(
        "transaction_id", "product_id", *PRODUCT_LABELS, "in_catalog", *flags
    )


def attach_standard_price(sales: DataFrame) -> DataFrame:
    """After `join_catalog`, compare the price charged, before discount, with the list price."""
    difference = col("price") - col("standard_price")
    return sales.select(
        "transaction_id", "product_id", "price", "quantity", "standard_price"
    ).withColumns(
        {
            "price_difference": difference,
            "value_difference": difference * col("quantity"),
        }
    )


def standard_price_as_of_sale(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """After `join_catalog`, compare each sale's price with the list price as of the transaction time.

    Uses the product's latest update at or before the sale (null after a deletion), falling back to the
    catalog price if there is no such update.
    """
    prices = updates.select(
        "product_id",
        *UPDATE_ORDER,
        when(~col("is_deleted"), col("price")).alias("price"),
    )
    columns = ("transaction_id", "product_id", "transaction_date", "price")
    joined = as_of_join(
        sales.select(*columns, "standard_price"),
        prices,
        "product_id",
        "transaction_date",
        UPDATE_ORDER,
    )
    list_price = when(isnull("in_force"), col("standard_price")).otherwise(
        col("in_force.price")
    )
    return joined.select(
        *columns,
        "in_force.update_id",
        list_price.alias("standard_price"),
        (col("price") - list_price).alias("price_difference"),
    )
