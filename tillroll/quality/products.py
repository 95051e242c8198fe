"""Consistency checks between the catalog and the product details on sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_date,
    translate,
)

from tillroll.functions.numbers import exact_total, total
from tillroll.operators.catalog import PRODUCT_LABELS
from tillroll.operators.cleaning import standardize_text
from tillroll.operators.components import connected_components
from tillroll.operators.lookup import lookup
from tillroll.operators.near_text import match_nearest_name, find_one_edit_links
from tillroll.reports.totals import Sales, aggregate_measures
from tillroll.sources.scratch import materialize


def audit_catalog(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the entries, versions and orders per product id in the manually maintained catalog.

    Also flags missing or invalid fields in each product's latest entry.
    """
    versions = (
        standardize_text(products, PRODUCT_LABELS)
        .groupBy("product_id", *PRODUCT_LABELS, "price")
        .agg(count("*").alias("entries"), F.max("row_no").alias("row_no"))
    )
    per_product = versions.groupBy("product_id").agg(
        F.sum("entries").alias("entries"),
        count("*").alias("versions"),
        max_by(isnull("product_name"), "row_no").alias("missing_name"),
        max_by(isnull("category"), "row_no").alias("missing_category"),
        max_by(isnull("price") | (col("price") <= 0), "row_no").alias("bad_price"),
    )
    return per_product.join(
        _count_orders(fact, "product_id"), "product_id", "left"
    ).fillna({"orders": 0})


def find_orphan_products(sales: DataFrame) -> DataFrame:
    """Return the orders, revenue and date range per product id not in the catalog. Expects `join_catalog` output."""
    return (
        sales.filter("NOT in_catalog")
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            count_if(isnull("revenue")).alias("unpriced_orders"),
            exact_total("revenue").alias("revenue"),
            to_date(F.min("transaction_date")).alias("first_date"),
            to_date(F.max("transaction_date")).alias("last_date"),
        )
    )


def count_orphan_products(sales: Sales, catalog: DataFrame) -> DataFrame:
    """Return one row with the number of sold product ids missing from the catalog and their total order count."""
    orphans = _count_orders(sales, "product_id").join(
        catalog, "product_id", "left_anti"
    )
    return orphans.agg(count("*").alias("products"), total("orders").alias("orders"))


def match_orphan_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fuzzy-match each orphan (product id, name) pair to the catalog product with the closest name.

    Expects `join_catalog` output. The maximum edit distance is two, ignoring case. Ties go to the smallest id.
    """
    orphans = _count_orders(
        sales.filter("NOT in_catalog"), "product_id", "product_name"
    )
    matched = match_nearest_name(orphans, catalog, "product_name", "product_id")
    return matched.filter("product_name IS NOT NULL").withColumnRenamed(
        "match", "matched_product_id"
    )


def cluster_product_names(fact: DataFrame) -> DataFrame:
    """Cluster product name variants, using the spelling with the most orders as each cluster's canonical name.

    Two names are linked if their edit distance is at most one, ignoring case, spaces and hyphens. Links are
    transitive.
    """
    # Materialize before use: the generated ids are nondeterministic and could change on recomputation.
    nodes = materialize(
        _count_orders(fact, "product_name").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    names = nodes.filter("product_name IS NOT NULL")
    roots = connected_components(_link_name_variants(names))

    members = names.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        min_by("product_name", struct(-col("orders"), "product_name")).alias(
            "standard_name"
        ),
        count("*").alias("spellings"),
        F.sum("orders").alias("cluster_orders"),
    )
    return lookup(members, clusters, "root", spread_by="node", key_source=roots).select(
        "product_name", "orders", "standard_name", "spellings", "cluster_orders"
    )


def _link_name_variants(names: DataFrame) -> DataFrame:
    """Link each name to the smallest id with the same normalized form, then link forms that are one edit apart."""
    normalized = names.select(
        "node", translate(lower("product_name"), " -", "").alias("text")
    )
    distinct_forms = normalized.groupBy("text").agg(F.min("node").alias("neighbour"))
    exact_edges = lookup(normalized, distinct_forms, "text", spread_by="node").select(
        "node", "neighbour"
    )
    return exact_edges.unionByName(
        find_one_edit_links(distinct_forms.withColumnRenamed("neighbour", "node"))
    )


def _count_orders(sales: Sales, *keys: str) -> DataFrame:
    return aggregate_measures(sales, *keys, measures=["orders"])
