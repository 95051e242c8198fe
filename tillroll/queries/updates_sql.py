"""DuckDB SQL for the expected results of the `updates` queries after all input has been merged."""

from tillroll.queries.shared_sql import (
    REVENUE,
    SALE_COLUMNS,
    WITH_SALES,
    validated_rows_sql,
    curated_fact_sql,
    percent,
    title_case,
)

WITH_UPDATES = f"""{WITH_SALES},
delivered AS (SELECT *, feed_name AS source FROM ({validated_rows_sql("(SELECT DISTINCT * FROM feed_deliveries)")})),
first_deliveries AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, delivery_id) = 1),
streamed AS ({curated_fact_sql("first_deliveries", extra="received_at")}),
latest_deliveries AS (
    SELECT * FROM delivered WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1),
corrected AS (
    {curated_fact_sql("latest_deliveries", extra="delivery_id")}
    UNION ALL SELECT *, NULL FROM fact ANTI JOIN latest_deliveries USING (transaction_id)),
changes AS (
    SELECT DISTINCT product_id, {title_case("product_name")} AS product_name, {title_case("category")} AS category,
           if(isfinite(price), price, NULL) AS price, update_id, changed_at, is_deleted
    FROM product_updates),
updated AS (
    SELECT * EXCLUDE (is_deleted) FROM changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted
    UNION ALL SELECT *, NULL, NULL FROM listed ANTI JOIN changes USING (product_id))"""

_TOTALS_SQL = f"{REVENUE}::DOUBLE AS revenue, count(*) AS orders"

MERGE_DELIVERIES = f"""{WITH_UPDATES}
SELECT * FROM fact UNION ALL SELECT * EXCLUDE (received_at) FROM streamed ANTI JOIN raw USING (transaction_id)"""

UPSERT_CORRECTIONS = f"{WITH_UPDATES} SELECT * FROM corrected"

REFRESH_SUMMARIES_INCREMENTALLY = f"""{WITH_UPDATES}
SELECT year_month, category, city, {_TOTALS_SQL}, sum(quantity) AS units_sold FROM corrected GROUP BY 1, 2, 3"""

_DETAIL_COLUMNS = sorted(
    set(SALE_COLUMNS.split(", ")) - {"transaction_id", "email", "phone"}
)
_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in _DETAIL_COLUMNS
)

CORRECTED_SALES = f"""{WITH_UPDATES}
SELECT n.transaction_id, if(o.transaction_id IS NULL, 'added', 'changed') AS change,
       if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns,
       o.year_month AS old_month, n.year_month AS new_month, o.revenue AS old_revenue, n.revenue AS new_revenue
FROM corrected n LEFT JOIN fact o ON n.transaction_id = o.transaction_id
WHERE changed_columns IS DISTINCT FROM ''"""

RESTATED_MONTHS = f"""
WITH differences AS ({CORRECTED_SALES}),
postings AS (
    SELECT *, old_month AS year_month, -1 AS orders, -old_revenue::DECIMAL(38, 2) AS amount FROM differences
    UNION ALL SELECT *, new_month, 1, new_revenue::DECIMAL(38, 2) FROM differences)
SELECT year_month, sum(orders)::BIGINT AS net_orders, coalesce(sum(amount), 0)::DOUBLE AS net_change,
       coalesce(sum(amount) FILTER (change = 'added'), 0)::DOUBLE AS added,
       coalesce(sum(amount) FILTER (old_month <> new_month), 0)::DOUBLE AS moved,
       coalesce(sum(amount) FILTER (old_month = new_month), 0)::DOUBLE AS corrected
FROM postings WHERE year_month IS NOT NULL GROUP BY 1"""

DELIVERY_DELAYS = f"""{WITH_UPDATES},
delays AS (
    SELECT source, (received_at::DATE - transaction_date::DATE)::INT AS days_late, count(*) AS orders,
           {REVENUE}::DOUBLE AS revenue
    FROM streamed GROUP BY 1, 2)
SELECT *, {percent("sum(orders) OVER (feed ORDER BY days_late)", "sum(orders) OVER feed")} AS arrived_pct
FROM delays WINDOW feed AS (PARTITION BY source)"""

UPSERT_CATALOG = f"{WITH_UPDATES} SELECT * FROM updated"

RESTATE_AFTER_CATALOG_UPDATE = f"""{WITH_UPDATES}
SELECT transaction_id, o.product_id, o.year_month, o.price AS old_price, n.price AS new_price,
       o.product_name AS old_product_name, n.product_name AS new_product_name,
       o.category AS old_category, n.category AS new_category, o.revenue AS old_revenue, n.revenue AS new_revenue
FROM fact o JOIN ({curated_fact_sql("firsts", catalog="updated")}) n USING (transaction_id)
WHERE o.price IS DISTINCT FROM n.price OR o.product_name IS DISTINCT FROM n.product_name
   OR o.category IS DISTINCT FROM n.category"""

CATALOG_HISTORY = f"""{WITH_UPDATES}
SELECT product_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, update_id) AS valid_to,
       product_name, category, price, update_id
FROM (FROM changes UNION ALL BY NAME FROM listed)
QUALIFY is_deleted IS NOT TRUE AND (valid_from = valid_to) IS NOT TRUE"""

STANDARD_PRICE_AS_OF_SALE = f"""{WITH_UPDATES}
SELECT transaction_id, s.product_id, transaction_date, s.price, update_id,
       CASE WHEN update_id IS NULL THEN c.price WHEN NOT is_deleted THEN u.price END AS standard_price,
       s.price - standard_price AS price_difference
FROM streamed s LEFT JOIN listed c ON s.product_id = c.product_id
LEFT JOIN changes u ON s.product_id = u.product_id AND changed_at <= transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, update_id DESC) = 1"""

STREAM_CURATE_TRANSACTIONS = f"{WITH_UPDATES} SELECT * FROM streamed"

STREAM_DAILY_REVENUE = f"""{WITH_UPDATES}
SELECT transaction_date::DATE AS sale_date, purchase_location, {_TOTALS_SQL}, sum(quantity) AS units_sold
FROM streamed GROUP BY 1, 2"""

STREAM_TOP_PRODUCTS = f"""{WITH_UPDATES},
windows AS (
    SELECT window_start, product_id, {_TOTALS_SQL}
    FROM (SELECT *, transaction_date::DATE - unnest(range(7))::INT AS window_start FROM streamed) GROUP BY 1, 2)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY revenue DESC, product_id))::INT AS place,
       product_id, revenue, orders
FROM windows QUALIFY place <= 5"""

STREAM_QUALITY_MONITOR = f"""{WITH_UPDATES}
SELECT feed_name, received_at::DATE AS received_date, count(*) AS deliveries,
       count(*) FILTER (fault = 'missing_key') AS missing_keys, count(*) - count(sold_at) AS invalid_dates,
       count(*) FILTER (quantity <= 0) AS invalid_quantities, count(*) - count(price) AS missing_prices,
       count(*) FILTER (received_at::DATE - sold_at::DATE > 1) AS late_sales
FROM delivered GROUP BY 1, 2"""
