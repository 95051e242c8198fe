"""DuckDB SQL equivalents of the queries in `cleaning`."""

from tillroll.queries.shared_sql import SALE_COLUMNS, WITH_SALES, title_case

DEDUP_EXACT_ROWS = f"""{WITH_SALES}
SELECT source, min(row_no) AS row_no, count(*) AS copies, {SALE_COLUMNS} FROM raw GROUP BY ALL"""

DEDUP_TRANSACTIONS = f"""{WITH_SALES}
SELECT source, row_no, count(*) OVER (PARTITION BY transaction_id) AS copies, {SALE_COLUMNS}
FROM raw QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source, row_no) = 1"""

REPAIR_MISSING_VALUES = f"""{WITH_SALES}
SELECT transaction_id, product_id, coalesce(r.price, c.price) AS price,
       CASE WHEN r.price IS NOT NULL THEN 'feed' WHEN c.price IS NOT NULL THEN 'catalog'
            ELSE 'none' END AS price_origin,
       coalesce(r.discount, 0) AS discount, r.discount IS NULL AS discount_filled,
       coalesce(r.quantity, 1) AS quantity, r.quantity IS NULL AS quantity_filled
FROM identified r LEFT JOIN listed c USING (product_id)"""

STANDARDIZE_TEXT = f"""{WITH_SALES}
SELECT source, row_no, {title_case("product_name")} AS product_name, {title_case("category")} AS category,
       {title_case("city")} AS city, {title_case("payment_method")} AS payment_method,
       lower({title_case("purchase_location")}) AS purchase_location, {title_case("payment_status")} AS payment_status
FROM raw"""

PARSE_DATES = f"""{WITH_SALES}
SELECT source, row_no, sold_at AS transaction_date, strftime(sold_at, '%Y-%m') AS year_month,
       year(sold_at)::INT AS year, month(sold_at)::INT AS month, strftime(sold_at, '%b') AS month_name,
       'Q' || quarter(sold_at) AS quarter
FROM raw"""

CONFORM_PRODUCTS = f"""{WITH_SALES}
SELECT transaction_id, f.product_id, coalesce(c.product_name, f.product_name) AS product_name,
       coalesce(c.category, f.category) AS category, c.product_id IS NOT NULL AS in_catalog,
       coalesce(c.product_name, f.product_name) IS DISTINCT FROM f.product_name AS name_changed,
       coalesce(c.category, f.category) IS DISTINCT FROM f.category AS category_changed
FROM fact f LEFT JOIN listed c ON f.product_id = c.product_id"""

ATTACH_STANDARD_PRICE = f"""{WITH_SALES}
SELECT transaction_id, product_id, f.price, quantity, c.price AS standard_price,
       f.price - c.price AS price_difference, (f.price - c.price) * quantity AS value_difference
FROM fact f LEFT JOIN listed c USING (product_id)"""

MASK_CONTACTS = f"""{WITH_SALES}
SELECT * EXCLUDE (email, phone), '****@****.***' AS email_masked, '**********' AS phone_masked
FROM (SELECT source, row_no, {SALE_COLUMNS} FROM raw)"""

QUARANTINE_REJECTED_ROWS = f"""{WITH_SALES}
SELECT source, row_no, transaction_id,
       CASE WHEN row_number() OVER (PARTITION BY source, {SALE_COLUMNS} ORDER BY row_no) > 1 THEN 'duplicate_row'
            WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY source, row_no) > 1 THEN 'duplicate_id'
            ELSE fault END AS reason
FROM raw QUALIFY reason IS NOT NULL"""
