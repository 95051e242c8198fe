"""DuckDB SQL equivalents of the queries in `audits`."""

from tillroll.queries.cleaning_sql import QUARANTINE_REJECTED_ROWS
from tillroll.queries.shared_sql import (
    NUMBER_COLUMNS,
    REVENUE,
    SALE_COLUMNS,
    WHITESPACE_CHARS,
    WITH_SALES,
    validated_rows_sql,
    curated_fact_sql,
    date_parse_exprs,
    round_half_even,
    percent,
    title_case,
    trim_whitespace,
)


def _union_per_column(
    columns: tuple[str, ...] | list[str], select_template: str
) -> str:
    return " UNION ALL ".join(
        select_template.replace("$column", column) for column in columns
    )


def _table_audit_sql(table_name: str, from_clause: str, columns: str, key: str) -> str:
    column_names = columns.split(", ")
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, {len(column_names)} AS column_count,
           {" + ".join(f"count(*) - count({column})" for column in column_names)} AS null_cells,
           count(*) - count(DISTINCT row({columns})) AS duplicate_rows,
           count(*) - count(DISTINCT row({key})) AS duplicate_keys
    FROM {from_clause}"""


_PRODUCT_LIST = "(SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM product_details)"

AUDIT_RAW_FEEDS = f"""{WITH_SALES}
{_table_audit_sql("retail_data1", "raw WHERE source = 'retail_data1'", SALE_COLUMNS, "transaction_id")}
UNION ALL {_table_audit_sql("retail_data2", "raw WHERE source = 'retail_data2'", SALE_COLUMNS, "transaction_id")}
UNION ALL {_table_audit_sql("product_details", _PRODUCT_LIST, "product_id, product_name, category, price", "product_id")}"""

_NULL_COUNTS_TEMPLATE = "SELECT source, '$column' AS column_name, count(*) AS size, count($column) AS filled FROM raw GROUP BY 1"

MISSING_VALUE_AUDIT = f"""{WITH_SALES}
SELECT source, column_name, size - filled AS missing_count,
       {round_half_even(percent("size - filled", "size"))} AS missing_pct
FROM ({_union_per_column(SALE_COLUMNS.split(", "), _NULL_COUNTS_TEMPLATE)}) WHERE filled < size"""

_STATISTICS_TEMPLATE = """
SELECT source, '$column' AS column_name, count($column) AS value_count, avg($column) AS mean,
       stddev_samp($column) AS std, min($column) AS min_value, quantile_cont($column, 0.25) AS p25,
       quantile_cont($column, 0.5) AS p50, quantile_cont($column, 0.75) AS p75, max($column) AS max_value
FROM feeds LEFT JOIN raw USING (source) GROUP BY 1"""

NUMERIC_SUMMARY = WITH_SALES + _union_per_column(NUMBER_COLUMNS, _STATISTICS_TEMPLATE)

_FREQUENT_KEYS_TEMPLATE = """
SELECT '$column' AS column_name, $column AS key_value, count(*) AS estimated_rows,
       (SELECT count($column) FROM raw) AS total_rows
FROM raw WHERE $column IS NOT NULL GROUP BY 2"""

APPROX_FREQUENT_KEYS = f"""{WITH_SALES}
SELECT * FROM ({_union_per_column(("transaction_id", "customer_id", "product_id"), _FREQUENT_KEYS_TEMPLATE)})
WHERE estimated_rows * 200 >= total_rows"""

VALIDATE_PRICES = f"""{WITH_SALES}
SELECT source, count(row_no) AS row_count, count(row_no) FILTER (price IS NULL) AS missing_prices,
       count(*) FILTER (price = 0) AS zero_prices, count(*) FILTER (price < 0) AS negative_prices,
       count(*) FILTER (price > 0) AS positive_prices, count(*) FILTER (quantity <= 0) AS bad_quantities,
       count(*) FILTER (discount < 0 OR discount > 1) AS bad_discounts
FROM feeds LEFT JOIN raw USING (source) GROUP BY 1"""

_DATE_PARSE_EXPRS = date_parse_exprs("date_text")
_DATE_FORMAT_CASES = " ".join(
    f"WHEN {parse_expr} IS NOT NULL THEN '{date_format}'"
    for date_format, parse_expr in _DATE_PARSE_EXPRS.items()
)

DATE_FORMAT_AUDIT = f"""{WITH_SALES}
SELECT source, CASE {_DATE_FORMAT_CASES} END AS date_format, count(*) AS row_count,
       count(*) FILTER ({_DATE_PARSE_EXPRS["M/d/yyyy"]} <> sold_at) AS ambiguous_rows
FROM raw GROUP BY 1, 2"""

DAILY_FEED_HEALTH = f"""{WITH_SALES},
days AS (
    SELECT source, sold_at::DATE AS sale_date, count(*) AS row_count, count(*) - count(price) AS missing_prices,
           (sale_date - lag(sale_date) OVER (PARTITION BY source ORDER BY sale_date) - 1)::INT AS empty_days_before
    FROM raw WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT d.*, coalesce(sum(b.row_count), 0) / 28 AS usual_rows,
       {percent("sum(b.missing_prices)", "sum(b.row_count)")} AS usual_missing_pct
FROM days d LEFT JOIN days b ON d.source = b.source AND d.sale_date - b.sale_date BETWEEN 1 AND 28
GROUP BY ALL"""

_VALUE_SET_TEMPLATE = f"""
SELECT '$column' AS column_name,
       if('$column' = 'purchase_location', lower({title_case("$column")}), {title_case("$column")}) AS clean_value,
       count(*) AS row_count, count(DISTINCT $column) AS spellings
FROM identified GROUP BY 2"""

CATEGORICAL_VALUE_SETS = WITH_SALES + _union_per_column(
    ("category", "purchase_location", "payment_method", "city"), _VALUE_SET_TEMPLATE
)

CLEANING_FUNNEL = f"""
WITH rejected AS ({QUARANTINE_REJECTED_ROWS}),
steps(step_no, step) AS (
    VALUES (1, 'duplicate_row'), (2, 'duplicate_id'), (3, 'missing_key'), (4, 'invalid_date'), (5, 'invalid_quantity')),
funnel AS (
    SELECT step_no, step, count(reason) AS rows_removed,
           (SELECT count(*) FROM retail_data1) + (SELECT count(*) FROM retail_data2)
           - (sum(count(reason)) OVER (ORDER BY step_no))::BIGINT AS rows_after
    FROM steps LEFT JOIN rejected ON step = reason GROUP BY 1, 2)
SELECT step_no, step, rows_after + rows_removed AS rows_before, rows_removed, rows_after FROM funnel"""

IMPUTATION_COUNTS = f"""{WITH_SALES}
SELECT 'price' AS column_name, count(*) AS missing_count, count(c.price) AS filled_count,
       count(*) - count(c.price) AS still_missing
FROM identified r LEFT JOIN listed c USING (product_id) WHERE r.price IS NULL
UNION ALL SELECT 'discount', count(*), count(*), 0 FROM identified WHERE discount IS NULL
UNION ALL SELECT 'quantity', count(*), count(*), 0 FROM identified WHERE quantity IS NULL"""

RECOVERABLE_TRANSACTIONS = f"""{WITH_SALES},
sound AS (
    SELECT * FROM raw WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source, row_no) = 1)
SELECT transaction_id, f.fault AS reason, s.source, s.row_no, s.revenue
FROM firsts f JOIN ({curated_fact_sql("sound", extra="row_no")}) s USING (transaction_id) WHERE f.fault IS NOT NULL"""

_COMPARED_EXPRS = {
    "category": title_case("category"),
    "city": title_case("city"),
    "customer_id": "customer_id",
    "discount": "discount",
    "payment_method": title_case("payment_method"),
    "payment_status": title_case("payment_status"),
    "price": "price",
    "product_id": "product_id",
    "product_name": title_case("product_name"),
    "purchase_location": title_case("purchase_location"),
    "quantity": "quantity",
    "transaction_date": "sold_at::DATE",
}
_CONFLICT_EXPRS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in _COMPARED_EXPRS
)

RECONCILE_FEEDS = f"""{WITH_SALES},
sides AS (
    SELECT source, row_no, transaction_id, {", ".join(f"{expr} AS {name}" for name, expr in _COMPARED_EXPRS.items())}
    FROM raw WHERE transaction_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY source, transaction_id))
SELECT transaction_id, a.row_no AS row_no_1, b.row_no AS row_no_2,
       CASE WHEN b.row_no IS NULL THEN 'only_feed1' WHEN a.row_no IS NULL THEN 'only_feed2'
            WHEN concat({_CONFLICT_EXPRS}) = '' THEN 'agree' ELSE 'conflict' END AS status,
       if(status = 'conflict', concat_ws(',', {_CONFLICT_EXPRS}), NULL) AS differing_columns
FROM (FROM sides WHERE source = 'retail_data1') a
FULL JOIN (FROM sides WHERE source = 'retail_data2') b USING (transaction_id)"""

PAYMENT_SETTLEMENTS = f"""{WITH_SALES},
resent AS (
    SELECT transaction_id, {title_case("payment_status")} AS latest_status FROM ({validated_rows_sql("feed_deliveries")})
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1)
SELECT payment_status, latest_status, count(*) AS orders, {REVENUE}::DOUBLE AS revenue
FROM fact JOIN resent USING (transaction_id) GROUP BY 1, 2"""

CURATED_VALUE_RANGES = f"""{WITH_SALES}
SELECT coalesce(source, 'all') AS source, count(*) AS orders, min(transaction_date)::DATE AS first_date,
       max(transaction_date)::DATE AS last_date, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       {REVENUE}::DOUBLE AS total_revenue, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       avg(revenue) AS avg_revenue
FROM fact GROUP BY ROLLUP (fact.source)"""

_EMAIL_PATTERN = f"[^{WHITESPACE_CHARS}<>(),;]*@[^{WHITESPACE_CHARS}<>(),;]*"
_PHONE_PATTERN = "[0-9](?:[ -]?[0-9]){9,}"

CONTACT_LEAK_SCAN = f"""{WITH_SALES},
names AS (
    SELECT transaction_id, len(regexp_extract_all(customer_name, '{_EMAIL_PATTERN}'))::INT AS emails_found,
           regexp_replace(customer_name, '{_EMAIL_PATTERN}', '****@****.***', 'g') AS name
    FROM fact)
SELECT transaction_id, emails_found, len(regexp_extract_all(name, '{_PHONE_PATTERN}'))::INT AS phones_found,
       regexp_replace(name, '{_PHONE_PATTERN}', '**********', 'g') AS customer_name_masked
FROM names WHERE emails_found + phones_found > 0"""

PRICE_OUTLIERS = f"""{WITH_SALES}
SELECT transaction_id, product_id, price, median(price) OVER w AS median_price, count(*) OVER w AS priced_orders,
       CASE WHEN price > 3 * median_price THEN 'high' WHEN 3 * price < median_price THEN 'low' END AS direction
FROM fact WHERE price > 0 WINDOW w AS (PARTITION BY product_id)
QUALIFY priced_orders >= 5 AND direction IS NOT NULL"""

SUSPECTED_DOUBLE_ENTRIES = f"""{WITH_SALES}
SELECT transaction_id, min(transaction_id) OVER w AS original_id, count(*) OVER w AS group_size, revenue
FROM fact WINDOW w AS (PARTITION BY customer_id, product_id, city, transaction_date::DATE, price, quantity)
QUALIFY transaction_id > original_id"""

AUDIT_CATALOG = f"""{WITH_SALES}
SELECT product_id, count(*) AS entries, count(DISTINCT row(product_name, category, price)) AS versions,
       arg_max(product_name IS NULL, row_no) AS missing_name, arg_max(category IS NULL, row_no) AS missing_category,
       arg_max(coalesce(price, 0) <= 0, row_no) AS bad_price,
       (SELECT count(*) FROM fact f WHERE f.product_id = e.product_id) AS orders
FROM entries e GROUP BY 1"""

ORPHAN_PRODUCTS = f"""{WITH_SALES}
SELECT product_id, count(*) AS orders, count(*) - count(revenue) AS unpriced_orders, {REVENUE}::DOUBLE AS revenue,
       min(transaction_date)::DATE AS first_date, max(transaction_date)::DATE AS last_date
FROM fact ANTI JOIN listed USING (product_id) GROUP BY 1"""

_WITH_RECURSIVE_SALES = WITH_SALES.replace("WITH", "WITH RECURSIVE", 1)

CLUSTER_PRODUCT_NAMES = f"""{_WITH_RECURSIVE_SALES},
names AS (
    SELECT product_name, count(*) AS orders, replace(replace(lower(product_name), ' ', ''), '-', '') AS form
    FROM fact WHERE product_name IS NOT NULL GROUP BY 1),
gaps AS (
    SELECT product_name, left(form, i) AS head, unnest([substr(form, i + 1), substr(form, i + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(form) + 1)) AS i FROM names)),
links AS (SELECT DISTINCT a.product_name AS one, b.product_name AS other FROM gaps a JOIN gaps b USING (head, tail)),
reach AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON r.other = l.one)
SELECT n.product_name, n.orders, first(m.product_name ORDER BY m.orders DESC, m.product_name) AS standard_name,
       count(*) AS spellings, sum(m.orders)::BIGINT AS cluster_orders
FROM names n JOIN reach ON n.product_name = one JOIN names m ON m.product_name = other GROUP BY 1, 2"""

RESOLVE_CUSTOMER_IDENTITIES = f"""{_WITH_RECURSIVE_SALES},
written AS (
    SELECT customer_id, lower({trim_whitespace("email")}) AS address, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM raw WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_id, address AS contact FROM written WHERE regexp_full_match(address, '[^@{WHITESPACE_CHARS}]+@[^@{WHITESPACE_CHARS}]+')
    UNION SELECT customer_id, digits FROM written WHERE length(digits) >= 10 AND replace(digits, digits[1], '') <> ''),
people(customer_id, person_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM written
    UNION ALL
    SELECT customer_id, min(offer)
    FROM (SELECT contact, min(person_id) AS offer FROM people JOIN contacts USING (customer_id) GROUP BY 1)
    JOIN contacts USING (contact) JOIN recurring.people known USING (customer_id)
    WHERE offer < known.person_id GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY person_id) AS accounts FROM people"""
