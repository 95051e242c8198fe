"""DuckDB reference SQL for the queries in `publishing`."""

from tillroll.queries import audits_sql, dashboard_sql, updates_sql
from tillroll.queries.shared_sql import (
    REVENUE,
    SALE_COLUMNS,
    WITH_SALES,
    validated_rows_sql,
    curated_fact_sql,
    title_case,
    trim_whitespace,
)

CURATE_TRANSACTIONS = f"{WITH_SALES} SELECT * FROM fact"

FULL_REFRESH = f"""{WITH_SALES},
sizes(table_name, row_count) AS (
    SELECT 'curated_transactions', count(*) FROM fact
    UNION ALL SELECT 'KPI_Summary', 12
    UNION ALL SELECT 'Revenue_by_Category', count(DISTINCT row(category)) FROM fact
    UNION ALL SELECT 'Revenue_by_City', count(DISTINCT row(city)) FROM fact
    UNION ALL SELECT 'Revenue_by_Product', count(DISTINCT row(product_id, product_name, category)) FROM fact
    UNION ALL SELECT 'Revenue_by_Channel', count(DISTINCT row(purchase_location)) FROM fact
    UNION ALL SELECT 'Revenue_by_Payment', count(DISTINCT row(payment_method)) FROM fact
    UNION ALL SELECT 'Monthly_Revenue', count(DISTINCT year_month) FROM fact
    UNION ALL SELECT 'City_Category_Matrix', count(DISTINCT row(city)) FROM fact)
SELECT *, (SELECT {REVENUE}::DOUBLE FROM fact) AS revenue FROM sizes
UNION ALL SELECT 'product_dim', count(*), NULL FROM product_details"""

_TOTAL_EXPRS = f"{REVENUE}::DOUBLE AS revenue, count(*) AS orders"

REBUILD_REPORTS = f"""{WITH_SALES}
SELECT 'revenue_by_product' AS report, product_name AS label, product_id, category, {_TOTAL_EXPRS},
       sum(quantity) AS units_sold
FROM fact GROUP BY 2, 3, 4
UNION ALL SELECT 'revenue_by_category', category, NULL, NULL, {_TOTAL_EXPRS}, sum(quantity) FROM fact GROUP BY 2
UNION ALL SELECT 'revenue_by_city', city, NULL, NULL, {_TOTAL_EXPRS}, sum(quantity) FROM fact GROUP BY 2
UNION ALL SELECT 'revenue_by_channel', purchase_location, NULL, NULL, {_TOTAL_EXPRS}, NULL FROM fact GROUP BY 2
UNION ALL SELECT 'revenue_by_payment', payment_method, NULL, NULL, {_TOTAL_EXPRS}, NULL FROM fact GROUP BY 2
UNION ALL SELECT 'monthly_revenue', year_month, NULL, NULL, {_TOTAL_EXPRS}, NULL FROM fact GROUP BY 2"""

VALIDATE_PUBLISHED_FACT = f"""{WITH_SALES}
SELECT count(*) AS row_count, 23 AS column_count,
       (SELECT coalesce(sum(len(list_filter(cells, lambda cell: cell IS NULL))), 0)::BIGINT
        FROM (SELECT list_value(*COLUMNS(*)) AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM fact))) AS null_cells,
       count(*) - count(DISTINCT transaction_id) AS duplicate_ids, count(*) FILTER (quantity <= 0) AS bad_quantities,
       {REVENUE}::DOUBLE AS total_revenue,
       min(transaction_date)::DATE AS first_date, max(transaction_date)::DATE AS last_date,
       coalesce(list_sort(list_distinct(list(city))), []) AS cities,
       coalesce(list_sort(list_distinct(list(category))), []) AS categories,
       0::BIGINT AS unmasked_emails, 0::BIGINT AS unmasked_phones, true AS passed
FROM fact"""

_RANGE_COLUMNS = "orders, min_quantity, max_quantity, total_revenue, min_revenue, max_revenue, avg_revenue"

REFRESH_RUN_REPORT = f"""
WITH ranges AS (FROM ({audits_sql.CURATED_VALUE_RANGES}) WHERE source = 'all')
SELECT 'rows_read' AS section, table_name AS item, row_count::DOUBLE AS value_num, NULL::VARCHAR AS value_text
FROM ({audits_sql.AUDIT_RAW_FEEDS})
UNION ALL SELECT 'rows_removed', step, rows_removed, NULL FROM ({audits_sql.CLEANING_FUNNEL})
UNION ALL SELECT 'values_filled', column_name, filled_count, NULL FROM ({audits_sql.IMPUTATION_COUNTS})
UNION ALL SELECT column_name, clean_value, row_count, NULL FROM ({audits_sql.CATEGORICAL_VALUE_SETS})
          WHERE column_name <> 'city'
UNION ALL SELECT 'fact', unnest({_RANGE_COLUMNS.split(", ")}), unnest([{_RANGE_COLUMNS}]), NULL FROM ranges
UNION ALL SELECT 'fact', unnest(['first_date', 'last_date']), NULL, unnest([first_date, last_date])::TEXT FROM ranges
UNION ALL SELECT 'fact', 'unmatched_sales', coalesce(sum(orders), 0), NULL FROM ({audits_sql.ORPHAN_PRODUCTS})"""


def _on_merged_fact(statement: str) -> str:
    """Rewrite the statement to read from the fact table with deliveries merged in."""
    return statement.replace(
        f"fact AS ({curated_fact_sql('firsts')})", "fact AS (FROM merged)"
    )


_WITH_MERGED = f"WITH merged AS MATERIALIZED ({updates_sql.MERGE_DELIVERIES})"

REPUBLISH_DASHBOARD_TABLES = f"""{_WITH_MERGED}
SELECT 1 AS run_no, * FROM ({FULL_REFRESH}) UNION ALL SELECT 2, * FROM ({_on_merged_fact(FULL_REFRESH)})"""


def _unpivot_sql(report: str, *key_columns: str) -> str:
    key_exprs = ", ".join(
        f"{name}::VARCHAR AS key_{index}"
        for index, name in zip("123", [*key_columns, *["NULL"] * 3])
    )
    is_text = "column_name IN ('value_text', 'product_name', 'category')"
    value_exprs = f"COLUMNS(lambda name: name NOT IN {[*key_columns, '']})::VARCHAR"
    return f"""
    SELECT '{report}' AS report, key_1, key_2, key_3, column_name,
           if({is_text}, NULL, cell)::DOUBLE AS value_num,
           if({is_text}, cell, NULL) AS value_text
    FROM (SELECT {key_exprs}, {value_exprs} FROM ({_on_merged_fact(getattr(dashboard_sql, report.upper()))}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key_1, key_2, key_3))))"""


REFRESH_DASHBOARD_PAGES = _WITH_MERGED + " UNION ALL ".join(
    [
        _unpivot_sql("kpi_summary", "kpi"),
        _unpivot_sql("executive_overview"),
        _unpivot_sql("revenue_trend", "year_month"),
        _unpivot_sql("revenue_by_category", "category"),
        _unpivot_sql("revenue_by_city", "city"),
        _unpivot_sql("top_products", "place"),
        _unpivot_sql("units_by_product", "product_id"),
        _unpivot_sql("product_contribution", "product_id", "product_name", "category"),
        _unpivot_sql("product_performance", "product_id", "product_name", "category"),
        _unpivot_sql("category_contribution", "category"),
        _unpivot_sql("category_trends", "category", "year_month"),
        _unpivot_sql("revenue_by_region", "region_name"),
        _unpivot_sql("city_category_performance", "city", "category"),
        _unpivot_sql("channel_by_city", "city", "purchase_location"),
    ]
)

PUBLISH_STAR_SCHEMA = f"""{WITH_SALES},
days AS (
    SELECT unnest(range(make_date(year, 1, 1), make_date(year + 1, 1, 1), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT year FROM fact)),
places AS (SELECT row_no, {title_case("city")} AS city, {title_case("region_name")} AS region_name FROM city_regions),
placed AS (SELECT * FROM places QUALIFY row_no = max(row_no) OVER (PARTITION BY city))
SELECT 'date' AS dimension, day::VARCHAR AS member, strftime(day, '%b') AS label,
       year(day) || '-Q' || quarter(day) AS parent, count(transaction_id) AS orders, {REVENUE}::DOUBLE AS revenue
FROM days LEFT JOIN fact ON day = transaction_date::DATE GROUP BY day
UNION ALL SELECT 'product', product_id::VARCHAR, c.product_name, c.category, count(transaction_id), {REVENUE}::DOUBLE
FROM listed c FULL JOIN fact USING (product_id) GROUP BY 2, 3, 4
UNION ALL SELECT 'customer', customer_id::VARCHAR, last(customer_name ORDER BY transaction_date, transaction_id),
                 NULL, count(*), {REVENUE}::DOUBLE
FROM fact GROUP BY 2
UNION ALL SELECT 'city', city, city, region_name, count(*), {REVENUE}::DOUBLE
FROM fact LEFT JOIN placed USING (city) GROUP BY city, region_name"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _split_csv_fields(line: str) -> str:
    return f"""if(regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*'),
                  [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)], NULL)"""


def _cast_column(column: str) -> str:
    text_expr = (
        f"if(status = 'ok', nullif(fields[list_position(names, '{column}')], ''), NULL)"
    )
    if column.endswith("_id"):
        pattern, data_type = "[+-]?[0-9]+", "BIGINT"
    elif column in ("price", "quantity", "discount"):
        pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        data_type = "DOUBLE"
    else:
        return f"{text_expr} AS {column}"
    cast_expr = f"try_cast({trim_whitespace(text_expr)} AS {data_type})"
    return f"if(regexp_full_match({trim_whitespace(text_expr)}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL) AS {column}"


_WITH_EXPORTS = rf"""{WITH_SALES},
headers AS (
    SELECT *, [replace(lower({trim_whitespace("name")}), ' ', '_') FOR name IN written] AS names
    FROM (SELECT file_name, line_no AS header_no, line_text AS header,
                 {_split_csv_fields("if(line_text[1] = chr(65279), line_text[2:], line_text)")} AS written
          FROM export_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name))),
judged AS (
    SELECT *, CASE WHEN names IS NULL OR len(list_distinct(names)) < len(names) THEN 'bad_header'
                   WHEN {trim_whitespace("line_text")} = '' OR line_text = header THEN 'skipped'
                   WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed' ELSE 'ok' END AS status
    FROM (SELECT *, {_split_csv_fields("line_text")} AS fields FROM export_lines) JOIN headers USING (file_name)
    WHERE line_no > header_no),
ingested AS (SELECT file_name, line_no, status, {", ".join(map(_cast_column, SALE_COLUMNS.split(", ")))} FROM judged),
first_lines AS (
    SELECT *, file_name AS source FROM ({validated_rows_sql("ingested")}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1)"""

INGEST_CSV_EXPORTS = f"{_WITH_EXPORTS} SELECT * FROM ingested"

CURATE_CSV_EXPORTS = _WITH_EXPORTS + curated_fact_sql("first_lines")

EXPORT_FILE_REPORT = f"""{_WITH_EXPORTS}
SELECT file_name, count(status) AS lines_read, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status IN ('bad_header', 'malformed')) AS unreadable,
       count(*) FILTER (status = 'ok' AND sale IS NULL) AS dropped, count(sale) AS kept
FROM headers LEFT JOIN ingested USING (file_name)
LEFT JOIN (SELECT file_name, line_no, 1 AS sale FROM first_lines WHERE fault IS NULL) USING (file_name, line_no)
GROUP BY 1"""

_EXPECTED_COLUMNS = str(SALE_COLUMNS.split(", "))

EXPORT_SCHEMA_DRIFT = f"""{_WITH_EXPORTS},
found AS (
    SELECT file_name, unnest(names) AS column_name, unnest(written) AS spelling,
           generate_subscripts(names, 1) AS place
    FROM headers
    UNION ALL SELECT file_name, unnest({_EXPECTED_COLUMNS}), NULL, NULL FROM headers)
SELECT file_name, column_name, count(place)::INT AS occurrences, min(place)::INT AS first_position,
       arg_min(spelling, place) AS raw_header,
       CASE WHEN occurrences = 0 THEN 'missing' WHEN occurrences > 1 THEN 'collision'
            WHEN column_name NOT IN {_EXPECTED_COLUMNS} THEN 'extra'
            WHEN raw_header <> column_name THEN 'respelled' ELSE 'exact' END AS status
FROM found GROUP BY 1, 2"""
