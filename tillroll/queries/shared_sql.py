"""Cleaning rules in DuckDB SQL, shared by the ``*_sql`` modules that accompany each query module.

Those modules provide a simple reference implementation of each query, over views named after the source tables.
They share no code with the Spark implementation, so the tests can use them as an independent check.
"""

WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
SALE_COLUMNS = (
    "transaction_id, customer_id, customer_name, product_id, price, product_name, category, purchase_location,"
    " city, transaction_date, quantity, payment_method, discount, payment_status, email, phone"
)
REVENUE = "coalesce(sum(revenue::DECIMAL(38, 2)), 0)"
NUMBER_COLUMNS = ("price", "quantity", "discount")
FINITE_NUMBERS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in NUMBER_COLUMNS
)


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def title_case(expr: str) -> str:
    tokens = rf"regexp_extract_all({trim_whitespace(expr)}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    return f"nullif(list_aggregate([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], 'string_agg', ''), '')"


def round_half_even(expr: str, scale: int = 100) -> str:
    return f"round_even(({expr}) * {scale}, 0) / {scale}"


def percent(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0) * 100"


def date_parse_exprs(expr: str) -> dict[str, str]:
    """Map each accepted date format to a SQL expression that parses already-trimmed text."""
    digits, year = r"\d\d?", r"[1-9]\d\d\d"
    formats = {
        "d/M/yyyy": ("%d/%m/%Y", f"{digits}/{digits}/{year}"),
        "d-M-yyyy": ("%d-%m-%Y", f"{digits}-{digits}-{year}"),
        "yyyy-M-d": ("%Y-%m-%d", f"{year}-{digits}-{digits}"),
        "yyyy-M-d H:m:s": (
            "%Y-%m-%d %H:%M:%S",
            f"{year}-{digits}-{digits} {digits}:{digits}:{digits}",
        ),
        "d MMM yyyy": ("%d %b %Y", f"{digits} [A-Za-z]{{3}} {year}"),
        "M/d/yyyy": ("%m/%d/%Y", f"{digits}/{digits}/{year}"),
    }
    return {
        name: f"if(regexp_full_match({expr}, '{pattern}'), try_strptime({expr}, '{strptime_format}'), NULL)"
        for name, (strptime_format, pattern) in formats.items()
    }


def validated_rows_sql(relation: str) -> str:
    """Build SQL that nulls non-finite numbers and adds ``sold_at`` (parsed date) and ``fault`` (first failed check)."""
    return f"""
    SELECT *, CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
                   WHEN sold_at IS NULL THEN 'invalid_date'
                   WHEN quantity <= 0 THEN 'invalid_quantity' END AS fault
    FROM (SELECT *, coalesce({", ".join(date_parse_exprs("date_text").values())}) AS sold_at
          FROM (SELECT * REPLACE ({FINITE_NUMBERS}), {trim_whitespace("transaction_date")} AS date_text FROM {relation}))"""


def curated_fact_sql(relation: str, catalog: str = "listed", extra: str = "") -> str:
    """Build SQL that selects the fact table columns for rows that pass the checks in `validated_rows_sql`."""
    price_expr = "coalesce(r.price, c.price)"
    return f"""
    SELECT transaction_id, customer_id, customer_name, r.product_id, {price_expr} AS price,
           coalesce({title_case("r.product_name")}, c.product_name) AS product_name,
           coalesce({title_case("r.category")}, c.category) AS category,
           lower({title_case("purchase_location")}) AS purchase_location, {title_case("city")} AS city,
           sold_at AS transaction_date, coalesce(quantity, 1) AS quantity,
           {title_case("payment_method")} AS payment_method, coalesce(discount, 0) AS discount,
           {title_case("payment_status")} AS payment_status, source,
           '****@****.***' AS email_masked, '**********' AS phone_masked,
           {round_half_even(f"{price_expr} * coalesce(quantity, 1) * (1 - coalesce(discount, 0))")} AS revenue,
           strftime(sold_at, '%Y-%m') AS year_month, year(sold_at)::INT AS year, month(sold_at)::INT AS month,
           strftime(sold_at, '%b') AS month_name, 'Q' || quarter(sold_at) AS quarter, {extra}
    FROM {relation} r LEFT JOIN {catalog} c ON r.product_id = c.product_id
    WHERE fault IS NULL"""


# Shared CTEs that every statement starts with. DuckDB evaluates only the ones a statement references.
WITH_SALES = f"""
WITH raw AS ({validated_rows_sql('''(
    SELECT 'retail_data1' AS source, * FROM retail_data1
    UNION ALL BY NAME SELECT 'retail_data2' AS source, * FROM retail_data2)''')}),
feeds(source) AS (VALUES ('retail_data1'), ('retail_data2')),
firsts AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source, row_no) = 1),
identified AS (SELECT * FROM firsts WHERE fault IS DISTINCT FROM 'missing_key'),
entries AS (
    SELECT row_no, product_id, {title_case("product_name")} AS product_name, {title_case("category")} AS category,
           if(isfinite(price), price, NULL) AS price
    FROM product_details),
listed AS (
    SELECT * EXCLUDE (row_no) FROM entries WHERE product_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id)),
fact AS ({curated_fact_sql("firsts")})"""
