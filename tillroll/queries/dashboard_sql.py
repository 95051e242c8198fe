"""DuckDB reference SQL for the queries in `dashboard`."""

from tillroll.queries.shared_sql import (
    REVENUE,
    WITH_SALES,
    round_half_even,
    percent,
    title_case,
)


def _with_totals(group_keys: str) -> str:
    return f"""{WITH_SALES},
    totals AS (
        SELECT {group_keys}, {REVENUE} AS exact, exact::DOUBLE AS revenue, count(*) AS orders,
               sum(quantity) AS units_sold, count(revenue) AS priced, avg(discount) AS average_discount
        FROM fact GROUP BY {group_keys})"""


def _percent_of_total(measure: str, within: str = "") -> str:
    return percent(
        measure, f"sum({measure}) OVER ({within and f'PARTITION BY {within}'})"
    )


_PRODUCT = "product_id, product_name, category"
_PRODUCT_RANKING = (
    "ORDER BY exact DESC, product_id, product_name NULLS LAST, category NULLS LAST"
)
_ORDER_VALUE = round_half_even(f"{REVENUE}::DOUBLE / nullif(count(revenue), 0)")

KPI_SUMMARY = f"""{WITH_SALES},
online AS (SELECT {REVENUE}::DOUBLE FROM fact WHERE purchase_location = 'online'),
offline AS (SELECT {REVENUE}::DOUBLE FROM fact WHERE purchase_location = 'offline'),
best AS (
    SELECT product_name, {REVENUE}::DOUBLE AS earned FROM fact WHERE product_name IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT 'Total Revenue' AS kpi, {REVENUE}::DOUBLE AS value_num, NULL::VARCHAR AS value_text FROM fact
UNION ALL SELECT 'Total Orders', count(*), NULL FROM fact
UNION ALL SELECT 'Average Order Value', {_ORDER_VALUE}, NULL FROM fact
UNION ALL SELECT 'Total Units Sold', trunc(coalesce(sum(quantity), 0)), NULL FROM fact
UNION ALL SELECT 'Average Discount Rate', {round_half_even("avg(discount)", 10000)}, NULL FROM fact
UNION ALL SELECT 'Total Discount Value', {round_half_even("coalesce(sum(price * quantity * discount), 0)")}, NULL FROM fact
UNION ALL SELECT 'Online Revenue', (FROM online), NULL
UNION ALL SELECT 'Offline Revenue', (FROM offline), NULL
UNION ALL SELECT 'Online Revenue %', {round_half_even(percent("FROM online", REVENUE))}, NULL FROM fact
UNION ALL SELECT 'Offline Revenue %', {round_half_even(percent("FROM offline", REVENUE))}, NULL FROM fact
UNION ALL SELECT 'Top Selling Product', NULL, (SELECT product_name FROM best)
UNION ALL SELECT 'Top Product Revenue', (SELECT earned FROM best), NULL"""

EXECUTIVE_OVERVIEW = f"""{WITH_SALES}
SELECT {REVENUE}::DOUBLE AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS total_customers, {_ORDER_VALUE} AS average_order_value
FROM fact"""

REVENUE_BY_CATEGORY = f"""{_with_totals("category")}
SELECT category, revenue, orders, units_sold, {round_half_even(_percent_of_total("exact"))} AS revenue_pct FROM totals"""

REVENUE_BY_CITY = (
    f"{_with_totals('city')} SELECT city, revenue, orders, units_sold FROM totals"
)

REVENUE_BY_PRODUCT = f"{_with_totals(_PRODUCT)} SELECT {_PRODUCT}, revenue, orders, units_sold FROM totals"

REVENUE_BY_CHANNEL = f"{_with_totals('purchase_location')} SELECT purchase_location, revenue, orders FROM totals"

REVENUE_BY_PAYMENT = f"{_with_totals('payment_method')} SELECT payment_method, revenue, orders FROM totals"

MONTHLY_REVENUE = (
    f"{_with_totals('year_month')} SELECT year_month, revenue, orders FROM totals"
)

CITY_CATEGORY_MATRIX = f"""{WITH_SALES},
cells AS (SELECT city, coalesce(category, 'Unknown') AS label, {REVENUE}::DOUBLE AS earned FROM fact GROUP BY 1, 2),
grid AS (
    SELECT city, unnest((SELECT list(DISTINCT label) FROM cells)) AS category
    FROM (SELECT DISTINCT city FROM cells))
SELECT g.city, g.category, coalesce(earned, 0) AS revenue
FROM grid g LEFT JOIN cells c ON g.city IS NOT DISTINCT FROM c.city AND g.category = c.label"""

REVENUE_TREND = f"""{_with_totals("year_month")}
SELECT year_month, revenue, orders, (exact - lag(exact) OVER w)::DOUBLE AS revenue_change,
       {percent("exact - lag(exact) OVER w", "lag(exact) OVER w")} AS change_pct,
       (sum(exact) OVER w)::DOUBLE AS running_revenue
FROM totals WINDOW w AS (ORDER BY year_month)"""


def _revenue_between(start_date: str, end_date: str = "d.sale_date") -> str:
    return f"coalesce(sum(e.exact) FILTER (e.sale_date BETWEEN {start_date} AND {end_date}), 0)::DOUBLE"


_YEAR_BEFORE = "d.sale_date - INTERVAL 1 YEAR"

PERIOD_TO_DATE_REVENUE = f"""{WITH_SALES},
days AS (SELECT city, transaction_date::DATE AS sale_date, {REVENUE} AS exact FROM fact GROUP BY 1, 2)
SELECT d.city, d.sale_date, d.exact::DOUBLE AS revenue,
       {_revenue_between("date_trunc('month', d.sale_date)")} AS month_to_date,
       {_revenue_between("date_trunc('quarter', d.sale_date)")} AS quarter_to_date,
       {_revenue_between("date_trunc('year', d.sale_date)")} AS year_to_date,
       {_revenue_between(f"date_trunc('year', {_YEAR_BEFORE})", _YEAR_BEFORE)} AS prior_year_to_date
FROM days d JOIN days e ON d.city IS NOT DISTINCT FROM e.city
GROUP BY d.city, d.sale_date, d.exact"""

REVENUE_BY_PAYMENT_STATUS = f"""{_with_totals("year_month, payment_method, payment_status")}
SELECT year_month, payment_method, payment_status, revenue, orders,
       {_percent_of_total("exact", "year_month, payment_method")} AS revenue_pct,
       {_percent_of_total("orders", "year_month, payment_method")} AS orders_pct
FROM totals"""

CUSTOMER_RETENTION = f"""{WITH_SALES},
joined AS (SELECT customer_id, min(year_month) AS cohort_month, min(transaction_date) AS since FROM fact GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY 1)
SELECT cohort_month, date_diff('month', since, transaction_date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size,
       {percent("count(DISTINCT customer_id)", "cohort_size")} AS retention_pct, {REVENUE}::DOUBLE AS revenue
FROM fact JOIN joined USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, cohort_size"""

TOP_PRODUCTS = f"""{_with_totals(_PRODUCT)}
SELECT (row_number() OVER ({_PRODUCT_RANKING}))::INT AS place, {_PRODUCT}, revenue, orders, units_sold
FROM totals QUALIFY place <= 10"""

TOP_PRODUCTS_BY_CITY = f"""{_with_totals("city, year, product_id")}
SELECT city, year, (row_number() OVER (PARTITION BY city, year ORDER BY exact DESC, product_id))::INT AS place,
       product_id, revenue, orders
FROM totals QUALIFY place <= 5"""

UNITS_BY_PRODUCT = f"""{_with_totals("product_id")}
SELECT product_id, units_sold, orders, units_sold / orders AS units_per_order FROM totals"""

PRODUCT_CONTRIBUTION = f"""{_with_totals(_PRODUCT)}
SELECT {_PRODUCT}, revenue, row_number() OVER w AS place, {_percent_of_total("exact")} AS revenue_pct,
       {percent("sum(exact) OVER w", "sum(exact) OVER ()")} AS cumulative_pct
FROM totals WINDOW w AS ({_PRODUCT_RANKING})"""

PRODUCT_PERFORMANCE = f"""{_with_totals(_PRODUCT)}
SELECT {_PRODUCT}, revenue, orders, units_sold, revenue / nullif(priced, 0) AS average_order_value, average_discount
FROM totals"""

CATEGORY_CONTRIBUTION = f"""{_with_totals("category")}
SELECT category, revenue, orders, units_sold, {round_half_even(_percent_of_total("exact"))} AS revenue_pct,
       {round_half_even(_percent_of_total("orders"))} AS orders_pct, {round_half_even(_percent_of_total("units_sold"))} AS units_pct
FROM totals"""


def _revenue_months_before(months: int) -> str:
    return f"""(SELECT e.revenue FROM totals e WHERE e.category IS NOT DISTINCT FROM t.category
                AND (e.year_month || '-01')::DATE + INTERVAL {months} MONTH = (t.year_month || '-01')::DATE)"""


CATEGORY_TRENDS = f"""{_with_totals("category, year_month")}
SELECT category, year_month, revenue, orders, {_percent_of_total("exact", "year_month")} AS month_share_pct,
       {_revenue_months_before(1)} AS previous_month_revenue, {_revenue_months_before(12)} AS previous_year_revenue
FROM totals t"""

REVENUE_BRIDGE = f"""{WITH_SALES},
yearly AS (
    SELECT category, product_id, year, {REVENUE} AS earned, sum(quantity) AS units
    FROM fact WHERE revenue IS NOT NULL GROUP BY ALL)
SELECT coalesce(n.category, o.category) AS category, coalesce(n.year, o.year + 1) AS year,
       coalesce(sum(o.earned), 0)::DOUBLE AS previous_revenue,
       coalesce(sum((n.units - o.units) * o.earned::DOUBLE / o.units), 0) AS volume_effect,
       coalesce(sum(n.earned - o.earned), 0)::DOUBLE - volume_effect AS price_effect,
       coalesce(sum(n.earned) FILTER (o.year IS NULL), 0)::DOUBLE AS new_products,
       coalesce(-sum(o.earned) FILTER (n.year IS NULL), 0)::DOUBLE AS lost_products,
       coalesce(sum(n.earned), 0)::DOUBLE AS revenue
FROM yearly n FULL JOIN yearly o
  ON n.category IS NOT DISTINCT FROM o.category AND n.product_id = o.product_id AND n.year = o.year + 1
WHERE coalesce(n.year, o.year + 1) IN (SELECT year FROM yearly INTERSECT SELECT year + 1 FROM yearly)
GROUP BY 1, 2"""

REVENUE_BY_REGION = f"""{WITH_SALES},
places AS (SELECT row_no, {title_case("city")} AS city, {title_case("region_name")} AS region_name FROM city_regions),
placed AS (SELECT * FROM places QUALIFY row_no = max(row_no) OVER (PARTITION BY city))
SELECT region_name, {REVENUE}::DOUBLE AS revenue, count(*) AS orders, count(DISTINCT city) AS cities,
       {round_half_even(percent(REVENUE, f"SELECT {REVENUE} FROM fact"))} AS revenue_pct
FROM fact LEFT JOIN placed USING (city) GROUP BY 1"""

CITY_CATEGORY_PERFORMANCE = f"""{_with_totals("city, category")}
SELECT city, category, revenue, orders, {_percent_of_total("exact", "city")} AS city_share_pct,
       (rank() OVER (PARTITION BY city ORDER BY exact DESC))::INT AS city_rank
FROM totals"""

CHANNEL_BY_CITY = f"""{_with_totals("city, purchase_location")}
SELECT city, purchase_location, revenue, orders, {_percent_of_total("exact", "city")} AS city_share_pct FROM totals"""

DASHBOARD_CUBE = f"""{WITH_SALES}
SELECT grouping(year_month, category, city, purchase_location)::INT AS rolled_up,
       year_month, category, city, purchase_location, {REVENUE}::DOUBLE AS revenue, count(*) AS orders,
       sum(quantity) AS units_sold, count(DISTINCT customer_id) AS customers
FROM fact GROUP BY CUBE (year_month, category, city, purchase_location) HAVING count(*) > 0"""

LIKE_FOR_LIKE_PRICES = f"""{WITH_SALES},
medians AS (
    SELECT category, product_id, year_month, year * 12 + month AS month_no,
           list_sort(list(price))[(count(*) + 1) // 2] AS price
    FROM fact WHERE price > 0 GROUP BY 1, 2, 3, 4),
compared AS (
    SELECT n.category, n.year_month, n.price / o.price AS change, n.price > 3 * o.price OR o.price > 3 * n.price AS slip
    FROM medians n LEFT JOIN medians o
      ON n.category IS NOT DISTINCT FROM o.category AND n.product_id = o.product_id AND n.month_no = o.month_no + 1),
ratios AS (
    SELECT category, year_month, count(*) FILTER (NOT slip) AS matched_products,
           count(*) FILTER (slip) AS excluded_products, exp(avg(ln(if(slip, NULL, change)))) AS price_ratio
    FROM compared GROUP BY 1, 2)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (PARTITION BY category ORDER BY year_month) AS price_index
FROM ratios"""

DORMANT_PRODUCTS = f"""{WITH_SALES},
sold AS (SELECT *, dense_rank() OVER (ORDER BY year_month) AS month_no FROM fact),
runs AS (
    SELECT product_id, min(year_month) AS first_month, max(transaction_date)::DATE AS last_sale_date,
           count(DISTINCT year_month)::INT AS steady_months, max(month_no) AS last_month_no, count(*) AS orders,
           {REVENUE}::DOUBLE AS earned
    FROM (SELECT *, month_no - dense_rank() OVER (PARTITION BY product_id ORDER BY year_month) AS run FROM sold)
    GROUP BY product_id, run HAVING steady_months >= 6)
SELECT r.product_id, first_month, last_sale_date, steady_months,
       (coalesce(min(month_no) - 1, (SELECT max(month_no) FROM sold)) - last_month_no)::INT AS silent_months,
       orders, earned AS revenue, min(transaction_date)::DATE AS resumed_date
FROM runs r LEFT JOIN sold s ON r.product_id = s.product_id AND month_no > last_month_no
GROUP BY 1, 2, 3, 4, orders, earned, last_month_no HAVING silent_months >= 2"""
