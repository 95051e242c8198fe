"""DuckDB reference SQL for the only query in `estimates` with an exact expected result."""

from tillroll.queries.shared_sql import WITH_SALES

DISCOUNT_RESPONSE = f"""{WITH_SALES}
SELECT category, count(*) AS orders, avg(discount) AS average_discount,
       if(count(DISTINCT discount) > 1, regr_slope(ln(quantity), discount), NULL) AS slope,
       if(count(DISTINCT discount) > 1, regr_intercept(ln(quantity), discount), NULL) AS intercept
FROM fact WHERE discount >= 0 AND discount < 1 GROUP BY 1"""
