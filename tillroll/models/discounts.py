"""Model order quantity as a function of discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, ln, regr_intercept, regr_slope, when


def fit_discount_response(fact: DataFrame) -> DataFrame:
    """Fit ``ln(quantity) = intercept + slope * discount`` by least squares for each category.

    Only discounts in [0, 1) are included. Slope and intercept are null if there is only one distinct discount.
    """
    log_quantity = ln("quantity")
    discount_varies = F.min("discount") < F.max("discount")
    return (
        fact.filter("discount >= 0 AND discount < 1")
        .groupBy("category")
        .agg(
            count("*").alias("orders"),
            avg("discount").alias("average_discount"),
            when(discount_varies, regr_slope(log_quantity, "discount")).alias("slope"),
            when(discount_varies, regr_intercept(log_quantity, "discount")).alias(
                "intercept"
            ),
        )
    )
