"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    to_date,
    unix_date,
)

from tillroll.functions.numbers import exact_total
from tillroll.sources.scratch import materialize

# K-means converges once no centroid moves by more than this many standard deviations.
CENTROID_TOLERANCE = 0.02


def compute_customer_rfm(fact: DataFrame) -> DataFrame:
    """Compute each customer's order count, revenue, and recency in days relative to the latest sale overall."""
    by_customer = fact.groupBy("customer_id").agg(
        unix_date(to_date(F.max("transaction_date"))).alias("last_day"),
        count("*").alias("orders"),
        exact_total("revenue").alias("revenue"),
    )
    customers = materialize(by_customer)
    as_of_day = lit(customers.agg(F.max("last_day")).first()[0]).cast("int")
    return customers.select(
        "customer_id",
        (as_of_day - col("last_day")).alias("recency_days"),
        "orders",
        "revenue",
    )


def segment_customers(
    fact: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return `compute_customer_rfm` metrics with a k-means ``segment``, numbered by ascending revenue.

    Features are log-transformed and standardised, so that a shared account with a large fraction of all
    sales does not dominate the scale.
    """
    customers = compute_customer_rfm(fact)
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))

    log_features = array(
        log1p("recency_days"), log1p("orders"), log1p(greatest("revenue", lit(0.0)))
    )
    vectorized = customers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    scaled = scaler.fit(vectorized).transform(vectorized)
    # The row solver also handles inputs with fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=CENTROID_TOLERANCE, solver="row"
    ).fit(scaled)

    revenue_sort_keys = [
        tuple(reversed(centroid)) for centroid in model.clusterCenters()
    ]
    segment_by_cluster = lit(
        [sorted(revenue_sort_keys).index(sort_key) for sort_key in revenue_sort_keys]
    )
    return model.transform(scaled).select(
        *customers.columns, get(segment_by_cluster, "prediction").alias("segment")
    )
