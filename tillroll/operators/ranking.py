"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tillroll.functions.columns import ColumnOrName


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in the column ``place``.

    For limits up to 1,000, Spark also applies the ``row_number`` filter before the shuffle (``WindowGroupLimit``).
    Each task therefore shuffles at most ``n`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumn(place, row_number().over(window)).filter(col(place) <= n)
