"""Union feeds into one DataFrame while tracking each row's source."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Sort key that defines row precedence across unioned feeds.
FEED_ORDER = ("feed_no", "row_no")

# Sort key for deliveries. Stored rows from the extracts have nulls here, so they sort before any delivery.
ARRIVAL_ORDER = ("received_at", "delivery_id")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tag_source(feed: DataFrame, name: str, feed_no: int = 1) -> DataFrame:
    """Add the feed's name as ``source`` and its precedence as ``feed_no``."""
    return feed.withColumns({"source": lit(name), "feed_no": lit(feed_no)})


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Tag and union the feeds. Their order in the mapping determines their precedence."""
    return stack(
        tag_source(feed, name, feed_no)
        for feed_no, (name, feed) in enumerate(feeds.items(), start=1)
    )


def summarize_per_feed(
    feeds: Mapping[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarise each feed separately and union the results, tagged by ``source``. Empty feeds still get a row."""
    return stack(
        summarize(feed).select(lit(name).alias("source"), "*")
        for name, feed in feeds.items()
    )


def by_source(rows: DataFrame) -> DataFrame:
    """Format unioned rows for display: put ``source`` and ``row_no`` first and drop ``feed_no``."""
    data_cols = [name for name in rows.columns if name not in ("source", *FEED_ORDER)]
    return rows.select("source", "row_no", *data_cols)
