"""Everything that a refresh reports about its feeds' rows, from a single scan.

`audit_tables`, `missing_audit`, `cleaning_funnel`, `imputation_counts` and `distinct_values` give the same figures
one at a time, each with a scan and a shuffle of its own. Here only a few counts per feed and fault are collected.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    getbit,
    grouping,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from tillroll import schemas
from tillroll.functions.columns import null_bitmask
from tillroll.operators.cleaning import (
    DEFAULT_RULES,
    FAULT_CONDITIONS,
    CleaningRules,
    label_faults,
    parse_dates,
)
from tillroll.operators.dedup import count_duplicates
from tillroll.operators.feeds import FEED_ORDER, union_feeds
from tillroll.quality.profiling import distinct_values
from tillroll.sources.scratch import materialize

LABEL_COLUMNS = ("category", "purchase_location", "payment_method")

_GROUP_KEYS = ("per_id", "feed_no", "has_id", "fault")
_COLUMNS = schemas.SALE_SCHEMA.names


class FeedProfile:
    """The counts for some feeds. Making one runs the job; the methods only arrange its result."""

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        catalog: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._counted = materialize(_compute_feed_counts(feeds, rules))
        sums = [
            F.sum(name).alias(name)
            for name in self._counted.drop(
                *_GROUP_KEYS, "product_id", *LABEL_COLUMNS
            ).columns
        ]
        list_prices = F.sum(nvl2("price", "null_price", lit(0))).alias("list_prices")
        priced = self._counted.join(
            catalog.select("product_id", "price"), "product_id", "left"
        )
        counts = priced.groupBy(*_GROUP_KEYS).agg(*sums, list_prices).collect()
        self._feed_numbers = {
            name: number for number, name in enumerate(feeds, start=1)
        }
        self._all_rows = [row for row in counts if not row.per_id]
        self._first_rows = [row for row in counts if row.per_id]

    def shapes(self) -> list[Row]:
        """Each feed's size, null cells and repeats."""
        return [
            Row(
                table_name=name,
                row_count=(rows := self._in_feed(name, "rows")),
                column_count=len(_COLUMNS),
                null_cells=sum(
                    self._in_feed(name, f"null_{column}") for column in _COLUMNS
                ),
                duplicate_rows=rows - self._in_feed(name, "distinct_rows"),
                duplicate_keys=rows - _sum(self._first_rows, f"in_feed_{number}"),
            )
            for name, number in self._feed_numbers.items()
        ]

    def missing_values(self) -> list[Row]:
        """The nulls per feed and column, leaving out complete columns."""
        return [
            Row(
                source=name,
                column_name=column,
                missing_count=missing,
                missing_pct=round(missing / self._in_feed(name, "rows") * 100 * 100)
                / 100,
            )
            for name in self._feed_numbers
            for column in _COLUMNS
            if (missing := self._in_feed(name, f"null_{column}"))
        ]

    def funnel(self) -> list[Row]:
        """Rows before, removed and left at each step that drops rows. All null ids count as one id."""
        before = _sum(self._all_rows, "rows")
        distinct = _sum(self._all_rows, "distinct_rows")
        removed = {
            "duplicate_row": before - distinct,
            "duplicate_id": distinct - _sum(self._first_rows, "rows"),
        }
        steps = []
        for step_no, (step, count) in enumerate(
            (removed | _count_by_fault(self._first_rows)).items(), start=1
        ):
            after = before - count
            steps.append(
                Row(
                    step_no=step_no,
                    step=step,
                    rows_before=before,
                    rows_removed=count,
                    rows_after=after,
                )
            )
            before = after
        return steps

    def fills(self) -> list[Row]:
        """The missing numbers that cleaning meets, fills and leaves."""
        identified = [row for row in self._first_rows if row.fault != "missing_key"]
        return [
            Row(
                column_name=column,
                missing_count=(missing := _sum(identified, f"null_{column}")),
                filled_count=(
                    filled := (
                        _sum(identified, "list_prices")
                        if column == "price"
                        else missing
                    )
                ),
                still_missing=missing - filled,
            )
            for column in ("price", "discount", "quantity")
        ]

    def value_sets(self) -> DataFrame:
        """The cleaned values of the `LABELS` among the first rows that have all their ids."""
        return distinct_values(
            self._counted.filter("per_id AND fault IS DISTINCT FROM 'missing_key'"),
            LABEL_COLUMNS,
            "rows",
        )

    def losses(self) -> list[Row]:
        """Per feed, the transactions that it is first with, and those lost to each fault.

        Every row without an id counts as a transaction of its own, since it may well be one.
        """
        losses = []
        for name, number in self._feed_numbers.items():
            named = [
                row for row in self._first_rows if row.feed_no == number and row.has_id
            ]
            faulty = _count_by_fault(named)
            unnamed = self._in_feed(name, "null_transaction_id")
            faulty["missing_key"] += unnamed
            sound_rows = self._in_feed(name, "sound_rows")
            losses += [
                Row(
                    source=name,
                    transactions=_sum(named, "rows") + unnamed,
                    sound_rows=sound_rows,
                    **faulty,
                )
            ]
        return losses

    def _in_feed(self, name: str, measure: str) -> int:
        return _sum(
            (row for row in self._all_rows if row.feed_no == self._feed_numbers[name]),
            measure,
        )


def _sum(rows: Iterable[Row], measure: str) -> int:
    return sum(row[measure] for row in rows)


def _count_by_fault(rows: list[Row]) -> dict[str, int]:
    return {
        fault: _sum((row for row in rows if row.fault == fault), "rows")
        for fault in FAULT_CONDITIONS
    }


def _compute_feed_counts(
    feeds: Mapping[str, DataFrame], rules: CleaningRules
) -> DataFrame:
    """Counts over each feed's rows and, where ``per_id`` is true, over the first rows.

    The latter are told apart by feed, fault and labels, and by product if they lack a price.
    """
    raw = union_feeds(feeds).withColumns(
        {"nulls": null_bitmask(_COLUMNS), "date_text": col("transaction_date")}
    )
    content = [
        "feed_no",
        "date_text",
        *(name for name in _COLUMNS if name != "transaction_date"),
    ]
    kept = ["feed_no", "transaction_id", "product_id", "nulls", "fault", *LABEL_COLUMNS]
    versions = count_duplicates(
        label_faults(parse_dates(raw, rules.date_formats)), content, kept
    )

    in_feed = {
        f"in_feed_{number}": col("first.feed_no") == number
        for number in range(1, len(feeds) + 1)
    }
    # The second grouping, by feed and pattern of nulls, shrinks to a few rows per task before the shuffle.
    grouped = (
        versions.withColumn(
            "first", struct(*FEED_ORDER, "product_id", "nulls", "fault", *LABEL_COLUMNS)
        )
        .groupingSets(
            [["transaction_id"], ["feed_no", "nulls"]],
            "transaction_id",
            "feed_no",
            "nulls",
        )
        .agg(
            (grouping("transaction_id") == 0).alias("per_id"),
            F.min("first").alias("first"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_rows"),
            count_if(isnull("fault")).alias("sound_rows"),
            *[
                F.max(is_there.cast("int")).alias(name)
                for name, is_there in in_feed.items()
            ],
        )
    )
    lacks = {name: getbit("first.nulls", lit(bit)) for bit, name in enumerate(_COLUMNS)}
    rows = when(col("per_id"), 1).otherwise(col("copies"))
    terms = {"rows": rows} | {
        f"null_{name}": rows * is_null for name, is_null in lacks.items()
    }
    keys = {
        "feed_no": col("first.feed_no"),
        "has_id": isnotnull("transaction_id"),
        "fault": col("first.fault"),
        "product_id": when(lacks["price"] == 1, col("first.product_id")),
        **{name: col("first")[name] for name in LABEL_COLUMNS},
    }
    sums = [
        F.sum(name).alias(name)
        for name in (*terms, *in_feed, "distinct_rows", "sound_rows")
    ]
    return grouped.withColumns(keys | terms).groupBy("per_id", *keys).agg(*sums)
