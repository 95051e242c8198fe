"""Small helpers for combining column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def apply_rule(column: ColumnOrName, rule: Callable[[Column], Column]) -> Column:
    """Apply a complex ``rule`` to ``column``, evaluating the input once however often it is referenced.

    Using ``transform`` also excludes the rule from whole-stage code generation. When inlined, a chain of
    regular expressions produces a method that the JVM is slow to compile, which was measured to make
    the stage two to three times slower.
    """
    return transform(array(column), rule)[0]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def null_bitmask(columns: Sequence[ColumnOrName]) -> Column:
    """Return a bitmask with bit n set when column n is null. Supports up to 63 columns."""
    return sum_of(
        when(isnull(column), 2**bit).otherwise(0) for bit, column in enumerate(columns)
    )


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: two nulls are equal, and null differs from any non-null value."""
    return ~equal_null(left, right)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a ``select`` expression that emits one row per record. Values may be columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame from a few records. Unlike ``createDataFrame``, this does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))
