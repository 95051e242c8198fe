"""Allow or block URLs by nested host and path rules, using a sort-merge range join in plain Spark SQL.

All keys that share a prefix form one interval in sort order. With its labels reversed, a host is a prefix of its
subdomains (``org.example.`` of ``org.example.www.``), just as a rule's path is a prefix of the paths it matches.
These intervals nest but never partially overlap, so a sweep over rules and URLs in key order only needs a stack of
open intervals. The first sweep finds the rule hosts matching each URL, and the second finds the longest matching
path rule for each of those hosts. Neither side is broadcast, and the sweep is evenly partitioned, so one host may
span many tasks.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    startswith,
    struct,
    translate,
    try_element_at,
    when,
)

from tillroll.functions.columns import alias_columns
from tillroll.operators.lookup import lookup
from tillroll.operators.running import running_aggregate

ALLOW, BLOCK = "allow", "block"

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """Parse each ``url`` into ``host`` and ``path``, and add the best matching ``rule`` and its ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule (host plus path) takes precedence, then the
    longer host, then block. Rules without a host or a valid verdict are ignored, and a null path matches all paths.

    If no rule matches, the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and
    path. URLs without a host are blocked. Pages of a hot URL are spread across tasks by ``id_column`` to avoid skew.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    distinct_urls = parsed_pages.select(
        struct("host", "path").alias("place")
    ).distinct()
    rules = _deduplicate_rules(rules)

    host_matches = match_prefixes(
        distinct_urls.withColumn("key", _host_key(col("place.host"))),
        rules.select(col("host_key").alias("key")).distinct(),
    ).select("place", explode("stack.key").alias("host_key"))
    path_matches = match_prefixes(
        host_matches.select("place", _path_key(col("place.path")).alias("key")),
        rules.select(_path_key(col("path")).alias("key"), "choice"),
    )
    best_matches = path_matches.groupBy(col("place").alias("_place")).agg(
        F.max(try_element_at("stack", lit(-1))["choice"]).alias("_choice")
    )

    keyed_pages = parsed_pages.drop("_choice").withColumn(
        "_place", struct("host", "path")
    )
    fallback_verdict = when(col("host") == "", BLOCK).otherwise(default)
    return (
        lookup(keyed_pages, best_matches, "_place", spread_by=id_column)
        .withColumns(
            {
                "rule": col("_choice.rule"),
                "verdict": coalesce("_choice.verdict", fallback_verdict),
            }
        )
        .drop("_place", "_choice")
    )


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column of the prefixes that match each probe's binary ``key``, shortest first.

    The first column of ``prefixes`` must be a unique binary ``key``. The stack has one slot per nesting depth.
    Opening an interval overwrites the slot at its depth, and slots that no longer match the key are dropped.
    """
    open_event = struct(col("key").alias("at"), lit(1).alias("step"))
    close_event = struct(
        concat("key", lit(_UPPER_BOUND_SENTINEL)).alias("at"), lit(-1).alias("step")
    )
    endpoints = prefixes.select(
        struct("*").alias("prefix"), inline(array(open_event, close_event))
    )
    interval_starts = running_aggregate(
        endpoints, "sum", ["step"], order_by=["at"]
    ).filter("step = 1")
    max_depth = interval_starts.agg(F.max("running_step")).first()[0] or 1

    slots = {
        f"slot_{depth}": when(col("running_step") == depth + 1, col("prefix"))
        for depth in range(max_depth)
    }
    push_events = interval_starts.select(
        "prefix.key", lit(False).alias("is_probe"), *alias_columns(slots)
    )
    events = push_events.unionByName(
        probes.withColumn("is_probe", lit(True)), allowMissingColumns=True
    )
    filled = running_aggregate(
        events,
        "max",
        list(slots),
        order_by=["key", "is_probe", *probes.drop("key").columns],
    )
    stack = F.filter(
        array(*[f"running_{slot}" for slot in slots]),
        lambda slot: startswith("key", slot["key"]),
    )
    return filled.filter("is_probe").select(*probes.columns, stack.alias("stack"))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per ``host_key`` and ``path``, with a ``choice`` struct of precedence, name and verdict."""
    rule_name = concat("host", "path")
    precedence = length(rule_name).alias("length"), length("host").alias("host_length")
    return (
        rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .select(
            _host_key(col("host")).alias("host_key"),
            "path",
            struct(*precedence, rule_name.alias("rule"), "verdict").alias("choice"),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _path_key(path: Column) -> Column:
    """Build a sort key from host and path. Hosts contain no slash, so intervals of different hosts cannot overlap."""
    return concat("host_key", lit(b"/"), path.cast("binary"))
