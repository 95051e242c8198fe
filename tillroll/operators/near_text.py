"""Fuzzy string matching within an edit distance of one or two, without an all-pairs comparison.

An edit inserts, deletes or substitutes one code point. Strings are compared in full, regardless of length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from tillroll.operators.feeds import stack
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

# One-edit matching works block by block, to avoid copying a long string once per character.
BLOCK_LENGTH = 256

# Two-edit matching splits each string into this many segments.
SEGMENTS = 5

# Buckets with more pairs than this are split further before any pairs are compared.
PAIRS_PER_BUCKET = 4096


def find_one_edit_links(
    texts: DataFrame, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) that connect all strings at edit distance 1, and no others.

    ``texts`` has a unique id ``node`` and a distinct ``text``. Two strings are one edit apart if deleting a
    character from one gives the other, or deleting the same position from both gives the same variant. Matches
    are linked to one representative rather than pairwise. Each window partition holds the strings sharing a
    deletion variant, so it is bounded by alphabet size times block length, regardless of the input size.
    """
    by_variant = Window.partitionBy("high", "low")
    by_deletion = Window.partitionBy("high", "low", "deleted")
    unmodified_node = F.max(when(col("deleted") == 0, col("node")))
    return (
        _deletion_fingerprints(texts, block_length)
        .withColumns(
            {
                "texts": count("*").over(by_variant),
                "whole": unmodified_node.over(by_variant),
            }
        )
        .filter("texts > 1")
        .select(
            "node",
            coalesce("whole", F.min("node").over(by_deletion)).alias("neighbour"),
        )
        .filter("node <> neighbour")
    )


def match_nearest_name(
    rows: DataFrame, reference: DataFrame, name: str, key: str
) -> DataFrame:
    """Add the key of the reference row with the closest name as ``match``, along with its edit ``distance``.

    Both DataFrames have the columns ``name`` and ``key``. Matching is case-insensitive, and the smallest key
    breaks ties. The new columns are null if no reference name is within two edits.

    Names within one edit of a reference name are matched first, without generating pairs. The denser a cluster
    of similar names is, such as one name with many model codes, the fewer remain for the pairwise search.
    """
    rows = materialize(rows.withColumn("probe", lower(name)))
    probes = rows.select(col("probe").alias("text")).dropna().distinct()
    candidates = (
        reference.dropna(subset=name)
        .groupBy(lower(name).alias("text"))
        .agg(F.min(key).alias("id"))
    )
    texts = _assign_node_ids(probes, candidates)
    one_edit_matches = materialize(_match_within_one_edit(texts))
    two_edit_matches = _near_pairs(
        texts.join(one_edit_matches, "node", "left_anti"), PAIRS_PER_BUCKET
    )
    best = (
        stack([one_edit_matches, two_edit_matches])
        .groupBy("node")
        .agg(F.min(struct("distance", "id")).alias("best"))
    )
    best_by_name = texts.join(best, "node").select(col("text").alias("probe"), "best")
    matched = lookup(rows, best_by_name, "probe", spread_by=key)
    return matched.withColumns(
        {"match": col("best.id"), "distance": col("best.distance")}
    ).drop("probe", "best")


def match_within_two_edits(
    probes: DataFrame, candidates: DataFrame, pairs_per_bucket: int = PAIRS_PER_BUCKET
) -> DataFrame:
    """Return each distinct pair of ``probe`` and candidate ``id`` with a Levenshtein ``distance`` of at most 2.

    Both inputs have a distinct ``text``, and candidates also have an ``id``. Two edits affect at most two
    segments of a candidate, so a matching pair is identical outside some two segments and shares the bucket
    that excludes them. Pairs in small buckets are compared directly. Oversized buckets are split recursively
    on the two excluded segments, the only parts that can still differ. There are no false negatives.
    """
    return _near_pairs(_assign_node_ids(probes, candidates), pairs_per_bucket).select(
        "probe", "id", "distance"
    )


def _assign_node_ids(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union probes and candidates, assign each a surrogate ``node`` id, and materialise the result."""
    texts = stack(
        [
            probes.withColumn("is_probe", lit(True)),
            candidates.withColumn("is_probe", lit(False)),
        ]
    )
    # A probe explodes into far more rows than a candidate, so distribute both evenly across partitions.
    return materialize(
        texts.repartition("text", "is_probe").withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _match_within_one_edit(texts: DataFrame) -> DataFrame:
    """Return the smallest (``distance``, ``id``) for each probe ``node`` with a match at distance 0 or 1.

    Uses the same windows as `find_one_edit_links`. If both variants or neither have a deletion, their
    ``deleted`` positions must be equal; if only one has a deletion, any position matches.
    """
    by_variant = Window.partitionBy("high", "low")
    by_deletion = Window.partitionBy("high", "low", "deleted")
    is_full = col("deleted") == 0
    full_id, shortened_id = (
        F.min(when(cond, col("id"))).over(by_variant) for cond in (is_full, ~is_full)
    )
    nearest_id = when(is_full, coalesce("whole", "shortened")).otherwise(
        least("whole", "alike")
    )
    distance = when(is_full & isnotnull("whole"), 0).otherwise(1)
    return (
        _deletion_fingerprints(texts, BLOCK_LENGTH)
        .withColumns({"whole": full_id, "shortened": shortened_id})
        .withColumn("alike", F.min("id").over(by_deletion))
        .filter(col("is_probe") & nearest_id.isNotNull())
        .groupBy("node")
        .agg(
            F.min(struct(distance.alias("distance"), nearest_id.alias("id"))).alias(
                "best"
            )
        )
        .select("node", "best.*")
    )


def _near_pairs(texts: DataFrame, pairs_per_bucket: int) -> DataFrame:
    """Match `_assign_node_ids` output within two edits, deduplicating id pairs before joining the text back."""
    entries = texts.select(
        "node",
        "is_probe",
        lit(0).cast("bigint").alias("bucket"),
        col("text").alias("rest"),
    )
    pairs = []
    while not pairs or not entries.isEmpty():
        shared = _filter_shared_buckets(
            _rebucket_by_segments(entries), pairs_per_bucket
        )
        probes = shared.filter("is_probe AND NOT crowded").select("bucket", "node")
        candidates = shared.filter("NOT is_probe AND NOT crowded").select(
            "bucket", col("node").alias("other")
        )
        pairs.append(probes.join(candidates, "bucket").drop("bucket"))
        entries = shared.filter("crowded").drop("crowded")
    return (
        stack(pairs)
        .distinct()
        .join(texts.select("node", col("text").alias("probe")), "node")
        .join(texts.select(col("node").alias("other"), "text", "id"), "other")
        .select(
            "node",
            "probe",
            "id",
            levenshtein("probe", "text", threshold=2).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _deletion_fingerprints(texts: DataFrame, block_length: int) -> DataFrame:
    """Hash the full deletion variant into (``high``, ``low``) for each block and ``deleted`` position within it.

    Positions are 1-based, and 0 means no deletion. A deletion shifts the next character into the block.
    """
    start = col("start")
    deleted_pos = col("deleted")
    other_cols = texts.drop("text").columns

    def hash_context(length: int) -> Column:
        return xxhash64(left("text", start), substr("text", start + length + 1))

    blocks = texts.withColumn(
        "start", explode(sequence(lit(0), F.length("text"), lit(block_length)))
    ).select(
        *other_cols,
        substring("text", start + 1, block_length).alias("block"),
        substring("text", start + block_length + 1, 1).alias("next"),
        hash_context(block_length).alias("outside_block"),
        hash_context(block_length + 1).alias("outside_next"),
    )
    after_deletion = concat(
        left("block", deleted_pos - 1), substr("block", deleted_pos + 1), "next"
    )
    variant = when(deleted_pos == 0, col("block")).otherwise(after_deletion)
    context = when(deleted_pos == 0, col("outside_block")).otherwise(
        col("outside_next")
    )
    return blocks.withColumn(
        "deleted", explode(sequence(lit(0), F.length("block")))
    ).select(
        *other_cols,
        "deleted",
        xxhash64(context, variant).alias("high"),
        xxhash64(variant, context).alias("low"),
    )


def _filter_shared_buckets(entries: DataFrame, pairs_per_bucket: int) -> DataFrame:
    """Keep entries whose bucket has both probes and candidates, flagging oversized buckets as ``crowded``."""
    is_probe = col("is_probe")
    bucket_stats = entries.groupBy("bucket").agg(
        (count_if(is_probe).cast("double") * count_if(~is_probe)).alias("pairs"),
        F.max(when(~is_probe, F.length("rest"))).alias("longest"),
    )
    # A two-character remainder cannot be split further; its bucket size is bounded by the alphabet.
    needs_split = (col("pairs") > pairs_per_bucket) & (col("longest") > 2)
    buckets = materialize(
        bucket_stats.filter("pairs > 0").select("bucket", needs_split.alias("crowded"))
    )
    return materialize(
        lookup(entries, buckets, "bucket", spread_by="node", how="inner").distinct()
    )


def _rebucket_by_segments(entries: DataFrame) -> DataFrame:
    """For each segment pair in ``rest``, hash everything else into ``bucket`` and keep the pair as the new ``rest``.

    Segment boundaries are based on the candidate's length. A probe is split once for each combination of length
    changes that up to two edits could cause in those two segments.
    """
    rest = col("rest")
    first = col("first")
    second = col("second")
    size = col("size")
    first_delta = col("first_growth")
    second_delta = col("second_growth")
    max_edits = when(col("is_probe"), 2).otherwise(0)
    remaining_edits = max_edits - F.abs(first_delta)
    splits = (
        entries.withColumn("rest_length", F.length(rest))
        .withColumn("first", explode(sequence(lit(0), lit(SEGMENTS - 2))))
        .withColumn("second", explode(sequence(first + 1, lit(SEGMENTS - 1))))
        .withColumn("first_growth", explode(sequence(-max_edits, max_edits)))
        .withColumn(
            "second_growth", explode(sequence(-remaining_edits, remaining_edits))
        )
        .withColumn("size", col("rest_length") - first_delta - second_delta)
    )

    def get_offset(segment: Column) -> Column:
        return (segment * size / SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substr(rest, start + 1, end - start)

    first_start = get_offset(first)
    first_end = get_offset(first + 1) + first_delta
    second_start = get_offset(second) + first_delta
    second_end = get_offset(second + 1) + first_delta + second_delta
    key_parts = (
        left(rest, first_start),
        slice_text(first_end, second_start),
        substr(rest, second_end + 1),
    )
    return splits.filter(
        (size >= 0) & (first_end >= first_start) & (second_end >= second_start)
    ).select(
        "node",
        "is_probe",
        xxhash64("bucket", size, first, second, *key_parts).alias("bucket"),
        concat(
            slice_text(first_start, first_end), slice_text(second_start, second_end)
        ).alias("rest"),
    )
