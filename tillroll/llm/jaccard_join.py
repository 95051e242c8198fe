"""An exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

The global n-gram order is partitioned into fragments (see `fragments`). The overlap of two sets is counted per
fragment and summed per pair. The fragments also drive candidate generation:

1. Matching sets are identical in a known minimum number of fine fragments. A global segment frequency count prunes
   sets with too few shared segments. The rest are bucketed by their rarest segments, which excludes boilerplate.
2. Buckets with the same leader (their most central set) are merged into a candidate cluster, or *circle*, so that
   near-duplicates are compared once rather than in every bucket.
3. N-grams are recomputed only for sets in a cluster. The overlap of a pair within a cluster is counted only if the
   pair passes the size and segment parity filters.

No step uses sampling or approximation. N-grams and sets are compared by hash, so collisions are the only source of
error. See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017), and Deng
et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillroll.functions.columns import alias_columns, sum_of
from tillroll.functions.numbers import total
from tillroll.llm.arrays import to_list_array, run_offsets, expand_runs
from tillroll.llm.fragments import PARITY_WORDS, ShingleSets, Similarity
from tillroll.llm.prefilter import row_key, split_by_findings
from tillroll.llm.segment_census import find_hot_segments, find_shared_segments
from tillroll.llm.tasks import Columns, add_text_columns
from tillroll.operators.components import connected_components
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

# Large clusters are split into tiles of about this many sets per side, which are distributed across tasks.
TILE_SETS = 1024

# Approximate limit on n-grams per side for tiles that carry them. They are compared one fragment at a time.
TILE_SHINGLES = 1 << 20
FRAGMENT_SHINGLES = 2048


class JaccardJoin:
    """Finds matching document pairs (links). The constructor scans the corpus and materializes intermediate results.

    Documents with identical n-grams share a ``set_id`` and are processed once. A text with no words has an empty
    set and never matches.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity = Similarity()):
        docs = docs.select("doc_id", "text")
        self._min_pct = similarity.min_pct
        self._documents = materialize(_compute_document_signatures(docs, similarity))
        self._sets = materialize(_distinct_sets(self._documents))

        runs = self._documents.select("set_id", inline("runs"))
        n_segments = runs.agg(total("segments")).first()[0]
        shared = find_shared_segments(
            docs, similarity, n_segments, self._documents.select(explode("crowded"))
        )
        self._circles = materialize(
            _circles(materialize(_select_rarest_buckets(shared, runs.distinct())))
        )
        self._contents = materialize(
            _contents(
                docs, self._sets.join(self._circles, "set_id", "left_semi"), similarity
            )
        )

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``set_id`` and ``n_shingles``."""
        return self._documents.select("row_key.doc_id", "set_id", "n_shingles")

    def links(self) -> DataFrame:
        """Return one row per matching pair of distinct sets: ``one``, ``other``, ``overlap`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate group. `components` avoids that cost.
        """
        return self._count_overlaps(
            self._pairs_across(self._circles.withColumn("group", col("set_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return each document's ``doc_id``, ``row_key`` and ``n_links``, the number of other rows it matches.

        Matches are verified and aggregated within tiles, so pairs are never materialized as rows. Comparisons are
        still quadratic in the distinct sets of a near-duplicate group. Exact duplicates are counted without being
        compared, since each set represents all its documents.
        """
        doc_counts = self._sets.select("set_id", "copies")
        tiles = self._tiles().groupBy("leader", "row", "column")
        per_set = materialize(
            tiles.applyInArrow(
                _make_tile_link_counter(self._min_pct), "set_id binary, copies bigint"
            )
            .unionByName(doc_counts)
            .groupBy("set_id")
            .agg((F.sum("copies") - 1).alias("n_links"))
            .filter("n_links > 0")
        )
        per_doc = lookup(
            self._documents.select("row_key", "set_id"),
            per_set,
            "set_id",
            spread_by="row_key",
        )
        return per_doc.select(
            "row_key.doc_id", "row_key", coalesce("n_links", lit(0)).alias("n_links")
        )

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``row_key``, ``n_shingles`` and connected component.

        A component is described by ``component_id`` (its smallest document id) and ``component_size``. ``keeper``
        flags the document with that id; null ids sort last, and ties are broken by a hash of the text.

        Each set is first compared with a single leader, which connects most of a near-duplicate group in linear
        time. A second pass then checks every candidate pair that is not yet connected.
        """
        groups = connected_components(
            _to_edges(self._count_overlaps(self._pairs_with_leaders()))
        )
        grouped = self._circles.transform(_with_group, groups)
        cross_edges = _to_edges(self._count_overlaps(self._pairs_across(grouped)))
        groups = connected_components(
            cross_edges.unionByName(groups.withColumnRenamed("root", "neighbour"))
        )

        documents = self._documents.select("row_key", "set_id", "n_shingles")
        sets = materialize(self._sets.transform(_with_group, groups))
        group_stats = sets.groupBy("group").agg(
            F.min("first")["row_key"].alias("kept"), F.sum("copies").alias("size")
        )
        per_set = lookup(
            sets, group_stats, "group", spread_by="set_id", how="inner"
        ).filter("size > 1")
        canonical_key = coalesce("kept", "row_key")
        return lookup(
            documents,
            per_set.select("set_id", "kept", "size"),
            "set_id",
            spread_by="row_key",
        ).select(
            "row_key.doc_id",
            "row_key",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            coalesce("size", lit(1)).alias("component_size"),
            (canonical_key == col("row_key")).alias("keeper"),
        )

    def _tiles(self) -> DataFrame:
        """Split each cluster into blocks and replicate each set's n-grams to every tile that involves its block.

        Two sets may share several clusters. ``earlier`` lists a set's preceding clusters to avoid double counting.
        """
        member_sizes = self._circles.join(
            self._contents.select("set_id", "n_shingles"), "set_id"
        )
        min_blocks = greatest(
            count("*") / TILE_SETS, F.sum("n_shingles") / TILE_SHINGLES
        )
        block_counts = member_sizes.groupBy("leader").agg(
            ceil(min_blocks).alias("blocks")
        )
        clusters_per_set = (
            lookup(
                self._circles, block_counts, "leader", spread_by="set_id", how="inner"
            )
            .groupBy("set_id")
            .agg(sort_array(collect_list(struct("leader", "blocks"))).alias("circles"))
        )
        block = pmod(xxhash64("set_id"), col("circle.blocks"))
        return (
            clusters_per_set.join(self._sets.select("set_id", "copies"), "set_id")
            .join(
                self._contents.select("set_id", flatten("segments").alias("shingles")),
                "set_id",
            )
            .select("*", posexplode("circles").alias("place", "circle"))
            .withColumn("met", explode(sequence(lit(0), col("circle.blocks") - 1)))
            .select(
                "circle.leader",
                least(block, "met").alias("row"),
                greatest(block, "met").alias("column"),
                block.alias("block"),
                "set_id",
                "copies",
                "shingles",
                transform(
                    F.slice("circles.leader", 1, "place"),
                    lambda leader: xxhash64(leader),
                ).alias("earlier"),
            )
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set with its most central leader among those that pass the size and parity filters."""
        members = self._circles.filter("set_id <> leader").join(
            self._profiles("a"), "set_id"
        )
        leaders = self._profiles("b").withColumnRenamed("set_id", "leader")
        pairs = lookup(
            members,
            leaders,
            "leader",
            spread_by="set_id",
            how="inner",
            key_source=self._circles,
        )
        best_leader = F.max(struct("centrality", "leader"))["leader"].alias("other")
        return (
            pairs.filter(self._may_link())
            .groupBy(col("set_id").alias("one"))
            .agg(best_leader)
        )

    def _pairs_across(self, grouped: DataFrame) -> DataFrame:
        """Return pairs from the same cluster but different groups that pass the size and parity filters.

        At least one set in each pair is outside the cluster's largest group, so that group is never self-joined.
        """
        tile_grids = (
            grouped.groupBy("leader", "group")
            .count()
            .groupBy("leader")
            .agg(
                F.max(struct("count", "group")).alias("largest"),
                F.sum("count").alias("sets"),
            )
            .select(
                "leader",
                col("largest.group").alias("main_group"),
                ceil((col("sets") - col("largest.count")) / TILE_SETS).alias("rows"),
                ceil(col("sets") / TILE_SETS).alias("columns"),
            )
            .filter("rows > 0")
        )
        members = lookup(
            grouped,
            tile_grids,
            "leader",
            spread_by="set_id",
            how="inner",
            key_source=self._circles,
        )
        members = materialize(members)

        def assign_tiles(
            sets: DataFrame, side: str, salt: str, replicate: str
        ) -> DataFrame:
            salted = sets.join(self._profiles(side), "set_id").withColumn(
                salt, pmod(F.hash("set_id"), col(salt))
            )
            return salted.withColumn(
                replicate, explode(sequence(lit(0), col(replicate) - 1))
            ).alias(side)

        return (
            assign_tiles(
                members.filter("group <> main_group"),
                "a",
                salt="rows",
                replicate="columns",
            )
            .join(
                assign_tiles(members, "b", salt="columns", replicate="rows"),
                ["leader", "rows", "columns"],
            )
            .filter(
                expr("b.group = b.main_group OR a.group < b.group") & self._may_link()
            )
            .select(
                least("a.set_id", "b.set_id").alias("one"),
                greatest("a.set_id", "b.set_id").alias("other"),
            )
            .distinct()
        )

    def _profiles(self, side: str) -> DataFrame:
        """Select set sizes and parities for one join side, as scalar columns so they compile to a tight loop."""
        parity_cols = {
            f"{side}_{i}": coalesce(col("parities")[i], lit(0))
            for i in range(PARITY_WORDS)
        }
        return self._contents.select(
            "set_id",
            col("n_shingles").alias(f"{side}_size"),
            *alias_columns(parity_cols),
        )

    def _may_link(self) -> Column:
        """Build the size and parity filter for candidate pairs.

        The size difference and the Hamming distance between parities are both lower bounds on the symmetric difference.
        """
        xor_words = (
            col(f"a_{i}").bitwiseXOR(col(f"b_{i}")) for i in range(PARITY_WORDS)
        )
        min_difference = greatest(
            F.abs(col("a_size") - col("b_size")), sum_of(map(bit_count, xor_words))
        )
        return (100 + self._min_pct) * min_difference <= (100 - self._min_pct) * (
            col("a_size") + col("b_size")
        )

    def _count_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the pairs that meet the similarity threshold."""
        segments = self._contents.select("set_id", posexplode("segments"))
        fragment_overlaps = (
            pairs.join(segments.toDF("one", "fragment", "ones"), "one")
            .join(segments.toDF("other", "fragment", "others"), ["other", "fragment"])
            .withColumn("overlap", size(array_intersect("ones", "others")))
            .withColumn("union", size("ones") + size("others") - col("overlap"))
        )
        return (
            fragment_overlaps.groupBy("one", "other")
            .agg(F.sum("overlap").alias("overlap"), F.sum("union").alias("union"))
            .filter(100 * col("overlap") >= self._min_pct * col("union"))
            .select(
                "one",
                "other",
                "overlap",
                (col("overlap") / col("union")).alias("similarity"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the canonical document of each connected component, deduplicating rows with the same id and text."""
    duplicates = (
        JaccardJoin(docs, similarity)
        .components()
        .groupBy("row_key", col("keeper").alias("_keeper"))
        .count()
        .filter("NOT _keeper OR count > 1")
        .drop("count")
    )
    unique, joined = split_by_findings(docs, duplicates)
    return unique.unionByName(
        joined.filter("_keeper IS NOT FALSE")
        .drop("_keeper")
        .dropDuplicates(["doc_id", "text"])
    )


def _compute_document_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's set id and size, segment ``runs`` for counting, and hot (``crowded``) segments."""

    def compute_signatures(texts: pa.Array) -> Columns:
        sets = ShingleSets(texts, similarity)
        sigs = sets.signatures()
        runs = {
            "owner": sigs.owner.view(np.int64),
            "segments": 1 << sigs.level,
            "needed": sigs.needed,
        }
        return {
            "set_id": [digest.tobytes() for digest in sets.digests],
            "n_shingles": sets.sizes,
            "runs": to_list_array(
                pa.record_batch(runs).to_struct_array(),
                np.bincount(sigs.text, minlength=len(texts)),
            ),
            "crowded": find_hot_segments(sigs, len(texts)),
        }

    schema = """set_id binary, n_shingles bigint, crowded array<bigint>,
        runs array<struct<owner: bigint, segments: int, needed: int>>"""
    return add_text_columns(
        docs.select(row_key().alias("row_key"), "text"), compute_signatures, schema
    ).drop("text")


def _distinct_sets(documents: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its ``first`` document and its document count, ``copies``."""
    sort_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    by_set = documents.filter("n_shingles > 0").groupBy("set_id")
    return by_set.agg(F.min(sort_key).alias("first"), count("*").alias("copies"))


def _select_rarest_buckets(shared_segments: DataFrame, runs: DataFrame) -> DataFrame:
    """Prefix-filter each set's buckets without losing any match, and compute its ``centrality``.

    Matching sets share at least ``needed`` segments, so the rarest shared one is not among the ``needed - 1`` most
    frequent of either set. Centrality is high when a set's segments are frequent, as for an original document with
    many edited copies.
    """
    run_window = Window.partitionBy("owner", "set_id")
    cumulative_count = F.sum("count").over(run_window.orderBy(desc("bucket")))
    mean_frequency = F.sum(col("count") * shiftright("bucket", 32)).over(
        run_window
    ) / col("segments")
    return (
        shared_segments.repartition("owner")
        .groupBy("owner", "bucket")
        .count()
        .join(runs, "owner")
        .withColumns(
            {"is_rare": cumulative_count >= col("needed"), "centrality": mean_frequency}
        )
        .filter("is_rare")
        .groupBy("set_id", "bucket")
        .agg(F.max("centrality").alias("centrality"))
    )


def _circles(buckets: DataFrame) -> DataFrame:
    """Map each set to the ``leader`` (most central set) of each shared bucket, with the leader's ``centrality``."""
    leaders = (
        buckets.groupBy("bucket")
        .agg(
            F.max(struct("centrality", col("set_id").alias("leader"))).alias("best"),
            count("*").alias("sets"),
        )
        .filter("sets > 1")
        .select("bucket", "best.*")
    )
    members = lookup(
        buckets.drop("centrality"), leaders, "bucket", spread_by="set_id", how="inner"
    )
    return members.groupBy("leader", "set_id").agg(
        F.max("centrality").alias("centrality")
    )


def _contents(docs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute ``segments`` and ``parities`` for the given distinct sets from each set's first document."""

    def compute_segments(texts: pa.Array) -> Columns:
        shingles = ShingleSets(texts, similarity)
        return {
            "n_shingles": shingles.sizes,
            "segments": shingles.segments(),
            "parities": shingles.parities(),
        }

    _, joined = split_by_findings(docs, sets.select("first.row_key", "set_id"))
    texts = (
        joined.filter("set_id IS NOT NULL")
        .dropDuplicates(["set_id"])
        .select("set_id", "text")
    )
    schema = "n_shingles bigint, segments array<array<bigint>>, parities array<bigint>"
    return add_text_columns(texts, compute_segments, schema).drop("text")


def _make_tile_link_counter(min_pct: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that sums, for each set in a tile, the ``copies`` of the sets it matches in that tile."""

    def count_links(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        doc_counts = tile["copies"].to_numpy()
        rows, columns = (block == tile[side][0].as_py() for side in ("row", "column"))
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        overlaps = _overlap_matrix(tile["shingles"], rows, columns)
        is_match = 100 * overlaps >= min_pct * (
            sizes[rows, None] + sizes[columns] - overlaps
        )
        is_match &= _overlap_matrix(tile["earlier"], rows, columns) == 0
        if (rows & columns).any():
            is_match = np.triu(is_match, 1)
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[rows] += is_match @ doc_counts[columns]
        link_counts[columns] += doc_counts[rows] @ is_match
        return pa.table({"set_id": tile["set_id"], "copies": link_counts}).filter(
            link_counts > 0
        )

    return count_links


def _overlap_matrix(
    sets: pa.ChunkedArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in the ``rows`` mask with every other set in the ``columns`` mask."""
    values = pc.list_flatten(sets).to_numpy()
    order = np.argsort(values)
    set_idx = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())[
        order
    ]
    counts = np.diff(run_offsets(values[order]))
    set_idx, (value_idx, _) = set_idx[np.repeat(counts > 1, counts)], expand_runs(
        counts[counts > 1]
    )

    overlaps = np.zeros((rows.sum(), columns.sum()), np.int64)
    fragment_idx, position = np.divmod(value_idx, FRAGMENT_SHINGLES)
    bounds = run_offsets(fragment_idx)
    for start, end in zip(bounds, bounds[1:]):
        incidence = np.zeros((len(sets), position[end - 1] + 1), np.float32)
        incidence[set_idx[start:end], position[start:end]] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps


def _to_edges(links: DataFrame) -> DataFrame:
    return links.select(col("one").alias("node"), col("other").alias("neighbour"))


def _with_group(sets: DataFrame, groups: DataFrame) -> DataFrame:
    roots = groups.withColumnRenamed("node", "set_id")
    return (
        sets.join(roots, "set_id", "left")
        .withColumn("group", coalesce("root", "set_id"))
        .drop("root")
    )
