"""Find segments that occur in more than one n-gram set, using exact counts over the whole corpus.

Nearly all segments are unique, so one row per segment would be by far the largest shuffle. Instead, each task emits
one packed array per *shard* of the hash range (12 bytes per segment), and only shared segments become rows. The
shard count scales with the corpus, keeping shard size bounded. A *hot* segment would skew its shard, so hot
segments are salted across dedicated shards and counted afterwards with a regular aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, least, lit, shiftleft, shiftright

from tillroll.llm.arrays import (
    to_list_array,
    concat_in_batches,
    mix_hash,
    distinct_indices_per_owner,
    run_offsets,
)
from tillroll.llm.fragments import ShingleSets, Signatures, Similarity
from tillroll.llm.prefilter import BloomFilter
from tillroll.llm.tasks import Columns, map_slices
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

SEGMENTS_PER_SHARD = 1 << 20
SEGMENTS_PER_FLUSH = 1 << 20

# A segment is hot if it occurs in at least this many texts of any one slice, as any frequent segment will.
CROWD = 4

_LOW_HALF = 0xFFFFFFFF
_MOST_COUNTED = 2**31 - 1


def find_hot_segments(found: Signatures, n_texts: int) -> pa.ListArray:
    """Return the hashes of a slice's hot segments, each listed under the first text that contains it."""
    _, first_indices, counts = np.unique(
        found.hashes, return_index=True, return_counts=True
    )
    first_indices = np.sort(first_indices[counts >= CROWD])
    text_indices = np.repeat(found.text, 1 << found.level)[first_indices]
    return to_list_array(
        found.hashes[first_indices].view(np.int64),
        np.bincount(text_indices, minlength=n_texts),
    )


def find_shared_segments(
    docs: DataFrame, similarity: Similarity, n_segments: int, crowded: DataFrame
) -> DataFrame:
    """Return an (``owner``, ``bucket``) row for each segment that an owner shares with another owner.

    Segments with the same owners get the same bucket, whose upper 32 bits hold the owner count.
    ``n_segments`` and ``crowded`` (the materialized hashes from `find_hot_segments`) only affect partitioning.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = max(n_segments // SEGMENTS_PER_SHARD, 4 * n_partitions).bit_length()
    hot_filter = BloomFilter.of(crowded)

    def extract_hash_owner_pairs(batch: pa.RecordBatch) -> np.ndarray:
        signatures = ShingleSets(batch["text"], similarity).signatures()
        return np.stack(
            [signatures.hashes, np.repeat(signatures.owner, 1 << signatures.level)],
            axis=1,
        )

    def pack_shards(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pairs in concat_in_batches(
            map(extract_hash_owner_pairs, slices), SEGMENTS_PER_FLUSH
        ):
            hashes, owners = pairs[distinct_indices_per_owner(*pairs.T)].T
            is_hot = hot_filter.may_hold(hashes)
            shards = (
                np.where(is_hot, mix_hash(hashes ^ owners), hashes) >> (64 - shard_bits)
            ).astype(np.int32)
            shards[is_hot] = ~shards[is_hot]
            order = np.argsort(shards)
            offsets = run_offsets(shards[order])
            yield {
                "shard": shards[order[offsets[:-1]]],
                # 32-bit hashes are sufficient within a shard, since a collision only adds a candidate.
                "signatures": to_list_array(
                    hashes[order].astype(np.int32), np.diff(offsets)
                ),
                "owners": to_list_array(owners[order].view(np.int64), np.diff(offsets)),
            }

    packed = map_slices(
        docs.select("text"),
        pack_shards,
        "shard int, signatures array<int>, owners array<bigint>",
    )
    rows = materialize(
        packed.groupBy("shard").applyInArrow(
            _count_shard, "owner bigint, bucket bigint, signature int"
        )
    )

    hot_rows = rows.filter("bucket IS NULL").drop("bucket")
    bucket = shiftleft(least(count("*"), lit(_MOST_COUNTED)), 32) + bit_xor(
        "owner"
    ).bitwiseAND(_LOW_HALF)
    buckets = (
        hot_rows.groupBy("signature")
        .agg(bucket.alias("bucket"))
        .filter(shiftright("bucket", 32) > 1)
    )
    shared_hot_rows = lookup(
        hot_rows, buckets, "signature", spread_by="owner", how="inner"
    )
    return (
        rows.filter("bucket IS NOT NULL").unionByName(shared_hot_rows).drop("signature")
    )


def _count_shard(packed: pa.Table) -> pa.Table:
    """Return a shard's shared segments with their buckets, or all segments with their signatures if it is salted."""
    signatures, owners = (
        pc.list_flatten(packed[name]).to_numpy() for name in ("signatures", "owners")
    )
    distinct_indices = distinct_indices_per_owner(owners.view(np.uint64), signatures)
    order = distinct_indices[np.argsort(signatures[distinct_indices])]
    signatures = signatures[order]
    owners = owners[order]
    if packed["shard"][0].as_py() < 0:
        return pa.table(
            {
                "owner": owners,
                "bucket": pa.nulls(len(owners), pa.int64()),
                "signature": signatures,
            }
        )

    offsets = run_offsets(signatures)
    sizes = np.diff(offsets)
    buckets = sizes << 32 | np.bitwise_xor.reduceat(owners, offsets[:-1]) & _LOW_HALF
    columns = {
        "owner": owners,
        "bucket": buckets.repeat(sizes),
        "signature": pa.nulls(len(owners), pa.int32()),
    }
    return pa.table(columns).filter((sizes > 1).repeat(sizes))
