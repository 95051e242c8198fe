"""Prefilter join inputs with a Bloom filter to minimize shuffling of full document text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, shiftright, struct, xxhash64

from tillroll.sources.scratch import materialize

# The filter size is clamped between 512 KB and 32 MB, regardless of the number of keys.
FEWEST_CELLS = 1 << 16
MOST_CELLS = 1 << 22
KEYS_PER_CELL = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. Each hash sets two bits in one 64-bit cell.

    An exact join always removes the false positives, so a saturated filter affects performance but not results.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame. The input is scanned twice, so it should be materialized."""
        n_cells = min(
            max(1 << (hashes.count() // KEYS_PER_CELL).bit_length(), FEWEST_CELLS),
            MOST_CELLS,
        )
        nonzero_cells = (
            hashes.toDF("hash")
            .groupBy(
                shiftright("hash", 12).bitwiseAND(n_cells - 1).cast("int").alias("cell")
            )
            .agg(
                expr(
                    "bit_or(shiftleft(1L, hash & 63) | shiftleft(1L, shiftright(hash, 6) & 63))"
                ).alias("bits")
            )
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        cell = self.cells[(hashes >> 12) & (len(self.cells) - 1)]
        return ((cell >> (hashes & 63)) & (cell >> ((hashes >> 6) & 63)) & 1).astype(
            bool
        )

    def may_hold_column(self, hashes: Column) -> Column:
        @arrow_udf("boolean")
        def may_hold(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy()))

        return may_hold(hashes)


def row_key() -> Column:
    """Return the join key between documents and findings: the ID and a text hash, as IDs may be null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into definite non-matches and possible matches, left-joining the latter to ``findings``.

    ``findings`` must have one row per ``row_key``. The non-matches bypass the join and are not shuffled.
    """
    findings = materialize(findings)
    may_match = BloomFilter.of(
        findings.select(xxhash64("row_key.doc_id"))
    ).may_hold_column(xxhash64("doc_id"))
    docs = docs.drop(*findings.drop("row_key").columns)
    joined = (
        docs.filter(may_match)
        .join(findings, row_key() == findings["row_key"], "left")
        .drop(findings["row_key"])
    )
    return docs.filter(~may_match), joined


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join documents to their findings, shuffling only the possible matches from `split_by_findings`."""
    unmatched, joined = split_by_findings(docs, findings)
    return unmatched.unionByName(joined, allowMissingColumns=True)
