"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillroll.llm.tasks import sanitized_text
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Materialize up to ``max_examples`` distinct texts, each with its ``label`` and a pseudorandom key (``draw``).

    Ids are sampled by hash, so the result is independent of partitioning and row order. Null labels and labels
    with no matching document are ignored. If an id or text has multiple labels, the maximum is used.
    """
    valid_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.max(col(label_col).try_cast("int")).alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # This fraction of the hash range almost certainly holds the lowest hashes. Prefilter to it to keep the sort task small.
    sample_fraction = (2 * max_examples + 100) / max(valid_labels.count(), 1)
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        valid_labels.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(id_hash)
        .limit(max_examples)
    )
    # Broadcast the sample (at most max_examples rows) to avoid shuffling the corpus.
    sampled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = top_n_per_group(
        sampled_docs.withColumn("draw", xxhash64("text")), ["doc_id"], ["draw"], 1
    )
    return materialize(
        deduplicated_docs.groupBy("draw", "text").agg(F.max("label").alias("label"))
    )
