"""Named queries over a directory of corpus tables. Each is a function of ``(spark, data_dir)``.

Queries report on every row and replace long outputs with digests, so that two runs can be compared cheaply.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tillroll.functions.columns import explode_records
from tillroll.llm import (
    byte_bpe,
    decontamination,
    grading,
    language,
    line_rules,
    personal_data,
    toxicity,
    url_rules,
)
from tillroll.llm.fragments import Similarity
from tillroll.llm.identifiers import KINDS
from tillroll.llm.jaccard_join import JaccardJoin

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# The default URL policy, as (verdict, host, path) rules.
URL_POLICY = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer_model(tokenizer_dir: str | None = None) -> bytes:
    """Load the standard vocabulary as a serialized model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.serialize_model(
        byte_bpe.read_ranks(os.path.join(vocab_dir, VOCABULARY_FILE))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on 80% of the labels and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics, per-source boilerplate counts and quality filter result."""
    return line_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *line_rules.METRIC_COLUMNS,
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        col("removed_words").alias("n_removed_words"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: Sequence[tuple[str, str, str]] = URL_POLICY,
) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    rules = spark.range(1).select(
        explode_records(dict(zip(("verdict", "host", "path"), rule)) for rule in policy)
    )
    verdicts = url_rules.judge_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's emails, IP addresses, card and phone numbers, and identifiers detected from context."""

    def format_spans(spans_col: str) -> Column:
        return transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    doc_spans = personal_data.PersonalDataSearch(
        read_table(spark, data_dir, "documents")
    ).spans()
    return doc_spans.withColumn(
        "verified", personal_data.filter_verified_spans("spans")
    ).select(
        "doc_id",
        *map(count_spans, KINDS),
        _digest(format_spans("verified"), ",").alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
        count_spans(personal_data.DISCOVERED_KIND),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component and link count in the near-duplicate graph.

    Documents are linked if their three-word shingles have a Jaccard similarity of at least 90%.
    """
    join = JaccardJoin(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, min_pct=90),
    )
    link_counts = (
        join.link_counts().filter("n_links > 0").select("row_key", "n_links").distinct()
    )
    components = (
        join.components().join(link_counts, "row_key", "left").fillna(0, "n_links")
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded bytes."""
    model = load_tokenizer_model(tokenizer_dir)
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2(byte_bpe.decode("token_ids", model), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it meets the minimum grade of 1.

    Grades are 0 (low quality), 1 (good quality but toxic) and 2 (good quality and non-toxic).
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    grade = when(col("quality") == 0, 0).when(
        col("quality") == 1, 2 - coalesce("toxic", lit(0))
    )
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", grade.alias("grade"))
    )
    predictions = grading.grade_documents(
        docs, grading.fit_grading_model(docs, train_labels), min_grade=1
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)
