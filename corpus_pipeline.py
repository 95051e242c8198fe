"""Corpus pipeline: language filtering, near-duplicate removal, decontamination, PII redaction and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All but
the last return the columns of ``documents``; other columns are dropped. Empty input produces empty output, and rows
with a null or duplicate id are evaluated on their own text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from tillroll.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language,
    personal_data,
)
from tillroll.llm.queries import read_table, load_tokenizer_model
from tillroll.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or no majority language, and fill in missing ``lang`` values.

    The language model is trained on documents that have a ``lang`` label. If there are none, the result is empty.
    """
    filtered_df = language.filter_by_language(docs, language.fit_language_model(docs))
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of each duplicate row.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Documents without words are not clustered and are retained.
    """
    return jaccard_join.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or an entire shorter item.

    Documents with null text are retained.
    """
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = personal_data.redact(docs.select(DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = byte_bpe.encode(docs, load_tokenizer_model())
    n_tokens = size("token_ids").cast("bigint")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
