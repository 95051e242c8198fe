"""Test the corpus pipeline end to end, from documents to tokens. The email address is synthetic."""

import re
from pathlib import Path

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_text
from tillroll.llm import byte_bpe, queries

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = random_text(50, 12)


def make_corpus_df(spark, rows):
    return documents(
        spark,
        [(doc_id, text, "xx" if doc_id else None, None, None) for doc_id, text in rows],
        COLUMNS,
    )


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, [(1, PASSAGE)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, folder):
    clean_rows = [(1, random_text(1, 100)), (2, random_text(2, 100))]
    dropped_rows = [
        (3, "123 456"),
        (4, random_text(1, 100)),
        (5, random_text(2, 97)),
        (6, f"{random_text(6, 50)} {PASSAGE}"),
    ]
    pii_row = (7, f"{random_text(7, 50)} ada@mail.example")
    make_corpus_df(
        spark, [*clean_rows, *dropped_rows, pii_row, *EDGE_CASE_ROWS]
    ).write.parquet(f"{folder}/documents.parquet")

    decoded_text = byte_bpe.decode("token_ids", queries.load_tokenizer_model()).cast(
        "string"
    )
    rows_with_letters = {
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    }
    actual = (
        corpus_pipeline.run(spark, folder)
        .select("doc_id", decoded_text, "lang")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (*row, "xx")
        for row in [
            *clean_rows,
            (7, f"{random_text(7, 50)} [EMAIL]"),
            *rows_with_letters,
        ]
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input_and_drops_extra_columns(spark, folder, name, stage):
    result_df = stage(spark, make_corpus_df(spark, []), folder)
    assert result_df.collect() == []
    assert name == "tokens" or result_df.dtypes == make_df(spark, [], COLUMNS).dtypes


def test_readme_example_runs(spark, data_root, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example,
        {
            "spark": spark,
            "data_dir": str(data_root / "sf0.001"),
            "output_dir": str(tmp_path),
        },
    )
    assert spark.read.parquet(str(tmp_path / "tokens")).count() > 50
