"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row_key n_words host path rule verdict kept spans mentions lines set_id group toxicity token_ids
    lang_pred expected_grade label draw bytes count place block tokens _keeper _spans _changes _salt _place""".split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words. Different seeds are unlikely to produce the same words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 10))) for _ in range(n_words)
    )


LONG_TEXT = random_text(-1, 90_000)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (9004, "?! ... 42"),
    (9005, "Ünï ÇÖDE\u00a0İ 漢字 😀\x00\x1c end\u2028"),
    (9006, LONG_TEXT),
    (9007, "x" * 20_000),
    (9008, random_text(9008, 30)),
    (9008, random_text(9008, 30)),
    (9009, random_text(9009, 30)),
    (9009, random_text(9010, 31)),
    (None, random_text(9011, 32)),
    (None, None),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame of at most two partitions, with extra columns whose names collide with operator columns."""
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], lit("clash"))
    return make_df(spark, rows, schema_ddl).withColumns(extra_columns).coalesce(2)


def read_stored_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
