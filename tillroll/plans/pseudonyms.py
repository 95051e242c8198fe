"""Pseudonymize sales so they can be shared for customer analysis without customer or transaction identifiers.

Masking hides contact details but leaves ids and names readable. Here each customer gets a random token instead, and
each sale a token derived from its id and a random secret. Neither can be reversed by brute-forcing the ids.

This is not anonymization. Anyone who also has a copy with ids, such as the masked feeds, can re-identify most sales
by date, product and price, so the two datasets must not be shared with the same recipients.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, sha2, substring, uuid

from tillroll.operators.lookup import lookup
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.scratch import materialize

TOKEN_TABLE = "customer_tokens"
TOKEN_LENGTH = 32

_TOKEN_COLUMN_MAP = {"transaction_id": "sale_token", "customer_id": "customer_token"}


def token_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of tokens and secrets by customer id. Anyone with read access can reverse the pseudonyms."""
    return KeyedTable(spark, output_dir, TOKEN_TABLE, "customer_id")


def pseudonymize_customers(fact: DataFrame, tokens: KeyedTable) -> DataFrame:
    """Replace transaction and customer ids with ``sale_token`` and ``customer_token``, and drop the customer name.

    New customers are added to the token table. Tokens are stable for as long as that table is retained, so
    datasets shared at different times can be analysed together.
    """
    sales = materialize(fact.drop("customer_name"))
    customers = sales.select("customer_id").distinct()
    new_tokens = customers.withColumns(
        {"customer_token": _hash_token(uuid()), "secret": _hash_token(uuid())}
    )
    tokens.upsert(new_tokens, keep="first", key_source=customers)
    return (
        lookup(sales, tokens.read(), "customer_id", spread_by="transaction_id")
        .withColumn(
            "sale_token", _hash_token(concat_ws(":", "secret", "transaction_id"))
        )
        .select(*[_TOKEN_COLUMN_MAP.get(name, name) for name in sales.columns])
    )


def _hash_token(text: Column) -> Column:
    return substring(sha2(text, 256), 1, TOKEN_LENGTH)
