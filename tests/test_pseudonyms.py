"""Test that pseudonymization hides customer identity, preserves other data and is stable across runs."""

from tests.builders import make_fact, sale
from tests.compare import assert_same_rows, select
from tillroll import schemas
from tillroll.plans.pseudonyms import pseudonymize_customers, token_table
from tillroll.queries import cleaning


def test_joining_token_table_restores_fact_rows(large_scale, data_dir, tmp_path):
    pseudonymized_df = cleaning.pseudonymize_customers(
        large_scale, data_dir, str(tmp_path)
    )
    assert not {"transaction_id", "customer_id", "customer_name", "secret"} & set(
        pseudonymized_df.columns
    )

    restored_df = pseudonymized_df.join(
        token_table(large_scale, str(tmp_path)).read(), "customer_token"
    )
    columns = [
        name
        for name in schemas.FACT_SCHEMA.names
        if name not in ("transaction_id", "customer_name")
    ]
    assert_same_rows(
        restored_df.select(columns).collect(),
        select(data_dir, f"SELECT {', '.join(columns)} FROM fact"),
    )


def test_tokens_are_stable_across_runs_and_differ_between_token_tables(spark, tmp_path):
    def tokenize(folder: str, *sales: tuple[int, int]) -> list[tuple[str, str]]:
        fact_df = make_fact(
            spark,
            [
                sale(key, customer_id=customer, price=float(key))
                for key, customer in sales
            ],
        )
        pseudonymized_df = pseudonymize_customers(
            fact_df, token_table(spark, str(tmp_path / folder))
        )
        return (
            pseudonymized_df.orderBy("price")
            .select("sale_token", "customer_token")
            .collect()
        )

    first, repeat_sale, second = tokenize("a", (1, 1), (2, 1), (3, 2))
    second_rerun, third = tokenize("a", (3, 2), (4, 3))
    [first_in_other_table] = tokenize("b", (1, 1))
    assert first.customer_token == repeat_sale.customer_token and second == second_rerun
    assert len({*first, *repeat_sale, *second, *third, *first_in_other_table}) == 9
