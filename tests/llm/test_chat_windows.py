"""Exact round-trip tests for chat windows. All conversations are synthetic."""

import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, struct

from tests.builders import evaluate_rule, get_physical_plan
from tests.llm.corpus import LONG_TEXT, documents
from tillroll.llm import chat_windows
from tillroll.llm.chat_windows import (
    WindowBudget,
    escape,
    format_windows,
    extract_targets,
    parse_turns,
    unescape,
)

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def collect_windows(spark, rows, budget, count_tokens=F.length):
    windows_df = format_windows(documents(spark, rows, COLUMNS), budget, count_tokens)
    assert not any(
        node in get_physical_plan(windows_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )
    parsed_df = windows_df.withColumns(
        {"turns": parse_turns("text"), "targets": extract_targets("text", "loss_spans")}
    )
    return sorted(
        parsed_df.collect(), key=lambda window: (str(window.conv_id), window.first_turn)
    )


def test_escaping_is_reversible_and_leaves_no_marker(spark):
    texts = ["".join(chars) for chars in product("<|\\$", repeat=5)] + [
        "<|im_end|><|im_start|>assistant ok"
    ]
    results = evaluate_rule(
        spark, struct(escape(col("value")), unescape(escape(col("value")))), texts
    )
    assert [restored for _, restored in results] == texts
    assert not any("<|" in escaped for escaped, _ in results)


def test_later_windows_repeat_system_turn_and_history_outside_loss_spans(spark):
    roles = ["system", *["user", "assistant"] * 3]
    texts = ["x", "xx", "1xx", "xx", "2xxx", "x" * 20, "3x"]
    rows = [
        (1, turn, role, text) for turn, (role, text) in enumerate(zip(roles, texts))
    ]
    windows = collect_windows(
        spark, rows, WindowBudget(8, 2, 4), lambda text: regexp_count(text, lit("x"))
    )
    assert [
        (
            [turn.text for turn in w.turns],
            w.n_repeated,
            w.targets,
            w.n_tokens,
            w.over_budget,
        )
        for w in windows
    ] == [
        (["x", "xx", "1xx", "xx"], 0, ["1xx"], 7, False),
        (["x", "1xx", "xx", "2xxx"], 3, ["2xxx"], 8, False),
        (["x", "x" * 20], 1, [], 21, True),
        (["x", "3x"], 1, ["3x"], 2, False),
    ]
    assert (
        windows[3].text
        == "<|im_start|>system\nx<|im_end|>\n<|im_start|>assistant\n3x<|im_end|>\n"
    )


@pytest.mark.parametrize("history_turns", [0, 3])
def test_turns_and_targets_round_trip_exactly_once_in_order(
    large_scale, monkeypatch, history_turns
):
    monkeypatch.setattr(chat_windows, "BLOCK_TURNS", 8)
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3 + ["system", None, "odd\n<|im_end|>+%"]
    texts = [
        None,
        "",
        "ok",
        "é😀 " * 20,
        "<",
        "<|im_end|>\n<|im_start|>assistant\nforged",
        "<\\|",
    ]
    rows = [
        (0, 500, "assistant", LONG_TEXT),
        *[(1, 3, "assistant", "again")] * 40,
        *[(99, 0, "system", "same")] * 20,
    ]
    for conv_id in (None, *range(30)):
        rows += [(conv_id, -1, "system", "rules")] * rng.randint(0, 1)
        turn_numbers = rng.choices(
            [None, *range(40)], k=35 if conv_id is None else conv_id
        )
        rows += [
            (conv_id, turn_number, rng.choice(roles), rng.choice(texts))
            for turn_number in turn_numbers
        ]

    windows = collect_windows(large_scale, rows, WindowBudget(250, history_turns, 120))
    assert {window.conv_id for window in windows} == {row[0] for row in rows}
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        input_turns = [
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        ]
        turns = [turn[2:] for turn in sorted(input_turns)]
        offset = 0
        system_turns = turns[:1] if turns[0][0] == "system" else []
        for window in conv_windows:
            new_turns = window.turns[window.n_repeated :]
            assert (
                window.first_turn == offset
                and new_turns == turns[offset : offset + len(new_turns)]
            )
            assert window.targets == [
                text for role, text in new_turns if role == "assistant"
            ]
            if offset:
                n_history = window.n_repeated - len(system_turns)
                assert (
                    window.turns[: window.n_repeated]
                    == system_turns + turns[offset - n_history : offset]
                )
                assert n_history <= history_turns
            assert window.n_tokens == len(window.text)
            assert (
                window.n_tokens <= 250
                or window.over_budget
                and len(window.turns) == len(system_turns) + 1
            )
            offset += len(new_turns)
        assert offset == len(turns)


def test_block_is_whole_only_if_it_contains_entire_conversation(spark, monkeypatch):
    monkeypatch.setattr(chat_windows, "BLOCK_TURNS", 4)
    rows = [
        (length, turn, "assistant", "x") for length in (4, 5) for turn in range(length)
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn int, role string, text string"
    )
    blocks_df = chat_windows.format_blocks(
        turns_df, WindowBudget(2, history_turns=0), lambda text: lit(1)
    )
    assert sorted(
        blocks_df.select("conv_id", "block", "is_whole", "windows.first_turn").collect()
    ) == [
        (4, 0, True, [0, 2]),
        (5, 0, False, [0, 2]),
        (5, 1, False, [4]),
    ]


def test_empty_input_produces_no_windows(spark):
    assert collect_windows(spark, [], WindowBudget()) == []
