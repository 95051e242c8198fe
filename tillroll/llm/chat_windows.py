r"""Format conversations as training windows within a token budget, using only built-in Spark SQL functions.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Window boundaries come from prefix sums of token
counts and always fall between turns. Each later window repeats the system turn and recent history for context.
Repeated turns are excluded from the loss mask, so each assistant response contributes to the loss exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from tillroll.functions.columns import alias_columns
from tillroll.operators.running import running_aggregate
from tillroll.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Conversations are packed in blocks of this many turns to bound task memory. Each block starts a new window.
BLOCK_TURNS = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the turns and tokens of history it may repeat."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def __post_init__(self):
        if self.max_tokens < 1 or not 0 <= self.history_turns < BLOCK_TURNS:
            raise ValueError(
                f"A window needs a token, and can repeat from 0 to {BLOCK_TURNS - 1} turns"
            )


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per group of up to four letters or digits, plus one per other non-space character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|[^ ]"))


def escape(text: Column) -> Column:
    r"""Escape text that resembles a special token: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Pack ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into training windows, one row per window.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are separate turns, a null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are dropped.

    Returns:
        ``conv_id``; ``first_turn``, the zero-based position of the first new turn; ``text`` and ``n_tokens``;
        ``n_repeated``, the number of leading turns repeated from earlier windows; ``loss_spans``, the ``start`` and
        ``end`` (exclusive) code point offsets of each new assistant response; and ``over_budget``, true when a single
        turn plus the system turn exceeds the budget. Such a turn gets its own window and is never truncated.
    """
    # Every block has a window. inline_outer stops Spark from inferring a non-empty filter that repeats the formatting.
    return format_blocks(turns, budget, count_tokens).select(
        "conv_id", inline_outer("windows")
    )


def format_blocks(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Like `format_windows`, but return an ordered ``windows`` array per ``conv_id`` and ``block`` of `BLOCK_TURNS` turns.

    Most conversations fit in one block, flagged ``is_whole``, so processing their windows together needs no extra shuffle.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    text = coalesce(col("text").cast("string"), lit(""))
    escaped_turns = turns.select(
        "conv_id", "turn", url_encode(role).alias("role"), escape(text).alias("text")
    )
    with_token_counts = _assign_blocks(escaped_turns, budget).withColumn(
        "tokens", count_tokens(_render_turn(struct("role", "text")))
    )
    turn_struct = struct("place", isnull("turn"), "turn", "role", "text", "tokens")
    blocks = with_token_counts.groupBy("conv_id", "block", "is_whole").agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        count_if(col("place") < col("block") * BLOCK_TURNS)
        .cast("int")
        .alias("borrowed"),
    )
    first_turn = col("turns")[0]
    with_token_offsets = blocks.withColumns(
        {
            "pinned": (
                (first_turn["role"] == SYSTEM) & (first_turn["place"] == 0)
            ).cast("int"),
            "before": _prefix_sums(col("turns.tokens")),
        }
    )
    with_window_starts = with_token_offsets.withColumn(
        "openings", _window_starts(budget)
    )
    return with_window_starts.select(
        "conv_id", "block", "is_whole", _render_windows(budget).alias("windows")
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted window back into the original ``role`` and ``text`` of each turn."""
    raw_turns = regexp_extract_all(
        text, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    )

    def decode_turn(parts: Column) -> Column:
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        transform(raw_turns, lambda raw_turn: split(raw_turn, "\n", 2)), decode_turn
    )


def extract_targets(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract the original, unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _assign_blocks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to a ``block``, replicating the system turn and preceding history into later blocks.

    Only multi-block conversations need each turn's position (``place``), which comes from a distributed running sum.
    """
    long_convs = materialize(
        turns.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > BLOCK_TURNS)
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    single_block_turns = turns.join(
        long_convs, join_condition, "left_anti"
    ).withColumns({"place": lit(0), "block": lit(0)})

    # Aggregate duplicate rows first to avoid skew, since a sort cannot spread them across partitions.
    distinct_turns = (
        turns.join(long_convs, join_condition, "left_semi")
        .groupBy(*turns.columns)
        .count()
    )
    sort_keys = [asc_nulls_last("turn"), "role", "text"]
    numbered_turns = running_aggregate(
        distinct_turns, "sum", ["count"], order_by=sort_keys, group_by=["conv_id"]
    )
    first_pos = col("running_count") - col("count")
    last_pos = col("running_count") - 1
    last_block = floor((col("total_count") - 1) / BLOCK_TURNS)
    is_system_prompt = (first_pos == 0) & (col("role") == SYSTEM)
    max_target_block = when(is_system_prompt, last_block).otherwise(
        floor((last_pos + budget.history_turns) / BLOCK_TURNS)
    )
    replicated_turns = numbered_turns.withColumn(
        "block",
        explode(
            sequence(
                floor(first_pos / BLOCK_TURNS), least(max_target_block, last_block)
            )
        ),
    ).repartition("conv_id", "block")

    min_pos = greatest(first_pos, col("block") * BLOCK_TURNS - budget.history_turns)
    max_pos = least(last_pos, (col("block") + 1) * BLOCK_TURNS - 1)
    system_positions = when(
        is_system_prompt & (min_pos > 0), array(first_pos)
    ).otherwise(array())
    positions = concat(
        system_positions,
        when(min_pos <= max_pos, sequence(min_pos, max_pos)).otherwise(array()),
    )
    multi_block_turns = replicated_turns.select(
        *turns.columns, "block", explode(positions).alias("place")
    )
    return single_block_turns.withColumn("is_whole", lit(True)).unionByName(
        multi_block_turns.withColumn("is_whole", lit(False))
    )


def _window_starts(budget: WindowBudget) -> Column:
    """Compute the indices of the first ``history`` turn and the first ``new`` turn for each window in a block."""
    token_offsets = col("before")
    n_pinned = col("pinned")
    available_tokens = budget.max_tokens - token_offsets[n_pinned]

    def start_window(new_start: Column) -> Column:
        history_budget = least(
            lit(budget.history_tokens),
            available_tokens
            - (token_offsets[new_start + 1] - token_offsets[new_start]),
        )
        candidate_starts = sequence(
            greatest(new_start - budget.history_turns, lit(0)), new_start
        )
        history_start = array_min(
            F.filter(
                candidate_starts,
                lambda start: token_offsets[new_start] - token_offsets[start]
                <= history_budget,
            )
        )
        return array(
            struct(
                greatest(coalesce(history_start, new_start), n_pinned).alias("history"),
                new_start.alias("new"),
            )
        )

    def add_turn(window_starts: Column, turn_idx: Column) -> Column:
        current = element_at(window_starts, -1)
        exceeds_budget = (
            token_offsets[turn_idx + 1] - token_offsets[current["history"]]
            > available_tokens
        )
        has_new_turn = turn_idx > greatest(current["new"], n_pinned)
        return when(
            exceeds_budget & has_new_turn, concat(window_starts, start_window(turn_idx))
        ).otherwise(window_starts)

    return aggregate(
        sequence("borrowed", size("turns") - 1), start_window(col("borrowed")), add_turn
    )


def _render_windows(budget: WindowBudget) -> Column:
    """Render the text and loss mask of each window in a block from the start indices in ``openings``."""
    token_offsets = col("before")
    n_pinned = col("pinned")

    def slice_window(window_start: Column, window_idx: Column) -> Column:
        history_start = window_start["history"]
        new_start = window_start["new"]
        end = coalesce(get("openings", window_idx + 1)["new"], size("turns"))
        turns = concat(
            F.slice("turns", 1, n_pinned),
            F.slice("turns", history_start + 1, end - history_start),
        )
        fields = {
            "first_turn": col("block") * BLOCK_TURNS + new_start - col("borrowed"),
            "turns": turns,
            "offsets": _prefix_sums(
                transform(turns, lambda turn: length(_render_turn(turn)))
            ),
            "n_tokens": token_offsets[n_pinned]
            + token_offsets[end]
            - token_offsets[history_start],
            "n_repeated": n_pinned + new_start - history_start,
        }
        return struct(*alias_columns(fields))

    def render_window(window: Column) -> Column:
        def build_loss_span(turn: Column, turn_idx: Column) -> Column:
            start = window["offsets"][turn_idx] + length(_turn_header(turn))
            span = struct(
                start.alias("start"),
                (window["offsets"][turn_idx + 1] - len(TURN_END)).alias("end"),
            )
            return when(
                (turn_idx >= window["n_repeated"]) & (turn["role"] == ASSISTANT), span
            )

        fields = {
            "first_turn": window["first_turn"],
            "text": array_join(transform(window["turns"], _render_turn), ""),
            "n_tokens": window["n_tokens"],
            "n_repeated": window["n_repeated"],
            "loss_spans": array_compact(transform(window["turns"], build_loss_span)),
            "over_budget": window["n_tokens"] > budget.max_tokens,
        }
        return struct(*alias_columns(fields))

    return transform(transform("openings", slice_window), render_window)


def _turn_header(turn: Column) -> Column:
    return concat(lit(TURN_START), turn["role"], lit("\n"))


def _render_turn(turn: Column) -> Column:
    return concat(_turn_header(turn), turn["text"], lit(TURN_END))


def _prefix_sums(numbers: Column) -> Column:
    """Return the exclusive prefix sums of an array, followed by its total."""
    initial = array(lit(0)).cast("array<bigint>")
    return aggregate(
        numbers, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )
