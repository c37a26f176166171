"""Format conversations as training windows within a token budget, using built-in Spark functions.

Each turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text contains
one of these three markers, it is escaped by adding a backslash after its ``<``, even if it already has some.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    inline_outer,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    transform,
)

from tillhouse.llm.frames import text_or_empty
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.scratch import materialize

OPEN_TURN = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_TURN = "</turn>\n"
MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
BYTES_PER_TOKEN = 4
# Per-turn overhead: three markers, the role and the newline.
TEMPLATE_TOKENS = 5


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: ``tokens`` in total, repeating at most ``history_turns`` earlier turns within ``history_tokens``.

    Conversations longer than ``block_turns`` are split into blocks of that many turns, which may run in
    different tasks. Each block starts a new window.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    block_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.block_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than block_turns"
            )


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{MARKER_LOOKAHEAD}", "<")


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Each window has ``text``, ``tokens``, ``first_turn`` (the 1-based position of its first new turn) and
    ``n_repeated`` (the number of context turns before it: a leading system turn and recent history).
    ``loss_spans`` gives the 0-based ``start`` and ``length``, in code points, of each new assistant turn's
    text, so each contributes to the loss exactly once. The ``tokens`` argument is the per-turn token count and
    defaults to an estimate from byte length. Oversized turns are not truncated; their window is ``over_budget``.

    Null roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept. Other columns are ignored.
    """
    estimated_tokens = (
        ceil(octet_length(text_or_empty()) / BYTES_PER_TOKEN) + TEMPLATE_TOKENS
    )
    normalized_turns = turns.select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (estimated_tokens if tokens is None else coalesce(tokens, estimated_tokens))
        .cast("long")
        .alias("tokens"),
    )
    sort_sql = "sort_array(collect_list(struct(position, is_unnumbered, turn, role, text, tokens)))"
    blocks = (
        _assign_blocks(normalized_turns, budget)
        .groupBy("conv_id", "block")
        .agg(
            expr(f"{sort_sql} AS turns"),
            expr(
                f"int(count_if(position <= block * {budget.block_turns})) AS borrowed"
            ),
        )
    )
    return _render_windows(_split_into_windows(blocks, budget), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` and the ``loss_text`` covered by its loss mask."""

    def parse_turn(rendered: Column) -> Column:
        parts = split(
            rendered.substr(lit(len(OPEN_TURN) + 1), length(rendered)), OPEN_TEXT
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    n_repeated = col("n_repeated")
    new_turns = F.filter(
        split("text", CLOSE_TURN),
        lambda rendered, index: (index >= n_repeated) & (rendered != ""),
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(col("text").substr(span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {
            "turns": transform(new_turns, parse_turn),
            "loss_text": array_join(targets, ""),
        }
    )


def _assign_blocks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``block``, copying the leading system turn and recent history into later blocks.

    Only long conversations need a ``position``. Their turns are ranked in range partitions, never in a single task.
    """
    block_size = budget.block_turns
    long_convs = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > block_size)
    )
    single_block_cols = {
        "position": lit(None).cast("long"),
        "block": lit(0).cast("long"),
    }
    if long_convs.isEmpty():
        return turns.withColumns(single_block_cols)

    sort_cols = ["is_unnumbered", "turn", "role", "text", "tokens"]
    numbered = with_row_number(
        join_null_safe(turns, long_convs, ["conv_id"]),
        sort_cols,
        "position",
        by=["conv_id"],
    )
    end_sql = f"CASE WHEN position = 1 AND role = 'system' THEN count ELSE position + {budget.history_turns} END"
    blocks_sql = f"explode(sequence((position - 1) DIV {block_size}, (least({end_sql}, count) - 1) DIV {block_size}))"
    short_conv_turns = join_null_safe(
        turns, long_convs, ["conv_id"], "left_anti"
    ).withColumns(single_block_cols)
    return short_conv_turns.unionByName(
        numbered.withColumn("block", expr(blocks_sql)).drop("count")
    )


def _split_into_windows(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window with its ``turns``. ``before[i]`` is the block's token count before turn i."""
    prefix_sums_sql = "aggregate(turns.tokens, array(0L), (sums, own) -> sums || array(element_at(sums, -1) + own))"
    pinned_sql = "int(turns[0].role = 'system' AND coalesce(turns[0].position, 1) = 1)"
    with_prefix_sums = blocks.withColumns(
        {"before": expr(prefix_sums_sql), "pinned": expr(pinned_sql)}
    )

    def fits_budget_sql(start_index: str) -> str:
        return (
            f"before[pinned] + before[i + 1] - before[{start_index}] <= {budget.tokens}"
        )

    # In each span, history starts at ``since`` and new turns start at ``first``.
    history_start_sql = f"""filter(
        sequence(greatest(i - {budget.history_turns}, pinned), greatest(i, pinned)),
        j -> j >= i OR (before[i] - before[j] <= {budget.history_tokens} AND {fits_budget_sql("j")}))[0]"""
    spans_sql = f"""aggregate(
        sequence(borrowed, size(turns) - 1),
        CAST(array() AS array<struct<first: int, since: int>>),
        (spans, i) -> CASE WHEN size(spans) > 0 AND (i = pinned OR {fits_budget_sql("element_at(spans, -1).since")}) THEN spans
                           ELSE spans || array(named_struct('first', i, 'since', {history_start_sql})) END)"""
    stop_sql = "coalesce(get(spans, n + 1).first, size(turns))"
    windows_sql = f"""transform(spans, (span, n) -> named_struct(
        'first_turn', block * {budget.block_turns} + span.first - borrowed + 1,
        'n_repeated', pinned + span.first - span.since,
        'turns', slice(turns, 1, pinned) || slice(turns, span.since + 1, {stop_sql} - span.since)))"""
    return with_prefix_sums.withColumn("spans", expr(spans_sql)).select(
        "conv_id", inline_outer(expr(windows_sql))
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    def render_turn(turn: Column, index: Column) -> Column:
        header = concat(lit(OPEN_TURN), escape(turn["role"]), lit(OPEN_TEXT))
        is_target = (turn["role"] == "assistant") & (index >= col("n_repeated"))
        return struct(
            header.alias("head"),
            escape(turn["text"]).alias("body"),
            is_target.alias("is_target"),
        )

    span_sql = "named_struct('start', so_far.at + length(turn.head), 'length', length(turn.body))"
    loss_spans_sql = f"""aggregate(
        written,
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
        (so_far, turn) -> named_struct(
            'at', so_far.at + length(turn.head) + length(turn.body) + {len(CLOSE_TURN)},
            'spans', if(turn.is_target, so_far.spans || array({span_sql}), so_far.spans)),
        done -> done.spans)"""
    rendered_turns = transform(
        "written", lambda turn: concat(turn["head"], turn["body"], lit(CLOSE_TURN))
    )
    return (
        windows.withColumn("written", transform("turns", render_turn))
        .withColumn(
            "tokens", expr("aggregate(turns.tokens, 0L, (total, own) -> total + own)")
        )
        .withColumns(
            {"text": array_join(rendered_turns, ""), "loss_spans": expr(loss_spans_sql)}
        )
        .select("conv_id", "first_turn", "n_repeated", "tokens", "text", "loss_spans")
        .withColumn("over_budget", col("tokens") > budget.tokens)
    )
