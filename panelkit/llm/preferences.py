"""Build preference examples from chosen and rejected conversations using only DataFrame operations.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form a completion, with a
loss mask that marks the assistant's messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.columns import aggregate, with_sql_columns
from panelkit.storage import spool

SIDES = ("chosen", "rejected")
TURNS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style template that renders each turn as: start marker, role, newline, text, end marker, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        rendered = F.transform(
            turns,
            lambda turn: F.concat(self._header(turn), self._body(turn), F.lit("\n")),
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the spans of `trained_role` texts and end markers, as 0-based [start, end) in rendered characters."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct((end + 1).alias("length"), spans.alias("spans"))

        init = F.struct(
            F.lit(0).alias("length"),
            F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
        )
        return F.aggregate(turns, init, accumulate_spans)["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.start), self._defused(turn["role"]), F.lit("\n"))

    def _body(self, turn: Column) -> Column:
        return F.concat(self._defused(turn["text"]), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so the text cannot inject a fake turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build preference pairs from two DataFrames of `conv_id`, `turn`, `role` and `text` with matching turn numbering.

    Returns `conv_id`, `piece`, `n_prompt_turns`, `prompt`, `chosen`, `chosen_mask`, `rejected`, `rejected_mask` and
    `usable` (true if both masks are non-empty). Each row is a chunk (`piece`) of `piece_turns` turn numbers, so no task
    collects an unbounded conversation. Nearly all fit in one chunk. Concatenating chunks in order gives the full text.

    Null text becomes an empty string and a null role becomes `unknown`. Ties on turn number are broken by role and
    text, and null turn numbers sort last in chunk 0. Duplicate rows count once. A side that is missing or has no turns
    after the prompt gets an empty completion. Other columns and rows with a null `conv_id` are ignored.
    """
    turn = "struct(turn IS NULL AS unnumbered, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text)"
    side_dfs = (
        df.selectExpr(
            "conv_id",
            f"nvl(turn DIV {piece_turns}, 0) AS piece",
            f"{turn} AS turn",
            f"'{side}' AS side",
        )
        for side, df in zip(SIDES, (chosen, rejected), strict=True)
    )
    turn_aggs = {
        side: f"sort_array(collect_set(turn) FILTER (WHERE side = '{side}'))"
        for side in SIDES
    }
    chunks = aggregate(
        DataFrame.union(*side_dfs).where("conv_id IS NOT NULL"),
        ["conv_id", "piece"],
        turn_aggs,
    )

    matches = "zip_with(chosen, rejected, (a, b) -> coalesce(a.role = b.role AND a.text = b.text, false))"
    chunks = spool(
        with_sql_columns(
            chunks,
            {"n_equal": f"int(array_position({matches} || array(false), false)) - 1"},
        )
    )
    aggs = {
        "fork": "min(piece) FILTER (WHERE n_equal < greatest(size(chosen), size(rejected)))",
        "last": "max(piece)",
    }
    divergences = spool(aggregate(chunks, ["conv_id"], aggs).where("fork < last"))
    joined = with_sql_columns(
        chunks.join(divergences, "conv_id", "left"),
        {"n_prompt_turns": "if(piece > fork, 0, n_equal)"},
    )

    columns = [template.render(F.slice("chosen", 1, "n_prompt_turns")).alias("prompt")]
    for side in SIDES:
        completion = F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))
        columns += [
            template.render(completion).alias(side),
            template.mask(completion).alias(f"{side}_mask"),
        ]
    examples = joined.select("conv_id", "piece", "n_prompt_turns", *columns)
    return examples.withColumn(
        "usable", F.expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    )
