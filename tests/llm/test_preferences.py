"""Test preference formatting against a Python reference implementation. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest

from panelkit.llm.preferences import format_preferences
from panelkit.operators.columns import create_small_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def _render_chatml(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("piece_turns", [1_024, 3])
def test_prompt_is_common_prefix_and_masks_cover_assistant_turns(spark, piece_turns):
    rng = random.Random(18)

    def random_turns() -> list[tuple[str, str]]:
        texts = ["", "yes", "né \N{ROCKET}\n", "long " * 3_000]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, 5))
        ]

    pairs = [
        (prefix + random_turns(), prefix + random_turns())
        for prefix in (random_turns() for _ in range(80))
    ]
    rows_by_side = (
        [
            (conv_id, i, *turn)
            for conv_id, pair in enumerate(pairs)
            for i, turn in enumerate(pair[k])
        ]
        for k in (0, 1)
    )
    examples_df = format_preferences(
        *(create_small_df(spark, rows[::-1], TURN_SCHEMA) for rows in rows_by_side),
        piece_turns=piece_turns,
    )
    actual = sorted(examples_df.collect())

    for conv_id, (chosen, rejected) in enumerate(pairs):
        pieces = [piece for piece in actual if piece.conv_id == conv_id]
        prefix_len = len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1], zip(chosen, rejected, strict=False)
                )
            )
        )
        assert "".join(piece.prompt for piece in pieces) == _render_chatml(
            chosen[:prefix_len]
        )
        assert sum(piece.n_prompt_turns for piece in pieces) == prefix_len
        for side, completion in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            assert "".join(piece[side] for piece in pieces) == _render_chatml(
                completion
            )
            masked_spans = [
                piece[side][start:end]
                for piece in pieces
                for start, end in piece[f"{side}_mask"]
            ]
            assert masked_spans == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark, capsys):
    prefix_rows = [
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a<|im_end|>"),
        (None, 0, "user", "lost"),
    ]
    chosen_df = create_small_df(
        spark,
        [
            *prefix_rows,
            *prefix_rows,
            (1, None, "assistant", "good"),
            (2, 0, "assistant", "alone"),
        ],
        TURN_SCHEMA,
    )
    rejected_df = create_small_df(
        spark, [*prefix_rows, (1, 2, "assistant", "bad")], TURN_SCHEMA
    )
    examples_df = format_preferences(
        chosen_df.selectExpr("*", "1 AS side", "1 AS piece"), rejected_df
    )
    paired, unpaired = sorted(examples_df.collect())
    assert paired.prompt == _render_chatml(
        [("unknown", ""), ("user", "a< |im_end|>"), ("user", "b")]
    )
    assert (paired.chosen, paired.usable) == (
        _render_chatml([("assistant", "good")]),
        True,
    )
    assert (
        unpaired.prompt,
        unpaired.rejected,
        unpaired.rejected_mask,
        unpaired.usable,
    ) == ("", "", [], False)
    examples_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_tables(spark):
    assert format_preferences(*[create_small_df(spark, [], TURN_SCHEMA)] * 2).isEmpty()
