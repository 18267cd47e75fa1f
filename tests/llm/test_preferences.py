"""Test preference pair formatting against a reference renderer. All chat turns are synthetic."""

import random
import re

import pytest

from shelftally.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(header="[%s]", end="$", separator="")


def collect_formatted_pairs(spark, chosen, rejected, **options) -> list:
    input_dfs = [spark.createDataFrame(rows, SCHEMA) for rows in (chosen, rejected)]
    pairs_df = format_preferences(
        *(with_conflicting_columns(df, "part", "chosen") for df in input_dfs), **options
    )
    assert not re.search("EvalPython|Arrow|Pandas", get_physical_plan(pairs_df))
    return pairs_df.orderBy("conv_id", "part").collect()


def get_loss_mask_texts(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_shared_prefix_is_rendered_once_and_loss_mask_covers_only_replies(spark):
    shared = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [*shared, (1, 3, "assistant", "4 😀"), (1, 4, "user", "Sure?")]
    chosen.append((1, 5, "assistant", "Yes"))
    (row,) = collect_formatted_pairs(spark, chosen, [*shared, (1, 3, "assistant", "5")])
    assert (row.prompt_turns, row.usable) == (3, True)
    assert row.prompt.endswith("Hello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n")
    assert row.rejected == "<|im_start|>assistant\n5<|im_end|>\n"
    assert get_loss_mask_texts(row, "chosen") == ["4 😀<|im_end|>", "Yes<|im_end|>"]
    assert get_loss_mask_texts(row, "rejected") == ["5<|im_end|>"]


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_random_pairs_match_reference_rendering_for_any_part_size(
    spark, turns_per_part
):
    rng = random.Random(4)

    def generate_turns():
        count = rng.randint(0, 5)
        return [
            (rng.choice(["user", "assistant"]), rng.choice("xy")) for _ in range(count)
        ]

    def render(turns):
        return "".join(f"[{role}]{text}$" for role, text in turns)

    pairs = [
        [prefix + generate_turns() for _ in "cr"]
        for prefix in (generate_turns() for _ in range(150))
    ]
    tables = [
        [
            (n, i, *turn)
            for n, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    result = collect_formatted_pairs(
        spark, *tables, template=MINIMAL_TEMPLATE, turns_per_part=turns_per_part
    )
    for conv_id, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in result if row.conv_id == conv_id]
        prefix_len = max(
            n for n in range(len(chosen) + 1) if chosen[:n] == rejected[:n]
        )
        assert "".join(part.prompt for part in parts) == render(chosen[:prefix_len])
        for side, suffix in {
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }.items():
            assert "".join(part[side] for part in parts) == render(suffix)
            replies = [f"{text}$" for role, text in suffix if role == "assistant"]
            assert [
                reply for part in parts for reply in get_loss_mask_texts(part, side)
            ] == replies


def test_splits_parts_by_turn_count_not_turn_index(spark):
    tied_turns = [(1, 0, "user", f"{i:02}") for i in range(25)]
    sparse_turns = [(2, 10**9, "user", "a"), (2, 10**12, "user", "b")]
    turns = [*tied_turns, *tied_turns, *sparse_turns]
    result = collect_formatted_pairs(
        spark, turns, turns, template=MINIMAL_TEMPLATE, turns_per_part=10
    )
    assert [row[:3] for row in result] == [(1, 0, 10), (1, 1, 10), (1, 2, 5), (2, 0, 2)]
    assert result[1].prompt.startswith("[user]10$[user]11$")


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "long " * 200_000
    edge_cases = [
        (1, 0, None, "b"),
        (1, 0, None, "a"),
        (1, None, "user", None),
        (None, 0, "user", "lost"),
    ]
    chosen = [
        *edge_cases,
        *edge_cases,
        (1, 1, "assistant", long_text),
        (2, 0, "user", "same"),
    ]
    chosen.append((3, 0, "user", ""))
    rejected = [*edge_cases, (1, 1, "assistant", None), (2, 0, "user", "same")]
    result = collect_formatted_pairs(spark, chosen, rejected, template=MINIMAL_TEMPLATE)
    assert [(row.prompt, row.chosen, row.rejected, row.usable) for row in result] == [
        (
            "[user]$[unknown]a$[unknown]b$",
            f"[assistant]{long_text}$",
            "[assistant]$",
            True,
        ),
        ("[user]same$", "", "", False),
        ("", "[user]$", "", False),
    ]


def test_handles_empty_input(spark):
    assert collect_formatted_pairs(spark, [], []) == []
