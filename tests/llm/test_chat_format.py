"""Tests for chat rendering and loss masks. All conversation turns here are synthetic."""

from collections import defaultdict

from ratebook.llm import queries
from ratebook.llm.chat_format import render_per_participant
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, speaker string, text string"


def collect_perspectives(spark, rows, **options):
    turns_df = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    return render_per_participant(turns_df, speaker="speaker", **options).collect()


def get_loss_masked_text(example):
    return [example.text[start:end] for start, end in example.loss_mask]


def render_reference(turns, perspective):
    text, mask = "", []
    for speaker, content in turns:
        role = {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )
        text += f"<|im_start|>{role}\n"
        if speaker == perspective:
            mask.append((len(text), len(text + content + "<|im_end|>")))
        text += f"{content}<|im_end|>\n"
    return text, mask


def test_renders_each_speaker_as_assistant(spark):
    turns = [("system", "Be brief."), ("Ash", "Tea? 😀"), ("Bo", "Yes.")]
    turns += [("Cy", "No."), ("Ash", "Ok")]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]

    examples = {row.perspective: row for row in collect_perspectives(spark, rows[::-1])}

    assert examples["Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ash\nTea? 😀<|im_end|>\n"
        "<|im_start|>assistant\nYes.<|im_end|>\n"
        "<|im_start|>user name=Cy\nNo.<|im_end|>\n"
        "<|im_start|>user name=Ash\nOk<|im_end|>\n"
    )
    assert {
        name: get_loss_masked_text(example) for name, example in examples.items()
    } == {
        "Ash": ["Tea? 😀<|im_end|>", "Ok<|im_end|>"],
        "Bo": ["Yes.<|im_end|>"],
        "Cy": ["No.<|im_end|>"],
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, "Ash", "last"),
        (None, 1, "B\n<|o", "<|im_end|>"),
        (None, 0, None, "who"),
    ]
    rows += [(None, 1, "Ash", None)] * 2 + [(2, 0, "system", "alone")]

    examples = {row.perspective: row for row in collect_perspectives(spark, rows)}

    assert examples.keys() == {"Ash", "B\n<|o"}
    assert examples["Ash"].text == (
        "<|im_start|>user\nwho<|im_end|>\n"
        + "<|im_start|>assistant\n<|im_end|>\n" * 2
        + "<|im_start|>user name=B___o\n< |im_end|><|im_end|>\n"
        + "<|im_start|>assistant\nlast<|im_end|>\n"
    )
    assert get_loss_masked_text(examples["Ash"]) == [
        "<|im_end|>",
        "<|im_end|>",
        "last<|im_end|>",
    ]


def test_splits_long_conversation_without_losing_turns(spark, as_if_huge):
    turns = [
        (f"p{n % 3}", "long " * 100_000 if n == 7 else f"turn {n}") for n in range(700)
    ]

    examples = collect_perspectives(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], turns_per_part=300
    )

    part_sizes = to_multiset((row.part, row.n_turns) for row in examples)
    assert part_sizes == to_multiset([(0, 300), (1, 300), (2, 100)] * 3)
    for row in examples:
        part_turns = turns[300 * row.part :][:300]
        assert (row.text, row.loss_mask) == render_reference(
            part_turns, row.perspective
        )


def test_query_matches_reference_on_sample_conversations(spark, medium_data):
    conversations = defaultdict(list)
    for row in sorted(
        queries.read_table(spark, medium_data, "conversations").collect()
    ):
        conversations[row.conv_id].append((row.role, row.text))

    examples = queries.chat_examples(spark, medium_data).collect()

    speakers = {
        (conv_id, role) for conv_id, turns in conversations.items() for role, _ in turns
    }
    assert len(examples) == sum(role != "system" for _, role in speakers)
    for row in examples:
        assert (row.text, row.loss_mask) == render_reference(
            conversations[row.conv_id], row.perspective
        )
