"""Convert multi-party conversations into one training example per participant, in the JVM.

In each example, the participant's own turns get the assistant role and other speakers become named
users. The system speaker keeps the system role and gets no example. The output format is ChatML,
and the loss mask covers the assistant's messages, including their end tokens.

Turns are ordered by `turn` (nulls last), then by speaker and text hash. Duplicate rows are kept as
separate turns. Null text is treated as empty. A null speaker is an unnamed user and gets no
example. Rows with a null `conv_id` form one conversation. Texts and names are sanitized to prevent
special-token injection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.columns import array_cumsum
from ratebook.operators.ordering import with_row_number_by_key

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 1024


def render_per_participant(
    turns_df: DataFrame,
    speaker: str = "role",
    system_speaker: str = "system",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render one ChatML example per conversation, part and participant.

    The input needs `conv_id`, `turn`, `text` and the column named by `speaker`. The output columns
    are `conv_id`, `part`, `perspective`, `n_turns`, the rendered `text`, and `loss_mask`, which
    holds the `start` and `end` offsets of each span to train on.

    Conversations longer than `turns_per_part` turns are split into parts, numbered from 0, and are
    never collected in a single task. Each part is rendered for every participant who speaks in it,
    so each participant turn appears in exactly one loss mask.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias(
            "text"
        ),
    )
    order_by = [F.asc_nulls_last("turn"), "speaker", F.xxhash64("text")]
    parts_df = (
        with_row_number_by_key(sanitized_df, ["conv_id"], order_by, "place")
        .groupBy(
            "conv_id", F.floor((F.col("place") - 1) / turns_per_part).alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "speaker", "text"))).alias(
                "turns"
            )
        )
    )
    participants = F.filter(
        F.array_distinct("turns.speaker"), lambda name: name != system_speaker
    )
    examples_df = parts_df.withColumn(
        "perspective", F.explode(participants)
    ).withColumn(
        "rendered",
        F.transform("turns", lambda turn: _render_turn(turn, system_speaker)),
    )
    return examples_df.select(
        "conv_id",
        "part",
        "perspective",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("rendered", "").alias("text"),
        _build_loss_mask().alias("loss_mask"),
    )


def _render_turn(turn: Column, system_speaker: str) -> Column:
    name = F.concat(F.lit("name="), F.regexp_replace(turn.speaker, r"[\s<|>]", "_"))
    role = (
        F.when(turn.speaker == F.col("perspective"), "assistant")
        .when(turn.speaker == system_speaker, "system")
        .otherwise(F.concat_ws(" ", F.lit("user"), name))
    )
    return F.concat(
        F.lit(TURN_START), role, F.lit("\n"), turn.text, F.lit(f"{TURN_END}\n")
    )


def _build_loss_mask() -> Column:
    def get_assistant_span(turn: Column, offset_after_newline: Column) -> Column:
        end = offset_after_newline - 1
        start = end - len(TURN_END) - F.length(turn.text)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.when(turn.speaker == F.col("perspective"), span)

    end_offsets = array_cumsum(F.transform("rendered", lambda turn: F.length(turn)))
    return F.array_compact(F.zip_with("turns", end_offsets, get_assistant_span))
