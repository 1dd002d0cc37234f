"""Render multi-speaker conversations as chat training text using only DataFrame operations.

Each conversation is rendered once per participant, with that participant as the assistant and everyone
else as a named user. The loss mask covers only that participant's messages, so each message contributes
to the loss exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import text_or_empty
from stockflow.operators.joins import splittable_join
from stockflow.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role message prefixes, plus a shared end marker and separator. ``%s`` is the user's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def render_per_speaker(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` once for each speaker in ``role``.

    Returns ``conv_id, speaker, first_turn, lane, n_turns, text, loss_spans``. Each span is a
    ``[start, end)`` code point range in ``text`` covering one of the speaker's messages and its end marker.
    Messages are kept verbatim. Spans are computed from lengths, so embedded markers cannot shift them.

    To bound row size, conversations are split into parts every ``turns_per_part`` turn numbers. Ordering
    the parts by ``first_turn, lane`` reconstructs the conversation. If duplicate turn numbers push a
    range over ``turns_per_part`` rows, it is split by turn and hashed into buckets (``lane``).

    ``system`` is not a participant, so system-only conversations produce no rows, as does empty input.
    Null or blank roles become ``unknown``, null text is treated as empty, null turns sort first and
    null IDs form one conversation. Messages with the same turn are ordered by lane, speaker and text,
    and identical rows are deduplicated. Text length is unlimited and other columns are ignored.
    """
    messages = _with_parts(turns, turns_per_part)
    message = F.struct("turn", F.col("speaker").alias("author"), "text")
    parts = messages.groupBy("part").agg(
        F.sort_array(F.collect_set(message)).alias("messages")
    )

    # Join speakers to the aggregated parts so the text is shuffled once, before it is replicated per speaker.
    speakers = (
        messages.filter(F.col("speaker") != SYSTEM)
        .select("conv_id", "speaker")
        .distinct()
    )
    part_speakers = splittable_join(
        messages.select("conv_id", "part").distinct(), speakers, ["conv_id"]
    )
    speaker_views = parts.join(part_speakers, "part").withColumn(
        "lines", F.transform("messages", lambda msg: _render_message(msg, template))
    )

    rendered = F.transform(
        "lines",
        lambda line: F.concat(line["head"], line["body"], F.lit(template.separator)),
    )
    return speaker_views.select(
        "conv_id",
        "speaker",
        F.col("messages")[0]["turn"].alias("first_turn"),
        "part.lane",
        F.size("messages").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _compute_loss_spans(F.col("lines"), len(template.separator)).alias(
            "loss_spans"
        ),
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Normalize the messages and add ``part``, the key that groups them for rendering."""
    speaker_name = F.trim(F.regexp_replace("role", r"\s+", " "))
    messages = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty().alias("text"),
        F.floor(F.col("turn").cast("decimal(20, 0)") / turns_per_part).alias("stretch"),
    )
    bucket_counts = messages.groupBy("conv_id", "stretch").agg(
        F.ceil(F.count("*") / turns_per_part).alias("lanes")
    )
    oversized_ranges = materialize(bucket_counts.filter(F.col("lanes") > 1))
    part_key = F.struct(
        "conv_id",
        "stretch",
        F.when(F.col("lanes").isNotNull(), F.col("turn")).alias("turn"),
        F.coalesce(F.pmod(F.xxhash64("speaker", "text"), "lanes"), F.lit(0)).alias(
            "lane"
        ),
    )
    return splittable_join(
        messages, oversized_ranges, ["conv_id", "stretch"], "left"
    ).withColumn("part", part_key)


def _render_message(message: Column, template: ChatTemplate) -> Column:
    """Render a message, treating the row's ``speaker`` as the assistant."""
    is_assistant = message["author"] == F.col("speaker")
    prefix = (
        F.when(is_assistant, template.assistant)
        .when(message["author"] == SYSTEM, template.system)
        .otherwise(F.format_string(template.user, message["author"]))
    )
    return F.struct(
        is_assistant.alias("own"),
        prefix.alias("head"),
        F.concat(message["text"], F.lit(template.end)).alias("body"),
    )


def _compute_loss_spans(lines: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, line: Column) -> Column:
        start = acc["at"] + F.length(line["head"])
        end = start + F.length(line["body"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + separator_length).alias("at"),
            F.when(line["own"], updated_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<at: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(lines, initial, accumulate_spans)["spans"]
