"""Format conversations for fine-tuning using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    ### user: Hello.</part>Anyone there?</turn>
    ### assistant: Yes.</turn>

Text resembling a delimiter or an escaped delimiter is escaped with a backslash. This prevents turn
injection and lets :func:`read_turns` recover every turn. Roles are URL-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import with_pushdown_barrier
from footfall.llm.corpus import sanitize_text
from footfall.llm.expressions import let, running_totals

BEFORE_ROLE, AFTER_ROLE, NEXT_PART, END_OF_TURN = "### ", ": ", "</part>", "</turn>\n"

_MARKER_START = r"(#(?=\\*+#)|<(?=\\*+/(?:turn|part)>))"
_MESSAGES_TYPE = "array<struct<role:string,texts:array<string>>>"
_LAST_SEGMENT = (1 << 63) - 1


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_bits: int = 10,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``n_messages``, the ``formatted`` text and ``loss_spans``:
    the ``start`` and ``end`` code point offsets of each text whose role is in ``trained_roles``.
    Each segment covers ``2 ** segment_bits`` turn numbers, so very long conversations are not
    collected in a single task. Concatenate segments in ascending order to get the full
    conversation. Most conversations have a single segment.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    ``conv_id`` are dropped. Rows with duplicate turn numbers are kept, ordered by role and text.
    Text is never truncated, extra columns are ignored, and empty input produces empty output.
    """
    segment = F.shiftright(F.col("turn").cast("long"), segment_bits)
    segment = F.coalesce(segment, F.lit(_LAST_SEGMENT))
    turn = F.struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    messages = F.aggregate("turns", F.array().cast(_MESSAGES_TYPE), _add_turn)
    pieces = F.flatten(
        F.transform(
            messages, lambda message: _format_message_parts(message, trained_roles)
        )
    )
    rendered = F.transform(
        "pieces", lambda p: F.concat(p["before"], p["body"], p["after"])
    )
    end_offsets = running_totals(F.transform(rendered, lambda piece: F.length(piece)))
    return (
        turns_df.filter(F.col("conv_id").isNotNull())
        .select("conv_id", segment.alias("segment"), turn.alias("turn"))
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", "segment", with_pushdown_barrier(pieces.alias("pieces")))
        .select(
            "conv_id",
            "segment",
            F.size(F.filter("pieces", lambda piece: piece["after"] != "")).alias(
                "n_messages"
            ),
            F.array_join(rendered, "").alias("formatted"),
            F.array_compact(F.zip_with("pieces", end_offsets, _loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def read_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each original turn."""

    def to_turns(role_and_body: Column) -> Column:
        role = F.url_decode(
            F.substr(role_and_body[0], F.lit(len(BEFORE_ROLE) + 1))
        ).alias("role")
        texts = F.split(role_and_body[1], NEXT_PART)
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    messages = F.array_remove(F.split(formatted, END_OF_TURN), "")
    return F.flatten(
        F.transform(messages, lambda m: let(F.split(m, AFTER_ROLE, 2), to_turns))
    )


def read_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    """Escape chat template delimiters by inserting backslashes."""
    return F.regexp_replace(text, _MARKER_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by :func:`escape`."""
    return F.regexp_replace(text, _MARKER_START + r"\\", "$1")


def _add_turn(messages: Column, turn: Column) -> Column:
    def build_message(texts: Column) -> Column:
        return F.struct(turn["role"].alias("role"), texts.alias("texts"))

    last_message = F.try_element_at(messages, F.lit(-1))
    extended_message = build_message(
        F.array_append(last_message["texts"], turn["text"])
    )
    merged = F.array_append(
        F.slice(messages, 1, F.size(messages) - 1), extended_message
    )
    appended = F.array_append(messages, build_message(F.array(turn["text"])))
    return F.when(last_message["role"] == turn["role"], merged).otherwise(appended)


def _format_message_parts(message: Column, trained_roles: Sequence[str]) -> Column:
    """Build a struct for each text in a message, with its escaped ``body`` and delimiters."""
    header = F.concat(
        F.lit(BEFORE_ROLE), F.url_encode(message["role"]), F.lit(AFTER_ROLE)
    )
    last_index = F.size(message["texts"]) - 1
    return F.transform(
        message["texts"],
        lambda text, index: F.struct(
            F.when(index == 0, header).otherwise(NEXT_PART).alias("before"),
            escape(text).alias("body"),
            F.when(index == last_index, END_OF_TURN).otherwise("").alias("after"),
            message["role"].isin(*trained_roles).alias("trained"),
        ),
    )


def _loss_span(piece: Column, piece_end: Column) -> Column:
    end = piece_end - F.length(piece["after"])
    span = F.struct((end - F.length(piece["body"])).alias("start"), end.alias("end"))
    return F.when(piece["trained"], span)
