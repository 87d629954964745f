r"""Render canonical turns as training text with a loss mask, and parse them back, using only SQL functions.

A turn is `<|im_start|>role\ntext<|im_end|>\n`. Within a role or text, a backslash is inserted after every `<` that
precedes `|` or a backslash. This prevents injection of any special token of the form `<|...|>`,
and removing one backslash after each `<` restores the original.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    reduce,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.columns import pack_row, named, unpack_with_results

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# A newline terminates the role, so newlines within a role are escaped with this sequence.
_ESCAPED_BREAK = "<\\n"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def escape(text: Column) -> Column:
    """Escape special tokens in the text. Null becomes an empty string."""
    return _replace(_replace(coalesce(text, lit("")), "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return _replace(text, "<\\", "<")


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a doubling stride, since appending one running total at a time would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    return reduce(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
    )


def format_turns(
    conversations: DataFrame,
    *,
    turns_column: str = "turns",
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Apply the chat template, adding the `formatted` and `loss_spans` columns.

    Each span gives the zero-based `start` and `length`, in code points of `formatted`, of one trained turn's text.
    Null turns yield nulls and an empty array yields empty text. Null roles and texts become empty. Nothing is truncated.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(TURN_START),
            _replace(escape(turn["role"]), "\n", _ESCAPED_BREAK),
            lit("\n"),
        )
        is_trained = turn["role"].isin(*trained_roles)
        return struct(
            header.alias("head"),
            escape(turn["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    def turn_length(turn: Column) -> Column:
        return F.length(turn["head"]) + F.length(turn["body"]) + len(TURN_END)

    def build_loss_span(turn: Column, end: Column) -> Column:
        length = F.length(turn["body"])
        return when(
            turn["trained"],
            struct(
                (end - len(TURN_END) - length).alias("start"), length.alias("length")
            ),
        )

    rendered = conversations.select(
        pack_row(conversations),
        transform(named(turns_column), render_turn).alias("parts"),
    )
    turn_strings = transform(
        "parts", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    loss_spans = array_compact(
        zip_with(
            "parts", _prefix_sums(transform("parts", turn_length)), build_loss_span
        )
    )
    return unpack_with_results(
        rendered, formatted=array_join(turn_strings, ""), loss_spans=loss_spans
    )


def parse_turns(formatted: Column) -> Column:
    """Parse text rendered by `format_turns` back into an array of (role, text) structs."""

    def parse_turn(rendered: Column) -> Column:
        role_and_text = split(substr(rendered, lit(len(TURN_START) + 1)), "\n", 2)
        role = unescape(_replace(role_and_text[0], _ESCAPED_BREAK, "\n"))
        return struct(role.alias("role"), unescape(role_and_text[1]).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order.

    Spans are sliced from UTF-32 bytes, which allow constant-time access by code point. Each slice includes the
    preceding newline, because decoding would otherwise drop a leading byte order mark.
    """

    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            decoded = decode(
                substr(utf32_bytes, 4 * span["start"] - 3, 4 * span["length"] + 4),
                "UTF-32",
            )
            return unescape(substr(decoded, lit(2)))

        return transform(loss_spans, extract_span)

    return transform(array(encode(formatted, "UTF-32")), extract_spans)[0]
