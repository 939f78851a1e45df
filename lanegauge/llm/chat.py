"""Format conversations of typed content parts as training examples.

Each turn is rendered as ``<turn>role<content>...</turn>`` plus a newline. Its parts are
concatenated in order: text inline, and attachments as ``<image>``, ``<audio>`` or ``<document>``.
In roles and text, ``&`` and ``<`` are escaped as ``&amp;`` and ``&lt;``, so text cannot be mistaken
for a marker and can always be recovered. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lanegauge.llm.expressions import (
    let,
    null_to_empty,
    exclusive_prefix_sums,
    total,
    word_count,
)
from lanegauge.operators.compare import null_safe_join
from lanegauge.operators.running import (
    count_before,
    with_running_aggregates,
    sum_before,
)
from lanegauge.sources.scratch import materialize

# A part has a type, and whichever of the other fields that type needs.
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, "
    "pages: int>"
)

_OPEN = "<turn>"
_CONTENT = "<content>"
_CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    return replace(replace(text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def piece(
    text: Column, token_count: Column, kind: str, uri: Column | None = None
) -> Column:
    """Build a struct for an output fragment and the number of model tokens it expands to."""
    return struct(
        text.alias("text"),
        token_count.cast("bigint").alias("tokens"),
        lit(kind).alias("kind"),
        (lit(None) if uri is None else uri).cast("string").alias("uri"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each type of part to a ``piece``. Override a method to customize that type.

    Text counts as one token per word. An attachment with a missing or out-of-range size counts as
    one patch, second or page. A null type defaults to text, and an unknown type becomes a
    one-token ``<attachment>``.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        kind = coalesce(part.type, lit("text"))
        return (
            when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when(kind == "document", self.document(part))
            .otherwise(self.placeholder("attachment", part, lit(1)))
        )

    def text(self, part: Column) -> Column:
        return piece(escape(null_to_empty(part.text)), word_count(part.text), "text")

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_or_one(pixels / self.patch_pixels)
            for pixels in (part.width, part.height)
        )
        return self.placeholder("image", part, patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, _ceil_or_one(part.seconds) * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, _ceil_or_one(part.pages) * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, token_count: Column) -> Column:
        return piece(lit(f"<{kind}>"), token_count, kind, part.uri)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` to a ``parts`` array with a single text part."""
    part = struct(lit("text"), "text", *[lit(None)] * 5).cast(PART_SCHEMA)
    return turns.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_example: int = 2048,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``formatted`` is the rendered text and ``n_tokens`` its token count with placeholders expanded.
    ``loss_mask`` lists the text spans of ``trained_role``. ``attachments`` lists the ``kind``,
    ``uri``, ``start`` and ``tokens`` of the placeholders in order. Offsets are in UTF-8 bytes.

    Each conversation produces one example, unless it has more than ``turns_per_example`` rows. It
    is then split into ``n_segments`` examples, numbered by ``segment``, which are formatted
    independently and concatenate to the full conversation. No task holds more than
    ``turns_per_example`` rows at once.

    Null turn numbers sort last, and ties are broken by role and content. Duplicate rows are kept.
    A null role, text, part or parts array is treated as empty, and null ids form one conversation.
    """
    turn = col("turn")
    parts = coalesce("parts", array()).alias("parts")
    entry = struct(
        turn.isNull().alias("last"), turn, null_to_empty("role").alias("role"), parts
    )
    entries = _split_into_segments(
        turns.select("conv_id", entry.alias("entry")), turns_per_example
    )
    segments = entries.groupBy("conv_id", "segment", "n_segments").agg(
        sort_array(collect_list("entry")).alias("turns")
    )

    def render_turn(message: Column) -> Column:
        header = concat(lit(_OPEN), escape(message.role), lit(_CONTENT))
        pieces = concat(
            array(piece(header, word_count(message.role) + 2, "marker")),
            transform(message.parts, visitor.visit),
            array(piece(lit(_CLOSE), lit(1), "marker")),
        )
        is_trained_role = message.role == trained_role
        return transform(
            pieces,
            lambda p: p.withField("trained", is_trained_role & (p.kind == "text")),
        )

    with_pieces = segments.withColumn(
        "pieces", flatten(transform("turns", render_turn))
    )
    offsets = exclusive_prefix_sums(
        transform("pieces.text", lambda text: octet_length(text))
    )
    with_offsets = with_pieces.withColumn(
        "pieces",
        zip_with("pieces", offsets, lambda p, start: p.withField("start", start)),
    )
    trained_pieces = F.filter("pieces", lambda p: p.trained)
    attachment_pieces = F.filter("pieces", lambda p: ~p.kind.isin("text", "marker"))
    return with_offsets.select(
        "conv_id",
        "segment",
        "n_segments",
        array_join("pieces.text", "").alias("formatted"),
        total(col("pieces.tokens")).alias("n_tokens"),
        transform(trained_pieces, _to_span).alias("loss_mask"),
        transform(attachment_pieces, _to_attachment_reference).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the unescaped ``role`` and ``text`` of each turn."""
    pattern = lit(f"(?s){_OPEN}([^<]*){_CONTENT}(.*?){_CLOSE}")
    return zip_with(
        regexp_extract_all(formatted, pattern, 1),
        regexp_extract_all(formatted, pattern, 2),
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Concatenate and unescape the text covered by the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: substring(
                text_bytes, span.start + 1, span.end - span.start
            ).cast("string"),
        )

    return unescape(array_join(let(formatted.cast("binary"), extract_spans), ""))


def _split_into_segments(entries: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations every ``max_turns`` entries, by rank since turn numbers may repeat."""
    count, start = col("count"), col("start")
    oversized = materialize(
        entries.groupBy("conv_id").count().filter(count > max_turns)
    )
    offsets = materialize(
        with_running_aggregates(oversized, ["conv_id"], start=sum_before(count))
    )
    with_offsets = null_safe_join(entries, offsets, ["conv_id"], "left")
    single_segment = with_offsets.filter(start.isNull()).withColumns(
        {"segment": lit(0), "n_segments": lit(1)}
    )
    ranked = with_running_aggregates(
        with_offsets.filter(start.isNotNull()),
        ["conv_id", "entry"],
        rank=count_before(),
    )
    multi_segment = ranked.withColumns(
        {
            "segment": floor((col("rank") - start) / max_turns),
            "n_segments": ceil(count / max_turns),
        }
    )
    return single_segment.unionByName(multi_segment.drop("rank"))


def _ceil_or_one(value: Column) -> Column:
    """Round ``value`` up, or return 1 if it is null, non-positive or at least 2**31."""
    return when((value > 0) & (value < 2**31), ceil(value)).otherwise(1)


def _to_span(piece_col: Column) -> Column:
    end = piece_col.start + octet_length(piece_col.text)
    return struct(piece_col.start.alias("start"), end.alias("end"))


def _to_attachment_reference(piece_col: Column) -> Column:
    return struct(
        *(piece_col[name].alias(name) for name in ("kind", "uri", "start", "tokens"))
    )
