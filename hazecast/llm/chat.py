"""Format multimodal conversations for training, using only built-in Spark SQL functions.

Each turn is rendered as `<|im_start|>role`, a newline, its newline-separated content parts, and
`<|im_end|>` followed by a newline. Every special token starts with `<|`. Text is escaped by adding
a backslash between `<` and `|`, even if backslashes are already there, which prevents special token
injection and keeps the escaping reversible.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 256

_START, _END = "<|im_start|>", "<|im_end|>\n"


def content_part(part_type: str | Column, **fields: object) -> Column:
    """Build a content part struct of the given type, with unspecified `PART_FIELDS` set to null."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a part has no field {', '.join(sorted(unknown))}")
    values = {"type": part_type, **fields}
    columns = (
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.struct(*columns)


def escape(text: Column) -> Column:
    """Escape `text` so that it contains no special tokens."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts and computes how many tokens each attachment placeholder expands to.

    `visit_text` returns the rendered text; the other `visit_` methods return token counts. To
    support a new type, add it to `attachment_types` and implement `visit_<type>` in a subclass.
    """

    attachment_types: tuple[str, ...] = ("image", "audio", "document")
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def is_attachment(self, part: Column) -> Column:
        return F.coalesce(part["type"].isin(*self.attachment_types), F.lit(False))

    def visit(self, part: Column, attachment_number: Column) -> Column:
        """Return a part's `body` and `n_tokens`. Null and unknown types are treated as text."""

        def build_struct(body: Column, n_tokens: Column) -> Column:
            return F.struct(body.alias("body"), n_tokens.cast("long").alias("n_tokens"))

        rendered = build_struct(self.visit_text(part), F.lit(None))
        for part_type in self.attachment_types:
            placeholder = F.concat(
                F.lit(f"<|{part_type}_"), attachment_number.cast("string"), F.lit("|>")
            )
            n_tokens = getattr(self, f"visit_{part_type}")(part)
            rendered = F.when(
                part["type"] == part_type, build_struct(placeholder, n_tokens)
            ).otherwise(rendered)
        return rendered

    def visit_text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def visit_image(self, part: Column) -> Column:
        n_patch_cols = _ceil_at_least_one(part["width"] / self.patch_pixels)
        n_patch_rows = _ceil_at_least_one(part["height"] / self.patch_pixels)
        return n_patch_cols * n_patch_rows

    def visit_audio(self, part: Column) -> Column:
        return _ceil_at_least_one(part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        return _ceil_at_least_one(part["pages"]) * self.tokens_per_page


def _running_totals(values: Column) -> Column:
    def append_total(acc: Column, x: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + x)

    totals = F.aggregate(values, F.array(F.lit(0)).cast("array<int>"), append_total)
    return F.slice(totals, 2, F.size(values))


def _message_parts(message: Column) -> Column:
    """Return a message's parts, each with its role, prefix (`before`) and suffix (`after`)."""
    header = F.concat(F.lit(_START), F.url_encode(message["role"]), F.lit("\n"))
    return F.transform(
        message["parts"],
        lambda part, index: F.struct(
            part.alias("part"),
            message["role"].alias("role"),
            F.when(index == 0, header).otherwise("").alias("before"),
            F.when(index + 1 == F.size(message["parts"]), _END)
            .otherwise("\n")
            .alias("after"),
        ),
    )


def segment_for_turn(
    turn: Column, turns_per_segment: int = TURNS_PER_SEGMENT
) -> Column:
    """Return the index of the conversation segment containing `turn`."""
    return F.floor(turn / turns_per_segment)


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render messages with `conv_id`, `turn`, `role` and `parts` (from `content_part`) as text.

    Each output row has `conv_id`, `segment`, `n_turns`, the `formatted` text, `loss_spans` (the text
    parts of `trained_roles`) and `attachments`, numbered from 1 within the row. Spans have a
    zero-based `start` and a `length`, both in code points. Each segment covers `turns_per_segment`
    turn numbers, which spreads very long conversations across tasks. Concatenating the segments in
    order gives the full conversation.

    Messages are sorted by turn, role and parts, and are not deduplicated. Messages with a null turn
    go last, in a null segment, and those with a null `conv_id` form one conversation. A null role or
    text is treated as empty, and a message without parts gets one empty text part. Missing sizes
    default to one patch, token or page. Text is never truncated. Empty input produces no rows.
    """
    parts = F.when(F.size("parts") > 0, F.col("parts")).otherwise(
        F.array(content_part("text"))
    )
    role = F.coalesce(F.make_valid_utf8("role"), F.lit(""))
    message = F.struct("turn", role.alias("role"), parts.alias("parts"))
    segment = segment_for_turn(F.col("turn"), turns_per_segment).alias("segment")
    rows = messages.select("conv_id", segment, message.alias("message"))
    rows = rows.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n_turns"),
        F.flatten(
            F.transform(F.sort_array(F.collect_list("message")), _message_parts)
        ).alias("slots"),
    )

    def visit_slot(slot: Column, attachment_number: Column) -> Column:
        rendered = visitor.visit(slot["part"], attachment_number)
        return slot.withField("number", attachment_number).withField("flat", rendered)

    def render_slot(slot: Column) -> Column:
        return F.concat(slot["before"], slot["flat"]["body"], slot["after"])

    def build_span(slot: Column, end: Column) -> Column:
        length = F.length(slot["flat"]["body"])
        return F.struct(
            (end - F.length(slot["after"]) - length).alias("start"),
            length.alias("length"),
            slot["number"].alias("number"),
            slot["part"]["type"].alias("type"),
            slot["part"]["uri"].alias("uri"),
            slot["flat"]["n_tokens"].alias("n_tokens"),
            slot["role"].alias("role"),
        )

    attachment_flags = F.transform(
        "slots", lambda slot: visitor.is_attachment(slot["part"]).cast("int")
    )
    rows = rows.withColumn(
        "slots", F.zip_with("slots", _running_totals(attachment_flags), visit_slot)
    )
    rows = rows.withColumn("pieces", F.transform("slots", render_slot))
    end_offsets = _running_totals(F.transform("pieces", lambda piece: F.length(piece)))
    rows = rows.withColumn("spans", F.zip_with("slots", end_offsets, build_span))
    trained_spans = F.filter(
        "spans", lambda s: s.n_tokens.isNull() & s.role.isin(*trained_roles)
    )
    loss_spans = F.transform(
        trained_spans,
        lambda s: s.dropFields("number", "type", "uri", "n_tokens", "role"),
    )
    return rows.select(
        "conv_id",
        "segment",
        "n_turns",
        F.array_join("pieces", "").alias("formatted"),
        loss_spans.alias("loss_spans"),
        F.filter("spans", lambda span: span.n_tokens.isNotNull()).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its `role` and unescaped `text`."""

    def parse_turn(rendered: Column) -> Column:
        role, text = (F.split(rendered, "\n", 2)[index] for index in (0, 1))
        text = F.left(text, F.length(text) - len(_END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{_START}\E"), ""), parse_turn
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by `loss_spans`, without separators."""
    escaped = F.transform(
        loss_spans, lambda s: F.substring(formatted, s.start + 1, s.length)
    )
    texts = F.transform(escaped, unescape)
    return F.array_join(texts, "")
