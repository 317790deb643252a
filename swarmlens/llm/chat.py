"""Formats conversations for training, with a loss mask, using only native Spark expressions."""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.llm.corpus import join_lookup, materialize_with_size, null_to_empty
from swarmlens.operators.ranking import with_running_total
from swarmlens.workspace import materialize

# Fixed size added to each turn when splitting a conversation. This also bounds the number of turns per part.
_TURN_OVERHEAD = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, a newline, the turn texts joined by ``separator``, ``end``, a newline.

    ``reserved`` lists the tokenizer's other control tokens. To prevent token injection, the first character of any
    control token in the input is escaped as a numeric character reference, as is an ``&`` that appears to start one.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        inner_chars = set(
            "".join(token[1:] for token in self.controls) + "&#;0123456789\n"
        )
        if (
            "" in first_chars
            or first_chars & inner_chars
            or any(starmap(str.startswith, permutations(self.controls, 2)))
        ):
            raise ValueError(
                "control strings must differ, and begin with a sign that none of them holds elsewhere"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        """``text`` without the control strings, and without ``more``."""
        replacements = [
            (token, f"&#{ord(token[0])};{token[1:]}")
            for token in ("&#", *self.controls, *extra_tokens)
        ]
        return reduce(_replace_literal, replacements, text)

    def unescape(self, text: Column) -> Column:
        escaped_chars = [*sorted({token[0] for token in self.controls}), "\n", "&"]
        return reduce(
            _replace_literal,
            [(f"&#{ord(char)};", char) for char in escaped_chars],
            text,
        )

    def turns(self, formatted: Column, resumed_role: Column | None = None) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs, one per original turn.

        A part that starts mid-message requires that message's ``resumed_role``, as returned by :meth:`last_role`.
        """

        def parse_message(message: Column) -> Column:
            role = F.substring_index(message, "\n", 1)
            texts = _split_on_marker(
                F.substr(F.substring_index(message, self.end, 1), F.length(role) + 2),
                self.separator,
            )
            return F.transform(
                texts,
                lambda text: F.struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        if resumed_role is not None:
            with_role_header = F.concat(
                resumed_role,
                F.lit("\n"),
                F.substr(formatted, F.lit(len(self.separator) + 1)),
            )
            formatted = F.when(
                formatted.startswith(self.separator), with_role_header
            ).otherwise(formatted)
        return F.flatten(
            F.transform(
                F.array_remove(_split_on_marker(formatted, self.start), ""),
                parse_message,
            )
        )

    def last_role(self, formatted: Column) -> Column:
        """Return the escaped role of the last message that starts in ``formatted``, or null if there is none."""
        last_message = F.substring_index(formatted, self.start, -1)
        return F.when(
            formatted.contains(self.start), F.substring_index(last_message, "\n", 1)
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each span of a loss mask."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    part_chars: int = 2**18,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, is_whole, n_messages, formatted, loss_spans``.

    Consecutive turns with the same role are merged into one message. ``loss_spans`` holds the zero-based ``start``
    and ``length``, in code points, of each ``trained_role`` text, excluding markers. Conversations longer than
    ``part_chars`` are split at turn boundaries into parts of roughly that size, numbered in ascending order from 0.
    Concatenating them in order reproduces the unsplit text exactly, and no task holds more than one part at a time.
    A message that spans parts is counted in the part where it starts, and the next part begins with the separator.
    Span offsets are relative to their own part.

    Null roles and texts are treated as empty. Turns with a null number sort last, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty
    input produces empty output, and other columns are ignored.
    """
    content_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    entry = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *content_cols)
    entries_df = turns_df.select(
        F.struct("conv_id").alias("conversation"), entry.alias("entry")
    )
    grouped_parts = _assign_parts(entries_df, part_chars).groupBy(
        "conversation", "part", "is_whole", "resumes", "goes_on"
    )
    merged_df = grouped_parts.agg(
        _merge_turns(F.sort_array(F.collect_list("entry"))).alias("messages")
    )

    def render_message(message: Column, index: Column) -> Column:
        has_header = (index > 0) | ~F.col("resumes")
        has_footer = (index < F.size("messages") - 1) | ~F.col("goes_on")
        return _render_message_segments(
            message, has_header, has_footer, template, trained_role
        )

    segments = F.flatten(F.transform("messages", render_message))
    return merged_df.withColumn("pieces", segments).select(
        "conversation.conv_id",
        "part",
        "is_whole",
        (F.size("messages") - F.col("resumes").cast("bigint")).alias("n_messages"),
        F.array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and the ``masked`` texts to each formatted part.

    Parts are parsed independently, except that the role of a message spanning several parts is forward-filled.
    """
    preceding_window = (
        Window.partitionBy("conversation")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts_df = parts_df.withColumn("conversation", F.struct("conv_id"))
    split_df = materialize(parts_df.filter("NOT is_whole"))
    roles_df = split_df.select(
        "conversation", "part", template.last_role(F.col("formatted")).alias("role")
    )
    resumed_roles_df = roles_df.withColumn(
        "role", F.last("role", ignorenulls=True).over(preceding_window)
    )
    unsplit_df = parts_df.filter("is_whole").withColumn(
        "turns", template.turns(F.col("formatted"))
    )
    split_df = split_df.join(resumed_roles_df, ["conversation", "part"])
    split_df = split_df.withColumn(
        "turns", template.turns(F.col("formatted"), F.col("role"))
    ).drop("role")
    masked_texts = template.masked_texts(F.col("formatted"), F.col("loss_spans"))
    return (
        unsplit_df.unionByName(split_df)
        .drop("conversation")
        .withColumn("masked", masked_texts)
    )


def digest_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` from formatted parts.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and ``loss_sha256`` hashes the
    masked texts. They verify that formatting is lossless. Spark can't compute SHA-256 incrementally, so for a long
    conversation both strings are concatenated in a single task, after all parsing is done.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = parse_conversations(parts_df, template).select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").alias("transcript"),
        F.array_join("masked", "").alias("masked"),
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    concat_aggs = (
        F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        ).alias(name)
        for name in ("transcript", "masked")
    )
    reassembled_df = (
        parsed_df.filter("NOT is_whole").groupBy("conv_id").agg(*sum_aggs, *concat_aggs)
    )
    return reassembled_df.unionByName(
        parsed_df.filter("is_whole").drop("part", "is_whole")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )


def _assign_parts(entries_df: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part``, ``is_whole`` and the flags from :func:`_get_part_boundaries`.

    Only long conversations are sorted, using range partitioning to spread the work across all tasks.
    """
    turn_size = (
        F.length("entry.role").cast("bigint") + F.length("entry.text") + _TURN_OVERHEAD
    )
    sizes_df = entries_df.groupBy("conversation").agg(F.sum(turn_size).alias("weight"))
    oversized = materialize_with_size(
        sizes_df.filter(F.col("weight") > part_chars).select("conversation")
    )
    short_df, long_df = (
        join_lookup(
            entries_df,
            oversized.rows,
            oversized.metrics["bytes"],
            ["conversation"],
            how,
        )
        for how in ("anti", "semi")
    )
    # Salt the sort key to avoid skew from many identical turns, whose relative order doesn't matter.
    ordered_df = with_running_total(
        long_df.withColumn("salt", F.spark_partition_id()),
        ["conversation"],
        ["entry", "salt"],
        turn_size,
    )
    part_index = F.floor((F.col("running") - turn_size) / part_chars)
    split_df = ordered_df.select(
        "conversation",
        "entry",
        part_index.alias("part"),
        F.lit(False).alias("is_whole"),
    )
    with_boundaries_df = split_df.join(
        _get_part_boundaries(split_df), ["conversation", "part"]
    )
    unsplit_exprs = (
        "0L AS part",
        "true AS is_whole",
        "false AS resumes",
        "false AS goes_on",
    )
    return short_df.selectExpr("conversation", "entry", *unsplit_exprs).unionByName(
        with_boundaries_df
    )


def _get_part_boundaries(split_df: DataFrame) -> DataFrame:
    """Flag whether each part shares a message with the previous part (``resumes``) or the next (``goes_on``)."""
    sort_key = F.struct("entry.unnumbered", "entry.turn", "entry.role")
    roles_df = split_df.groupBy("conversation", "part").agg(
        F.min(sort_key)["role"].alias("first_role"),
        F.max(sort_key)["role"].alias("last_role"),
    )
    part_window = Window.partitionBy("conversation").orderBy("part")
    return roles_df.select(
        "conversation",
        "part",
        F.lag("last_role")
        .over(part_window)
        .eqNullSafe(F.col("first_role"))
        .alias("resumes"),
        F.lead("first_role")
        .over(part_window)
        .eqNullSafe(F.col("last_role"))
        .alias("goes_on"),
    )


def _merge_turns(entries: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``role, texts`` messages."""

    def append_turn(messages: Column, entry: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message["role"] == entry["role"]
        preceding_messages = F.when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = F.when(
            is_same_role, F.array_append(last_message["texts"], entry["text"])
        ).otherwise(F.array(entry["text"]))
        return F.array_append(
            preceding_messages,
            F.struct(entry["role"].alias("role"), texts.alias("texts")),
        )

    return F.aggregate(
        entries,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_message_segments(
    message: Column,
    has_header: Column,
    has_footer: Column,
    template: ChatTemplate,
    trained_role: str,
) -> Column:
    """Render a message as alternating marker and text segments, each a ``text, trained`` struct."""

    def make_segment(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = F.concat(
            F.lit(template.start), template.escape(message["role"], "\n"), F.lit("\n")
        )
        marker = F.when(has_header & (index == 0), header).otherwise(template.separator)
        return F.array(
            make_segment(marker, F.lit(False)),
            make_segment(template.escape(text), message["role"] == trained_role),
        )

    footer = make_segment(
        F.when(has_footer, f"{template.end}\n").otherwise(""), F.lit(False)
    )
    return F.array_append(F.flatten(F.transform(message["texts"], render_turn)), footer)


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        span = F.struct(
            acc["offset"].alias("start"), F.length(segment["text"]).alias("length")
        )
        spans = F.when(
            segment["trained"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct(
            (span["start"] + span["length"]).alias("offset"), spans.alias("spans")
        )

    initial_value = F.expr(
        "named_struct('offset', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>))"
    )
    return F.aggregate(
        segments, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )


def _replace_literal(text: Column, pair: tuple[str, str]) -> Column:
    return F.replace(text, *map(F.lit, pair))


def _split_on_marker(text: Column, marker: str) -> Column:
    return F.split(text, "".join(rf"\x{{{ord(char):x}}}" for char in marker))
