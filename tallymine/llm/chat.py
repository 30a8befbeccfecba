"""Format conversations as training text with a loss mask, and parse them back.

Each turn has five segments: the three template markers, the role and the text. A task computes the length of every
segment in a batch, converts the lengths to offsets, and scatters all bytes into one preallocated Arrow buffer. This
avoids string concatenation, and the only shuffle is the one that co-locates the turns of each conversation.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from tallymine.llm.arrays import (
    Batches,
    build_binary_array,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_starts,
    sum_ranges,
    rebatch_by_group,
)
from tallymine.llm.frames import settle, sanitize_text
from tallymine.plans.bounds import join_lookup
from tallymine.plans.ranking import with_row_number

ESCAPE_CHAR = "\\"
TURNS_PER_PART = 1_024

_BUFFER_BYTES = 4 * 2**20
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role``, the role, ``before_text``, the text and ``after_text``.

    These markers and the ``reserved`` strings are *control strings*. Within a role or text, backslashes are doubled
    and a backslash is inserted after the first character of each control string, so content cannot inject a turn.
    """

    before_role: str
    before_text: str
    after_text: str
    reserved: tuple[str, ...] = ()
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        first_chars = {control[:1] for control in controls}
        tail_chars = "".join(control[1:] for control in controls)
        has_prefix_conflict = sum(
            control.startswith(other) for control in controls for other in controls
        ) > len(controls)
        if (
            has_prefix_conflict
            or min(map(len, controls)) < 2
            or ESCAPE_CHAR in "".join(controls)
            or not first_chars.isdisjoint(tail_chars)
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, and must not overlap"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings that must be escaped in content."""
        return self.before_role, self.before_text, self.after_text, *self.reserved

    def escape(self, contents: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in an array of roles or texts."""
        contents = pc.replace_substring(contents, ESCAPE_CHAR, ESCAPE_CHAR * 2)
        for control in self.control_strings:
            contents = pc.replace_substring(
                contents, control, control[0] + ESCAPE_CHAR + control[1:]
            )
        return contents


INSTRUCT = ChatTemplate("[INST]", "[/INST]", "</s>", reserved=("<s>", "<unk>"))
CHATML = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=("<|endoftext|>",)
)


def _render_turns(
    turns: pa.RecordBatch, part_offsets: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    """Render one output row for each range of turns delimited by ``part_offsets``."""
    before_role, before_text, after_text = (
        pa.repeat(marker, len(turns)) for marker in template.control_strings[:3]
    )
    segments = (
        before_role,
        template.escape(turns["role"]),
        before_text,
        template.escape(turns["text"]),
        after_text,
    )
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack([length_func(segment) for segment in segments]).ravel()
        )
        for length_func in (pc.binary_length, pc.utf8_length)
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    segments_per_turn = len(segments)
    for i, segment in enumerate(segments):
        data, offsets = flatten_bytes(segment)
        np.frombuffer(buffer, np.uint8)[
            concat_ranges(byte_offsets[i:-1:segments_per_turn], np.diff(offsets))
        ] = data
    loss_turns = np.flatnonzero(
        pc.is_in(turns["role"], pa.array(template.loss_roles, pa.string()))
    )
    text_segments = (loss_turns + 1) * segments_per_turn - 2
    row_starts = np.repeat(
        char_offsets[part_offsets[:-1] * segments_per_turn], np.diff(part_offsets)
    )[loss_turns]
    spans = pa.StructArray.from_arrays(
        char_offsets[[text_segments, text_segments + 1]] - row_starts, ["start", "stop"]
    )
    return pa.record_batch(
        {
            **{
                name: turns[name].take(part_offsets[:-1])
                for name in ("conv_id", "part", "is_whole")
            },
            "n_turns": np.diff(part_offsets),
            "text": build_binary_array(
                buffer, byte_offsets[part_offsets * segments_per_turn]
            ).view(pa.string()),
            "loss_spans": build_list_array(
                spans, np.searchsorted(loss_turns, part_offsets)
            ),
        }
    )


def _format_batches(batches: Batches, template: ChatTemplate) -> Batches:
    for batch in rebatch_by_group(batches, "name"):
        part_offsets = np.append(
            find_run_starts(batch["name"].dictionary_encode().indices.to_numpy()),
            len(batch),
        )
        for part_slice in slice_by_size(
            sum_ranges(pc.binary_length(batch["text"]).to_numpy(), part_offsets),
            _BUFFER_BYTES,
        ):
            slice_offsets = part_offsets[part_slice.start : part_slice.stop + 1]
            yield _render_turns(
                batch[slice_offsets[0] : slice_offsets[-1]],
                slice_offsets - slice_offsets[0],
                template,
            )


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``is_whole`` to each turn. Only conversations longer than ``turns_per_part`` are sorted."""
    turn_counts = turns.groupBy("conversation").count()
    oversized_keys = settle(
        turn_counts.filter(col("count") > turns_per_part).select("conversation")
    )
    single_part_columns = {"part": lit(0).cast("bigint"), "is_whole": lit(True)}
    if oversized_keys.isEmpty():
        return turns.withColumns(single_part_columns)
    # The materialized ID is a tiebreaker, so even a long run of duplicate rows is distributed across tasks.
    oversized_turns = join_lookup(
        turns, oversized_keys, "conversation", "left_semi"
    ).withColumn("tie", monotonically_increasing_id())
    numbered_turns = with_row_number(
        oversized_turns, ["conversation"], [*_turn_sort_order(), "tie"], "number"
    )
    multipart_turns = numbered_turns.selectExpr(
        *turns.columns, f"number div {turns_per_part} AS part", "false AS is_whole"
    )
    return (
        join_lookup(turns, oversized_keys, "conversation", "left_anti")
        .withColumns(single_part_columns)
        .unionByName(multipart_turns)
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations as rows of ``conv_id``, ``part``, ``is_whole``, ``n_turns``, ``text`` and ``loss_spans``.

    ``conversations`` has one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A loss span is the code point range ``[start, stop)`` of the escaped text of one turn with a loss role.
    Each conversation produces a single row (part 0) unless it has more than ``turns_per_part`` turns, in which case
    it is split into parts that form the full conversation when concatenated in order.

    Null roles and texts are treated as empty, and texts are never truncated. Null ``turn`` values sort last, ties
    are broken by role and then text, and duplicate rows are kept. Rows with a null ID form one conversation. Empty
    input produces empty output.
    """
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    # Wrap the ID in a struct to get a null-safe join key.
    turns = conversations.select(
        struct(conv_id).alias("conversation"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    )
    keyed_turns = (
        _assign_parts(turns, turns_per_part)
        .withColumn("conv_id", col("conversation.conv_id"))
        .drop("conversation")
    )
    keyed_turns = keyed_turns.withColumn("name", concat_ws("/", "part", "conv_id"))
    sorted_turns = keyed_turns.repartition("name").sortWithinPartitions(
        "name", *_turn_sort_order()
    )
    return sorted_turns.mapInArrow(
        partial(_format_batches, template=template), _FORMATTED_SCHEMA
    )


def _unescape(content: Column) -> Column:
    return regexp_replace(content, f"(?s){re.escape(ESCAPE_CHAR)}(.)", "$1")


def parse_chats(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Add ``turns`` and ``loss_texts`` to the output of ``format_chats`` by parsing its text and loss mask.

    Both columns are unescaped. Each turn is a struct of ``role`` and ``text``.
    """

    def parse_turn(rendered_turn: Column) -> Column:
        body = substring_index(rendered_turn, template.after_text, 1)
        role, text = (
            _unescape(substring_index(body, template.before_text, side))
            for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    def extract_loss_text(span: Column) -> Column:
        return _unescape(substr("text", span.start + 1, span.stop - span.start))

    rendered_turns = array_remove(split("text", re.escape(template.before_role)), "")
    return formatted.withColumns(
        {
            "turns": transform(rendered_turns, parse_turn),
            "loss_texts": transform("loss_spans", extract_loss_text),
        }
    )
