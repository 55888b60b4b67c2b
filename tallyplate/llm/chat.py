"""Format conversations for training, treating the chat template as a black box.

The template is called but never inspected. Each successive prefix of a conversation is rendered,
and the newly appended output is the span of its last turn. If earlier output changes too, the
template rewrites history, and the turn texts are located in the final output instead.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    every,
    explode,
    floor,
    least,
    lit,
    sequence,
)

from tallyplate.llm.tasks import map_partitions
from tallyplate.operators import join_catalogue, number_rows
from tallyplate.sources import materialize


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """Half-open code point offsets of a turn and of its text in the rendered output."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """A template's output, the span of each turn, and whether a turn changed earlier output."""

    text: str
    spans: list[Span]
    rewrites_history: bool


Template = Callable[[Sequence[Turn]], str]

# Exception types a template raises to reject its input, such as roles that do not alternate.
TemplateErrors = tuple[type[Exception], ...]

_SORT_COLUMNS = ["turn", "role", "text"]
_SCHEMA = (
    "conv_id bigint, part bigint, text string, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_spans array<struct<start: int, end: int>>, rewrites_history boolean, refusal string, "
    "stands_alone boolean"
)

# Number of preceding turns rendered as context for a part, then stripped along with any preamble.
_CONTEXT_TURNS = 2

# A template is probed with as many synthetic turns as the longest conversation, up to this limit.
_MAX_PROBE_TURNS = 100_000


def format_conversations(
    conversations: DataFrame,
    template: Template,
    loss_roles: Sequence[str] = ("assistant",),
    turnwise: bool = False,
    part_turns: int = 128,
    refusals: TemplateErrors = (),
) -> DataFrame:
    """Render `conversations` (`conv_id`, `turn`, `role`, `text`) and locate every turn.

    Returns `conv_id`, `part`, the output `text`, its `turns` as in `Span`, the `loss_spans` that
    cover the texts of `loss_roles`, and `rewrites_history`. Other input columns are ignored. Rows
    are ordered by turn, nulls first, with ties broken by role and text. Duplicate rows are kept,
    null roles and texts are treated as empty, null ids form one conversation, texts are never
    truncated, and empty input returns no rows.

    If the template raises one of the `refusals` exceptions, the conversation is returned with that
    error in `refusal`, a null text and no spans. Any other error fails the job.

    A template may depend on all earlier turns, so by default a single task renders each
    conversation from its full prefixes, as part 0. The cost is quadratic in conversation length.
    Set `turnwise` if the template is append-only and renders a turn the same at any position.
    Longer conversations are then split into parts of `part_turns` turns, which are rendered in
    parallel and concatenate to the full output. This assumption is validated on a synthetic
    conversation and again on every real part; conversations that fail are rendered unsplit.
    """
    turns_df = conversations.select("conv_id", _conversation_join_key(), *_SORT_COLUMNS)

    def render_unsplit(df: DataFrame) -> DataFrame:
        single_part_df = df.withColumns(
            {"part": lit(0).cast("bigint"), "leads": lit(False)}
        )
        return _render_parts(single_part_df, template, loss_roles, refusals).drop(
            "stands_alone"
        )

    if not turnwise:
        return render_unsplit(turns_df)
    long_keys_df = materialize(
        turns_df.groupBy("key").count().where(col("count") > part_turns), "long"
    )
    probe_turns = min(
        long_keys_df.agg(F.max("count")).first()[0] or 0, _MAX_PROBE_TURNS
    )
    if not probe_turns or not _can_render_in_parts(
        template, probe_turns, part_turns, refusals
    ):
        return render_unsplit(turns_df)
    split_df = _split_into_parts(
        join_catalogue(turns_df, long_keys_df, "key", "left_semi"), part_turns
    )
    parts_df = materialize(
        _render_parts(split_df, template, loss_roles, refusals).select(
            "*", _conversation_join_key()
        ),
        "parts",
    )
    valid_keys_df = (
        parts_df.groupBy("key")
        .agg(every("stands_alone").alias("is_sound"))
        .where("is_sound")
    )
    valid_keys_df = materialize(valid_keys_df, "sound")
    valid_parts_df = join_catalogue(parts_df, valid_keys_df, "key", "left_semi").drop(
        "key", "stands_alone"
    )
    return render_unsplit(
        join_catalogue(turns_df, valid_keys_df, "key", "left_anti")
    ).unionByName(valid_parts_df)


def locate_turns(
    turns: Sequence[Turn],
    template: Template,
    context: Sequence[Turn] = (),
    refusals: TemplateErrors = (),
) -> Rendering:
    """Render `turns` after the preceding `context` turns and locate each one in the output.

    If the template rewrites history, markup cannot be attributed to individual turns, so each span
    covers only the text. The same applies to a turn that the template defers until a later one, or
    rejects as the final turn. A text that the template omits has an empty span.
    """
    turns = [*context, *turns]
    context_output, full_output = (
        template(prefix) if prefix else "" for prefix in (context, turns)
    )
    prev_output, spans = context_output, []
    for end in range(len(context) + 1, len(turns) + 1):
        try:
            output = template(turns[:end]) if end < len(turns) else full_output
        except refusals:
            continue
        if not output.startswith(prev_output):
            break
        if len(output) > len(prev_output) or end == len(turns):
            first_pending = len(context) + len(spans)
            spans += _find_text_spans(
                turns[:end], first_pending, template, output, len(prev_output)
            )
            spans[-1], prev_output = (
                spans[-1]._replace(start=len(prev_output), end=len(output)),
                output,
            )
    rewrites_history = len(context) + len(spans) < len(turns)
    offset = _common_prefix_length(context_output, full_output)
    if rewrites_history:
        spans = _find_text_spans(turns, len(context), template, full_output, offset)
    shifted_spans = [
        Span(role, *(bound - offset for bound in bounds)) for role, *bounds in spans
    ]
    return Rendering(full_output[offset:], shifted_spans, rewrites_history)


def _render_parts(
    turns_df: DataFrame,
    template: Template,
    loss_roles: Sequence[str],
    refusals: TemplateErrors,
) -> DataFrame:
    """Render each part, setting `stands_alone` if it is append-only and position-independent."""

    def render_part(turns: list[Turn], context: list[Turn]) -> tuple:
        try:
            text, spans, rewrites_history = locate_turns(
                turns, template, context, refusals
            )
            stands_alone = not rewrites_history and (
                not context or _get_appended_text(turns, template, context * 2) == text
            )
        except refusals as error:
            return None, [], [], False, repr(error), False
        loss_spans = [
            (span.text_start, span.text_end)
            for span in spans
            if span.role in loss_roles
        ]
        return text, spans, loss_spans, rewrites_history, None, stands_alone

    def render_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, part), part_rows in groupby(sorted_rows, lambda row: row[:2]):
            context, turns = [], []
            for _, _, is_context, role, text in part_rows:
                (context if is_context else turns).append(Turn(role or "", text or ""))
            yield conv_id, part, *render_part(turns, context)

    sort_order = ["conv_id", "part", desc("leads"), *_SORT_COLUMNS]
    sorted_df = turns_df.repartition("conv_id", "part").sortWithinPartitions(sort_order)
    return map_partitions(
        sorted_df.select("conv_id", "part", "leads", "role", "text"),
        render_partition,
        _SCHEMA,
    )


def _get_appended_text(
    turns: list[Turn], template: Template, context: list[Turn]
) -> str | None:
    """Return the text that `turns` append to the rendered `context`, or None if they modify it."""
    before = template(context) if context else ""
    after = template(context + turns)
    return after[len(before) :] if after.startswith(before) else None


def _can_render_in_parts(
    template: Template, num_turns: int, part_turns: int, refusals: TemplateErrors
) -> bool:
    """Check whether the parts of a synthetic conversation concatenate to its full output."""
    turns = [Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(num_turns)]
    try:
        parts = [
            _get_appended_text(
                turns[start : start + part_turns],
                template,
                turns[max(start - _CONTEXT_TURNS, 0) : start],
            )
            for start in range(0, num_turns, part_turns)
        ]
        return None not in parts and "".join(parts) == template(turns)
    except refusals:
        return False


def _find_text_spans(
    turns: list[Turn], first_index: int, template: Template, output: str, offset: int
) -> list[Span]:
    """Return a text-only span for each turn from `first_index` on, searching from `offset`."""
    text_bounds = (
        _find_text_span(turns, index, template, output, offset)
        for index in range(first_index, len(turns))
    )
    return [
        Span(turn.role, *bounds, *bounds)
        for turn, bounds in zip(turns[first_index:], text_bounds)
    ]


def _find_text_span(
    turns: list[Turn], index: int, template: Template, output: str, offset: int
) -> tuple[int, int]:
    """Locate a turn's text by substituting two probe texts and diffing the rendered outputs.

    Markup may depend on the text, as with a length field or an added reasoning block. In that case,
    search for the text where the actual output differs, falling back to that entire region.
    """
    (role, text), actual = turns[index], output[offset:]
    output_a, output_b = (
        template([*turns[:index], Turn(role, probe), *turns[index + 1 :]])[offset:]
        for probe in "ab"
    )
    if output_a == output_b:
        return offset, offset
    prefix = output_a[: _common_prefix_length(output_a, output_b)]
    suffix = output_a[
        len(output_a) - _common_prefix_length(output_a[::-1], output_b[::-1]) :
    ]
    start = len(prefix)
    end = len(actual) - len(suffix)
    if not (actual.startswith(prefix) and actual.endswith(suffix)):
        start = _common_prefix_length(prefix, actual)
        end = max(
            len(actual) - _common_prefix_length(suffix[::-1], actual[::-1]), start
        )
        if (
            match_start := actual.rfind(
                text, max(start - len(text), 0), end + len(text)
            )
        ) >= 0:
            start, end = match_start, match_start + len(text)
    return offset + start, offset + max(start, end)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: left[:length] != right[:length]
    )


def _split_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each row a `part`, and copy it with `leads` set into parts that need it as context.

    Using row numbers rather than turn numbers keeps parts evenly sized despite ties and gaps.
    """
    numbered_df = number_rows(
        turns_df, [asc(column) for column in ("key", *_SORT_COLUMNS)], "place"
    )
    bounds_df = numbered_df.groupBy("key").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )

    def get_part_index(row_number: Column) -> Column:
        return floor((row_number - col("first")) / part_turns)

    own_part = get_part_index(col("place"))
    last_part = get_part_index(least(col("place") + _CONTEXT_TURNS, "last"))
    return (
        join_catalogue(numbered_df, materialize(bounds_df, "extents"), "key")
        .withColumn("part", explode(sequence(own_part, last_part)))
        .withColumn("leads", col("part") > own_part)
    )


def _conversation_join_key() -> Column:
    """Return a non-null join key derived from the nullable `conv_id`."""
    return coalesce(col("conv_id").cast("string"), lit("")).alias("key")
