"""A chat template that escapes control tokens, and an audit that parses its output."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from tallyplate.llm.chat import Turn
from tallyplate.llm.tasks import map_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def render(turns: Sequence[Turn]) -> str:
    """Wrap each turn in start and end markers, with its role on the first line."""
    return "".join(
        f"{TURN_START}{_escape_newlines(escape(role))}\n{escape(text)}{TURN_END}\n"
        for role, text in turns
    )


def parse(output: str) -> list[Turn]:
    """Parse the output of `render` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(output)
    ]


def escape(text: str) -> str:
    """Double existing backslashes and insert one into each `<|` control token prefix."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse the escaping of a role or text."""
    return _ESCAPE_PATTERN.sub(lambda match: match[1].replace("n", "\n"), text)


def audit(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums for each conversation that `format_conversations` rendered with `render`.

    `turns_sha256` covers role, newline, text and newline of each of the `n_turns`. `loss_sha256`
    covers the `loss_chars` code points of unescaped text under the loss mask. Partial digests
    cannot be merged, so all parts of a conversation are streamed through a single task in order.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    parts_df = sorted_df.select("conv_id", "text", "loss_spans", "rewrites_history")
    return map_partitions(parts_df, _compute_digests, _AUDIT_SCHEMA)


def _compute_digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, lambda part: part[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        rewrites_history = False
        for _, output, loss_spans, part_rewrites_history in conv_parts:
            for role, text in parse(output):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(output[span["start"] : span["end"]]) for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(output)
            rewrites_history |= part_rewrites_history
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, rewrites_history


def _escape_newlines(text: str) -> str:
    return text.replace("\n", "\\n")
