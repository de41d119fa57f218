"""Chat formatting for training data, validated by round-trip parsing.

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" content "<|im_end|>" "\\n"

Neither role nor content may contain ``<|``, so text cannot inject a turn or any other control
token. In both, a backslash followed by ``\\``, ``|`` or ``n`` encodes a backslash, pipe or newline.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import map_partition_rows

SECTION_TURNS = 4096
PART_CHARS = 1 << 22
_CONTROL = "<|"
_START = "<|im_start|>"
_END = "<|im_end|>\n"
_ESCAPE_SEQUENCE = re.compile(r"\\([\\|n])")

Turn = tuple[str, str]


class ParsedTurn(NamedTuple):
    """A turn's role and text, with the code point offsets of its content in the rendered text."""

    role: str
    text: str
    start: int
    end: int


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace(_CONTROL, "<\\|")


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE.sub(lambda match: match[1].replace("n", "\n"), text)


def parse(rendered: str) -> list[ParsedTurn]:
    """Parse a rendered conversation into turns. Raise ``ValueError`` if it is malformed."""
    turns, pos = [], 0
    while pos < len(rendered):
        role_start = pos + len(_START)
        end = rendered.find(_CONTROL, role_start)
        start = rendered.find("\n", role_start, max(end, role_start)) + 1
        if not (
            rendered.startswith(_START, pos)
            and start
            and rendered.startswith(_END, end)
        ):
            raise ValueError(f"No well-formed turn at character {pos}")
        turn = unescape(rendered[role_start : start - 1]), unescape(rendered[start:end])
        turns.append(ParsedTurn(*turn, start, end))
        pos = end + len(_END)
    return turns


def render(turns: Sequence[Turn]) -> str:
    """Render ``turns`` as text, escaping only the turns that would not otherwise round-trip."""
    segments = [f"{_START}{role}\n{text}{_END}" for role, text in turns]
    escaped = set()
    while not _round_trips(rendered := "".join(segments), turns):
        conflicts = {
            i
            for i, segment in enumerate(segments)
            if not _round_trips(segment, [turns[i]])
        }
        if conflicts <= escaped:
            raise ValueError("Escaping does not make the conversation parse back")
        for i in conflicts:
            role, text = escape(turns[i][0]).replace("\n", "\\n"), escape(turns[i][1])
            segments[i] = f"{_START}{role}\n{text}{_END}"
        escaped |= conflicts
    return rendered


def _round_trips(rendered: str, turns: Sequence[Turn]) -> bool:
    try:
        return [turn[:2] for turn in parse(rendered)] == list(turns)
    except ValueError:
        return False


def format_conversations(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` with ``loss_spans``.

    Each span gives the ``start`` and ``end`` code point offsets of content from ``loss_roles``. A
    conversation normally produces one row. Very large ones are distributed across tasks, with one
    ``section`` per ``section_turns`` turn numbers and, within a section, a new ``part`` at the
    first turn boundary after ``part_chars`` characters.

    Null texts and roles are treated as empty, and null conversation ids form one conversation.
    Turns with a null number sort last, in a null section. Turns with the same number, including
    duplicate rows, are all kept and ordered by role and text. Other columns are ignored, and empty
    input produces an empty result.
    """

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
            for part, chunk in enumerate(
                _chunk_turns((row[2:] for row in section_rows), part_chars)
            ):
                text = render(chunk)
                spans = [
                    (turn.start, turn.end)
                    for turn in parse(text)
                    if turn.role in loss_roles
                ]
                yield *section_key, part, text, spans

    sorted_turns = (
        turns.selectExpr(
            "CAST(conv_id AS LONG) AS conv_id",
            f"turn DIV {section_turns:d} AS section",
            "turn",
            "nvl(role, '') AS role",
            "nvl(text, '') AS text",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    base_schema = "conv_id long, section long, part int, text string"
    spans_field = "loss_spans array<struct<start: long, end: long>>"
    return map_partition_rows(
        sorted_turns.drop("turn"), format_partition, f"{base_schema}, {spans_field}"
    )


def _chunk_turns(turns: Iterable[Turn], target_chars: int) -> Iterator[list[Turn]]:
    chunk, size = [], 0
    for role, text in turns:
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append((role, text))
        size += len(_START) + len(role) + len(text) + len(_END)
    yield chunk


def summarize_rendered_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss span text.

    Both are derived from the rendered text alone. Hashing is sequential, so all parts of a
    conversation go through one task, but only one part is held in memory at a time.
    """

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            num_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                parsed = parse(text)
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
                )
                loss_hash.update(loss_text.encode())
                num_turns += len(parsed)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, num_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return map_partition_rows(
        sorted_parts.select("conv_id", "text", "loss_spans"),
        summarize_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )
