"""Chat template formatting with round-trip validation.

Text containing a control string could close its own turn and inject another. To prevent this, the
rendered text is parsed and compared with the input turns. Turns that fail the round trip are
escaped at increasing levels until all of them pass. Ordinary text is never modified.

    conversation := turn*
    turn         := OPEN(role) body CLOSE(role) | NAME_OPEN body NAME_CLOSE body TURN_CLOSE
    body         := text without control strings; "&#60;" stands for "<", and so on
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfspark.llm.batches import BATCH_BYTES, limit_arrow_batch_size

# Opening and closing delimiters for each role in the default template.
INSTRUCTION_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
TURNS_PER_SECTION = 1000

_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_turns": pa.int64(),
        "n_escaped": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A parsed turn, with the code point offsets of its body in the rendered text."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Parser and renderer for a chat format defined by its control strings.

    ``delimiters`` maps each known role to its opening and closing strings. Any other role name is
    written between the first two ``fallback_delimiters``, and the third closes its turn.
    ``reserved_tokens`` are never emitted, because the tokenizer treats them as special tokens.
    """

    def __init__(
        self,
        delimiters: Mapping[str, tuple[str, str]] = INSTRUCTION_DELIMITERS,
        fallback_delimiters: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]"),
        reserved_tokens: Sequence[str] = ("<s>", "<unk>"),
    ):
        controls = {
            *(token for pair in delimiters.values() for token in pair),
            *fallback_delimiters,
            *reserved_tokens,
        }
        self._marks = dict(delimiters)
        self._named_marks = fallback_delimiters
        self._roles = {opener: role for role, (opener, _) in delimiters.items()}
        if (
            len({*self._roles, fallback_delimiters[0]}) <= len(delimiters)
            or any(control[:1] in "&#;0123456789" for control in controls)
            or any(
                control.startswith(prefix)
                for control, prefix in permutations(controls, 2)
            )
        ):
            raise ValueError(
                "control strings must be told apart, also from escapes, as they start"
            )
        special_chars = sorted({"&", *(control[0] for control in controls)})
        code_points = "|".join(str(ord(char)) for char in special_chars)
        control_pattern = "|".join(map(re.escape, sorted(controls)))
        self._control = re.compile(control_pattern)
        self._escape = re.compile(f"&#({code_points});")
        # Escape levels: nothing, the first character of each conflict, every special character.
        self._strengths = [
            re.compile("(?!)"),
            re.compile(f"(?s)(?={control_pattern}|&#(?:{code_points});)."),
            re.compile("|".join(map(re.escape, special_chars))),
        ]

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns in one pass. Raise ``ValueError`` if it is malformed."""
        matches = self._control.finditer(rendered)
        position = 0

        def parse_body(closer: str) -> tuple[str, int, int]:
            nonlocal position
            start, match = position, next(matches, None)
            if match is None or match[0] != closer:
                raise ValueError(f"expected {closer} after character {start}")
            position = match.end()
            text = self._escape.sub(
                lambda m: chr(int(m[1])), rendered[start : match.start()]
            )
            return text, start, match.start()

        turns = []
        while position < len(rendered):
            opener = next(matches, None)
            if opener is None or opener.start() != position:
                raise ValueError(f"text outside a turn at character {position}")
            position = opener.end()
            if opener[0] in self._roles:
                role = self._roles[opener[0]]
                turns.append(Turn(role, *parse_body(self._marks[role][1])))
            elif opener[0] == self._named_marks[0]:
                turns.append(
                    Turn(
                        parse_body(self._named_marks[1])[0],
                        *parse_body(self._named_marks[2]),
                    )
                )
            else:
                raise ValueError(
                    f"{opener[0]} opens no turn at character {opener.start()}"
                )
        return turns

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn], int]:
        """Render turns losslessly. Return the text, the parsed turns and the escaped turn count."""
        rendered_turns = [""] * len(turns)
        escaped_indices = set()
        conflicts: Iterable[int] = range(len(turns))
        for escape_pattern in self._strengths:
            for index in conflicts:
                rendered_turns[index] = self._write(*turns[index], escape_pattern)
            rendered = "".join(rendered_turns)
            if (parsed_turns := self._recover(rendered, turns)) is not None:
                return rendered, parsed_turns, len(escaped_indices)
            conflicts = [
                i
                for i in conflicts
                if self._recover(rendered_turns[i], [turns[i]]) is None
            ]
            escaped_indices.update(conflicts)
        raise AssertionError("fully escaped turns hold no control string")

    def _write(self, role: str, text: str, escape_pattern: re.Pattern) -> str:
        name, body = (
            escape_pattern.sub(lambda m: f"&#{ord(m[0])};", value)
            for value in (role, text)
        )
        if role in self._marks:
            return body.join(self._marks[role])
        return name.join(self._named_marks[:2]) + body + self._named_marks[2]

    def _recover(
        self, rendered: str, turns: Sequence[tuple[str, str]]
    ) -> list[Turn] | None:
        try:
            parsed_turns = self.parse(rendered)
        except ValueError:
            return None
        return (
            parsed_turns if [turn[:2] for turn in parsed_turns] == list(turns) else None
        )


def turn_section_index(section_turns: int = TURNS_PER_SECTION) -> Column:
    """Return the section index for each row's ``turn``. Nulls go in the last section."""
    return F.coalesce(F.expr(f"turn DIV {section_turns}"), F.lit((1 << 63) - 1))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = TURNS_PER_SECTION,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Each output row contains the ``formatted`` text, the ``loss_spans`` covering the bodies of
    ``trained_roles`` (code point offsets, ``end`` exclusive), ``n_turns`` and ``n_escaped``. A
    typical conversation produces one row. A very large one is distributed across tasks by
    ``section``, a range of ``section_turns`` turn numbers, and a new ``part`` starts at the next
    turn boundary after ``part_chars`` characters. Concatenating its rows by section and part gives
    the full text. The parts of a section are contiguous and ordered within one partition.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are retained. Rows with a null ``conv_id`` form one
    conversation. Empty input returns an empty DataFrame.
    """
    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("long"),
            turn_section_index(section_turns).alias("section"),
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
            "turn",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .drop("turn")
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, buffer_size = [], 0
        for part_key, chunk in _chunk_turns(rows, part_chars):
            text, parsed_turns, n_escaped = template.render(chunk)
            spans = [
                (turn.start, turn.end)
                for turn in parsed_turns
                if turn.role in trained_roles
            ]
            buffer.append(
                dict(
                    zip(
                        _PART_SCHEMA.names,
                        (*part_key, text, spans, len(chunk), n_escaped),
                    )
                )
            )
            if (buffer_size := buffer_size + len(text)) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)

    limit_arrow_batch_size(turns.sparkSession)
    return sorted_turns.mapInArrow(render_batches, from_arrow_schema(_PART_SCHEMA))


def _chunk_turns(
    rows: Iterable[tuple], part_chars: int
) -> Iterator[tuple[tuple, list[tuple[str, str]]]]:
    """Split sorted rows into size-bounded chunks keyed by conversation, section and part."""
    current_key, part, turns, size = None, 0, [], 0
    for *section_key, role, text in rows:
        if turns and (section_key != current_key or size >= part_chars):
            yield (*current_key, part), turns
            part = part + 1 if section_key == current_key else 0
            turns = []
            size = 0
        current_key = section_key
        turns.append((role, text))
        size += len(role) + len(text) + 1
    if turns:
        yield (*current_key, part), turns
