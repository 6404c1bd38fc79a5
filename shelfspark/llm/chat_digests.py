"""Counts and digests of the training content parsed back from formatted conversations.

Compare these with digests of the source to validate a template and its loss mask across a corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfspark.llm.chat import ChatTemplate, format_conversations, turn_section_index
from shelfspark.llm.documents import join_document_lookup
from shelfspark.sources.scratch import materialize

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_ROWS = 10_000


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format all conversations, parse the output and return one summary row per conversation.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns``.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss mask.

    Single-section conversations are parsed in the task that formatted them. Only multi-section
    conversations are shuffled again, so their parts can be hashed in order, one batch at a time.

    Nulls, ties, duplicate rows and empty input are handled as in ``format_conversations``.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    is_multi_section = F.min(turn_section_index()) != F.max(turn_section_index())
    conversations = turns.groupBy("conv_id").agg(is_multi_section.alias("divided"))
    multi_section_ids = materialize(conversations.where("divided").select("conv_id"))

    def format_subset(how: str) -> DataFrame:
        selected_turns = join_document_lookup(
            turns, ["conv_id"], multi_section_ids, how
        ).select("row.*")
        return format_conversations(selected_turns, template)

    multi_section_parts = format_subset("semi").repartition("conv_id")
    sorted_parts = multi_section_parts.sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _parse_and_digest(format_subset("anti"), template).union(
        _parse_and_digest(sorted_parts, template)
    )


def _parse_and_digest(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Hash each conversation. Its parts must be contiguous and ordered within one partition."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarize_conversation(template, *group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(summaries, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), _DIGEST_SCHEMA)

    return parts.mapInArrow(digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _summarize_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        parsed_turns = template.parse(part["formatted"])
        text_by_span = {(turn.start, turn.end): turn.text for turn in parsed_turns}
        loss_text = "".join(
            text_by_span[span["start"], span["end"]] for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(parsed_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["formatted"])
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
