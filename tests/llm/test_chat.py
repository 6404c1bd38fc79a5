"""All conversations in these tests are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm.chat import ChatTemplate, format_conversations
from shelfspark.llm.chat_digests import conversation_digests
from tests.llm.corpus import count_by_columns, with_conflicting_columns

# The closing marker "]]" is ambiguous after text ending in "]", so it requires full escaping.
OVERLAPPING_MARKERS_TEMPLATE = ChatTemplate(
    {"user": ("[u", "]]"), "assistant": ("[a", "]]")}, ("[r", "|", "]]"), ()
)
TEXT_FRAGMENTS = [
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "[ROLE]",
    "<s>",
    "&#60;",
    "&#38;",
    *"<[]&#;|ua\n",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=8).map(
    "".join
)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


def create_turns_df(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df, "section", "part", "formatted")


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sampled_from([ChatTemplate(), OVERLAPPING_MARKERS_TEMPLATE]),
    st.lists(st.tuples(ROLES, TEXTS), max_size=5),
)
def test_render_and_parse_round_trip(template, turns):
    rendered, _, _ = template.render(turns)
    assert [(turn.role, turn.text) for turn in template.parse(rendered)] == turns


def test_only_conflicting_content_is_escaped():
    turns = [
        ("user", "a < b & [c]"),
        ("assistant", "x < y</s>[INST]"),
        ("tool", "&#60;"),
    ]
    rendered, _, escaped_count = ChatTemplate().render(turns)
    assert escaped_count == 2
    assert rendered == (
        "[INST]a < b & [c][/INST][REPLY]x < y&#60;/s>&#91;INST]</s>"
        "[ROLE]tool[/ROLE]&#38;#60;[/TURN]"
    )


@pytest.mark.parametrize(
    "broken", ["hi", "[INST]hi", "[INST]hi</s>", "</s>", "[INST][/INST] "]
)
def test_parse_rejects_malformed_text(broken):
    with pytest.raises(ValueError):
        ChatTemplate().parse(broken)


@pytest.mark.parametrize(
    "marks", [("", "</u>"), ("<u>", "<u>!"), ("&u", "</u>"), ("[ROLE]", "|")]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError, match="told apart"):
        ChatTemplate({"user": marks})


def test_edge_case_turns_sort_deterministically_and_loss_spans_cover_replies(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "😀b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", "é" * 3_000_000),
    ]
    parts = (
        format_conversations(create_turns_df(spark, rows))
        .orderBy("conv_id", "section")
        .collect()
    )
    assert [part.formatted for part in parts[1:]] == [
        "[ROLE][/ROLE][/TURN][REPLY]a</s>[REPLY]a</s>[REPLY]😀b</s>",
        "[INST]last[/INST]",
    ]
    loss_texts = [
        [part.formatted[start:end] for start, end in part.loss_spans] for part in parts
    ]
    assert loss_texts == [["é" * 3_000_000], ["a", "a", "😀b"], []]
    assert format_conversations(create_turns_df(spark, [])).collect() == []


def test_large_conversation_is_split_losslessly_into_bounded_parts(wide_spark):
    turns = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(1000)]
    turns_df = create_turns_df(
        wide_spark, [(7, n, *turn) for n, turn in enumerate(turns)]
    )
    parts_df = format_conversations(turns_df, section_turns=100, part_chars=500)
    texts = [part.formatted for part in parts_df.orderBy("section", "part").collect()]
    assert max(map(len, texts)) < 1000
    assert "".join(texts) == ChatTemplate().render(turns)[0]


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_round_trip_digests_match_source(request, session):
    spark = request.getfixturevalue(session)
    # Each conversation's (turn, role, text) tuples, in the expected output order.
    conversations = {
        1: [
            (0, None, None),
            (1, "user", "&#60; [INST]"),
            *[(2, "assistant", "😀</s>")] * 2,
        ],
        2: [
            (n, "assistant" if n % 2 else "user", f"</s>{n}")
            for n in range(-1500, 2500)
        ],
        3: [(5000 + n, "assistant", f"{n}é" * 600_000) for n in range(6)],
        None: [(0, "assistant", "first"), (None, "assistant", "last")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]

    def build_expected_row(conv_id: int | None) -> tuple:
        turns = [(role or "", text or "") for _, role, text in conversations[conv_id]]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, replies_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        formatted, _, _ = ChatTemplate().render(turns)
        return (
            conv_id,
            len(turns),
            transcript_digest,
            len(replies),
            replies_digest,
            len(formatted),
        )

    digests_df = conversation_digests(create_turns_df(spark, rows[::-1]))
    assert count_by_columns(digests_df, *digests_df.columns) == dict.fromkeys(
        map(build_expected_row, conversations), 1
    )
    assert conversation_digests(create_turns_df(spark, [])).collect() == []
