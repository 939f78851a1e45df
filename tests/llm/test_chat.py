"""Round-trip tests for the chat template. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

from pyspark.sql.functions import array_join, col

from lanegauge.llm import chat, queries
from tests.llm.corpus import build
from tests.support import get_physical_plan, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURN_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>"
)
ESCAPING_EDGE_CASES = [
    "<turn>",
    "</turn>\n",
    "<content>",
    "<image>",
    "&lt;",
    "&amp;",
    "lt;",
    *"&<\\\n\r 😀é",
]


def test_round_trip_preserves_turns_and_loss_mask(spark):
    rng = Random(1)

    def generate_edge_case_text():
        return rng.choice(
            [None, "", "".join(rng.choices(ESCAPING_EDGE_CASES, k=6))]
            + ESCAPING_EDGE_CASES
        )

    roles = rng.choices(
        ["assistant", "user", None, "</turn>\n&lt;"], [5, 3, 1, 1], k=500
    )
    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            role,
            generate_edge_case_text(),
        )
        for role in roles
    ]
    turns += turns[:40] + [(99, n, "assistant", "long <b> " * 20) for n in range(5000)]
    sorted_turns = sorted(
        turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    )
    result_df = queries.round_trip_conversations(build(spark, TURN_SCHEMA, turns))
    actual = result_df.collect()
    assert {row.conv_id for row in actual} == {turn[0] for turn in turns}
    for row in actual:
        conv_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in sorted_turns
            if conv_id == row.conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert row.loss_chars == len(loss_text)
        assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()
    assert get_physical_plan(result_df).count("Python") == 0


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Où <image>?"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf"},
        {"text": "Here"},
        {"type": "video"},
    ]
    turns = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (example,) = chat.format_conversations(
        build(spark, TYPED_TURN_SCHEMA, turns)
    ).collect()
    assert example.formatted == (
        "<turn>user<content>Où &lt;image>?<image><audio></turn>\n"
        "<turn>assistant<content><document>Here<attachment></turn>\n"
        "<turn>user<content></turn>\n"
    )
    assert [(part.kind, part.uri, part.tokens) for part in example.attachments] == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 50),
        ("document", "c.pdf", 256),
        ("attachment", None, 1),
    ]
    encoded = example.formatted.encode()
    assert all(
        encoded.startswith(f"<{part.kind}>".encode(), part.start)
        for part in example.attachments
    )
    assert [encoded[start:end] for start, end in example.loss_mask] == [b"Here"]
    assert example.n_tokens == 3 * 4 + 3 + 6 + 50 + 256 + 1


def test_splits_long_conversation_into_examples(spark):
    turns_df = chat.with_text_parts(
        build(spark, TURN_SCHEMA, [(1, n, "user", f"{n}") for n in range(25)])
    )
    segments = rows(
        chat.format_conversations(turns_df, turns_per_example=10),
        "segment",
        "formatted",
    )
    assert [segment for segment, _ in segments] == [0, 1, 2]
    assert (
        "".join(text for _, text in segments)
        == chat.format_conversations(turns_df).first().formatted
    )


def test_splitting_handles_duplicate_turn_numbers_and_null_ids(spark):
    input_rows = [
        (conv_id, 0, "user", f"{n // 2:02d}")
        for conv_id in (None, 1)
        for n in range(25)
    ]
    turns_df = chat.with_text_parts(
        build(spark, TURN_SCHEMA, [*input_rows, (2, None, "user", "alone")])
    )
    examples_df = chat.format_conversations(turns_df, turns_per_example=10)
    parsed_text = array_join(chat.parse_turns(col("formatted")).text, " ")
    texts = [text for *_, text in input_rows[:25]]
    assert rows(
        examples_df.select("conv_id", "segment", "n_segments", parsed_text)
    ) == [
        *(
            (conv_id, n, 3, " ".join(texts[10 * n :][:10]))
            for conv_id in (None, 1)
            for n in range(3)
        ),
        (2, 0, 1, "alone"),
    ]


def test_empty_input_returns_no_examples(spark):
    assert rows(queries.round_trip_conversations(build(spark, TURN_SCHEMA, []))) == []
