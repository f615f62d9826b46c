"""Tests for reconstructing conversations from quoted text. All messages are synthetic."""

import re
import textwrap
from random import Random

import xxhash

from askloom.llm.quotations import format_conversations, link_quotations, with_passages
from askloom.session import settings_for_now
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, executed_plan, frame

MESSAGE_SCHEMA = "message_id string, sent_at int, role string, text string, turn string"
THREAD_POSITION_COLUMNS = [
    "message_id",
    "conversation_id",
    "turn",
    "parent_id",
    "quote_level",
]

THREAD = [
    ("ask", 1, "ann", "My kiln cracks every bowl. What am I doing wrong?", "pots"),
    (
        "hint",
        2,
        "bo",
        "On Monday, Ann wrote:\r\n> my kiln cracks\r\n> EVERY bowl.\r\n\r\nLet it cool slowly.",
        "pots",
    ),
    (
        "thanks",
        3,
        "ann",
        "That did it!\n\nBo wrote:\n> Ann wrote:\n>> My kiln cracks every bowl.\n>\n> Let it cool slowly.",
        "pots",
    ),
    (
        "other",
        3,
        "cy",
        " > What am I doing wrong?\nToo much water.\n> Something nobody wrote.\nProbably.",
        "pots",
    ),
    (
        "bridge",
        5,
        "di",
        "> > Too much water.\n> A message that was lost.\nAgreed: 2 > 1.",
        "pots",
    ),
    ("early", 0, None, "> Let it cool slowly.\nQuotes the future.", "pots"),
    ("elsewhere", 9, "ed", "> Let it cool slowly.\nAnother topic.", "cakes"),
]


def test_links_replies_to_parents_and_strips_matched_quotes(spark):
    turns_df = link_quotations(
        frame(spark, THREAD + THREAD[:2], MESSAGE_SCHEMA), topic="turn"
    )
    expected = [
        (
            "ask",
            "ask",
            0,
            None,
            None,
            "My kiln cracks every bowl. What am I doing wrong?",
        ),
        ("hint", "ask", 1, "ask", 1, "Let it cool slowly."),
        ("thanks", "ask", 2, "hint", 1, "That did it!"),
        (
            "other",
            "other",
            0,
            "ask",
            1,
            "Too much water.\n> Something nobody wrote.\nProbably.",
        ),
        ("bridge", "other", 1, "other", 2, "Agreed: 2 > 1."),
        ("early", "early", 0, None, None, "> Let it cool slowly.\nQuotes the future."),
        (
            "elsewhere",
            "elsewhere",
            0,
            None,
            None,
            "> Let it cool slowly.\nAnother topic.",
        ),
    ]
    assert_same_rows(turns_df.select(*THREAD_POSITION_COLUMNS, "text"), expected)
    conversations_df = format_conversations(
        turns_df, turns_per_part=2, template="%s: %s\n"
    ).filter("conversation_id IN ('ask', 'early')")
    assert_same_rows(
        conversations_df,
        [
            (
                "ask",
                0,
                None,
                2,
                ["ask", "hint"],
                f"ann: {THREAD[0][3]}\nbo: Let it cool slowly.\n",
            ),
            ("ask", 1, "hint", 1, ["thanks"], "ann: That did it!\n"),
            (
                "early",
                0,
                None,
                1,
                ["early"],
                "unknown: > Let it cool slowly.\nQuotes the future.\n",
            ),
        ],
    )
    for df in (conversations_df, with_passages(frame(spark, THREAD, MESSAGE_SCHEMA))):
        assert not any(
            slow_operator in executed_plan(df)
            for slow_operator in (
                "Python",
                "Arrow",
                "Pandas",
                "Cartesian",
                "NestedLoop",
            )
        )


def test_reconstructs_deep_and_high_fan_out_threads(spark):
    rng = Random(0)
    parent_ids = [
        None,
        *range(70),
        *(rng.choice([0, rng.randrange(message_id)]) for message_id in range(71, 400)),
    ]
    bodies = [
        f"{generate_text(rng, 20)}. {generate_text(rng, 20)}?" for _ in parent_ids
    ]
    messages, positions = [], []
    for message_id, parent_id in enumerate(parent_ids):
        quote = (
            ""
            if parent_id is None
            else textwrap.indent(
                textwrap.fill(bodies[parent_id], rng.randint(30, 80)), "> "
            )
        )
        messages.append(
            (message_id, message_id, "user", f"{quote}\n{bodies[message_id]}")
        )
        is_first_reply = (
            parent_id is not None and parent_ids.index(parent_id) == message_id
        )
        positions.append(
            (
                message_id,
                positions[parent_id][1],
                positions[parent_id][2] + 1,
                parent_id,
            )
            if is_first_reply
            else (message_id, message_id, 0, parent_id)
        )
    rng.shuffle(messages)
    turns_df = link_quotations(
        frame(spark, messages, "message_id int, sent_at int, role string, text string")
    )
    assert_same_rows(
        turns_df.select(*THREAD_POSITION_COLUMNS[:4], "text"),
        [(*position, text) for position, text in zip(positions, bodies)],
    )


def test_preserves_text_and_order_of_symbol_only_repeated_and_markup_turns(spark):
    markup_text = "Like this:\n>>> 1 + 1\n2\nAs the manual says:\n> Addition is commutative.\n\n\nTry it."
    conversations = {
        "a": [
            "How to add?",
            markup_text,
            "👍",
            "More?",
            "?",
            "```\n> More?\n```",
            "Continue.",
            "A.",
            "Continue.",
            "B.",
        ],
        "b": [
            "A tale!",
            "Once.",
            "Continue.",
            "Twice.",
            "👍",
            "Thrice.",
            "Continue.",
            "Four.",
            "Continue.",
            "End.",
        ],
    }
    messages = []
    for name, turns in conversations.items():
        text = ""
        for turn, body in enumerate(turns):
            text = textwrap.indent(text, "> ", bool) + "\n\n" + body
            messages.append((f"{name}{turn}", turn, "user", text, None))
    turns_df = link_quotations(frame(spark, messages, MESSAGE_SCHEMA)).select(
        "conversation_id", "turn", "text"
    )
    assert_same_rows(
        turns_df,
        [
            (f"{name}0", *turn)
            for name, turns in conversations.items()
            for turn in enumerate(turns)
        ],
    )


def test_links_blank_turns_by_quoted_text(spark):
    conversations = {
        "a": ["See the photo.", "", "A fine bowl.", " \n", "", "Is anyone there?", ""],
        "b": ["Again.", "", "Again.", "", "Enough."],
    }
    messages = [
        ("blank", 0, "user", None, None),
        ("lost", 9, "user", "> > Enough.\nIts parent was lost.", None),
    ]
    for name, turns in conversations.items():
        text = ""
        for turn, body in enumerate(turns):
            text = textwrap.indent(text, "> ", bool) + "\n\n" + body
            messages.append((f"{name}{turn}", turn, "user", text, None))
    expected = [
        (f"{name}0", turn, body.strip())
        for name, turns in conversations.items()
        for turn, body in enumerate(turns)
    ]
    turns_df = link_quotations(frame(spark, messages, MESSAGE_SCHEMA)).select(
        "conversation_id", "turn", "text"
    )
    assert_same_rows(
        turns_df, [*expected, ("blank", 0, ""), ("b0", 5, "Its parent was lost.")]
    )


def test_links_common_passage_to_most_recent_source_message(spark):
    messages = [
        (i, i, "user", "> Thanks!\nWelcome." if i % 2 else "Thanks!")
        for i in range(2_000)
    ]
    with settings_for_now(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        turns_df = link_quotations(
            frame(
                spark, messages, "message_id int, sent_at int, role string, text string"
            )
        )
    assert_same_rows(
        turns_df.select("message_id", "parent_id"),
        [(i, i - 1 if i % 2 else None) for i in range(2_000)],
    )


def test_handles_nulls_ties_and_very_long_messages(spark):
    long_text = "\n".join(
        generate_text(Random(seed), 8) + "." for seed in range(20_000)
    )
    messages = [
        ("a", None, None, long_text, None),
        ("b", None, None, textwrap.indent(long_text, "> ") + "\nSame time.", None),
        ("c", 1, None, "First source.", None),
        ("d", 2, None, "Other source.", None),
        ("e", 3, None, "> First source. Other source.", None),
        (None, 4, None, "> First source.\nNo key.", None),
    ]
    edge_cases = [
        (f"odd{i}", 0, "user", text, "odd")
        for i, text in enumerate([*EDGE_CASE_TEXTS, ">", ">" * 50_000 + " deep"])
    ]
    expected = [("a", "a", 0, None, None), ("b", "a", 1, "a", 1), ("e", "d", 1, "d", 1)]
    expected += [
        (message_id, message_id, 0, None, None)
        for message_id in ("c", "d", None, *(row[0] for row in edge_cases))
    ]
    assert_same_rows(
        link_quotations(
            frame(spark, messages + edge_cases, MESSAGE_SCHEMA), topic="turn"
        ).select(THREAD_POSITION_COLUMNS),
        expected,
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(
        link_quotations(frame(spark, [], MESSAGE_SCHEMA))
    ).isEmpty()


def reference_passages(text):
    """Parse a message line by line and return (quote level, hash, length) for each normalized passage."""
    text = re.sub(
        r"(?m)^(?![ \t]*>).*\b(?:wrote|writes|said):[ \t]*\n(?=\s*>)", "\n", text
    )
    text = re.sub(r"(?m)^.*\b(?:wrote|writes|said):[ \t]*\n(?=[ \t]*>)", "", text)
    paragraphs = []
    for line in text.split("\n"):
        body = line.lstrip(" \t>")
        level = line.count(">") - body.count(">")
        if not (body and paragraphs and paragraphs[-1][0] == level):
            paragraphs.append((level, []))
        paragraphs[-1][1].append(body)
    passages = []
    for level, lines in paragraphs:
        sentences = re.split(r"(?<=[.!?])\s+|(?<=[。！？])", " ".join(lines))
        normalized_sentences = [
            normalized
            for sentence in sentences
            if (normalized := "".join(filter(str.isalnum, sentence.lower())))
        ]
        for normalized in filter(
            None, normalized_sentences or ["".join("".join(lines).split())]
        ):
            passages.append(
                (
                    level,
                    xxhash.xxh64_intdigest(normalized.encode(), 42),
                    len(normalized),
                )
            )
    return passages


def test_passages_match_reference_parser_on_fuzzed_messages(spark):
    rng = Random(1)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\n> ",
        ">",
        " ",
        "\t",
        ":",
        " wrote:",
        "said:",
        "Kiln",
        "é7",
        ".",
        "? ",
        "。",
        "窯",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2_000)
    ] + ["a: " * 50_000 + "said:\n> b"]
    messages_df = with_passages(frame(spark, zip(texts), "text string"))
    for row in messages_df.collect():
        assert "".join(row.blocks) == re.sub(r"\r\n?", "\n", row.text)
        passages = [
            (level, passage_hash % 2**64, n_chars)
            for _, level, passage_hash, n_chars in row.passages
        ]
        assert passages == reference_passages("".join(row.blocks))
