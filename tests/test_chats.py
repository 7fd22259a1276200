"""Tests for chat log processing. All messages and tool calls are synthetic."""

from collections import Counter
from pathlib import Path
from strataloom.plans import conversations
from strataloom.sources.tables import StoredTable
from tests.support import to_multiset, table

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, app string, speaker string, content string"
)


def make_chat_rows(conv_id, app, *contents, speaker="bot"):
    return [
        (conv_id, 2 * turn, app, speaker, content)
        for turn, content in enumerate(contents)
    ]


def test_first_message_app_determines_termination_rule(spark, folder):
    messages = [
        *make_chat_rows(1, "news", "xTERMINATEx", "late"),
        *make_chat_rows(2, "news", "a", None, "terminate", "TERMINATE", "late"),
        *make_chat_rows(3, "news", "a", "b", "c", "d", "TERMINATE"),
        *make_chat_rows(4, "code", "TERMINATE"),
        (4, 9, "news", "bot", "TERMINATE"),
        *make_chat_rows(5, "graph", "a"),
        (5, 9, "news", "bot", "b"),
        *make_chat_rows(6, "code", "a\n", "STOP"),
    ]
    footer = "\nNews Session completed with "
    assert to_multiset(
        conversations.store_transcripts(
            table(spark, MESSAGES_SCHEMA, messages[::-1] + messages), folder
        )
    ) == Counter(
        [
            (1, "news", "token", 1, 1, f"bot: xTERMINATEx{footer}token"),
            (
                2,
                "news",
                "token",
                4,
                1,
                f"bot: a\nbot: \nbot: terminate\nbot: TERMINATE{footer}token",
            ),
            (3, "news", "limit", 4, 1, f"bot: a\nbot: b\nbot: c\nbot: d{footer}limit"),
            (4, "code", "open", 2, 0, "bot : TERMINATE\nbot : TERMINATE"),
            (6, "code", "token", 2, 0, "bot : a\n\nbot : STOP\nStop Reason : token"),
        ]
    )
    assert {path.name for path in Path(folder).rglob("app=*")} == {
        "app=code",
        "app=news",
    }


def test_reports_speakers_without_a_role(spark, folder):
    messages = [
        (1, 0, "code", "user_2", None),
        (1, 1, "code", "User", "x"),
        (2, 0, "news", "user", "x"),
    ] * 2
    labelled_df = conversations.label_messages(
        table(spark, MESSAGES_SCHEMA, messages), folder
    )
    assert to_multiset(labelled_df, "chat_role", "line") == Counter(
        [("user", "user_2 : ")]
    )
    assert to_multiset(
        StoredTable(spark, f"{folder}/unknown_speakers").read()
    ) == Counter([("code", "User", 1)])
