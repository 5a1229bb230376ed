"""Tests for quotation linking and reply ordering. All chat turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from accordant.llm.quotations import as_transcripts, link_quotations
from accordant.llm.reply_order import compute_reply_order
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, create_df

THREAD = [
    "Shall we meet on Friday? I can bring the projector.\nAlso, who has the key?",
    "On Monday, Kim wrote:\n> Shall we meet on\n> FRIDAY?\n\nFriday suits me well.",
    "> also,  who has the key\r\nThe caretaker has it.\r\n> Nobody ever said this.\r\nAsk at the gate.",
    "> > Shall we meet on Friday?\n>Friday suits me well.\nThen it is settled.",
    "Try this:\n```\n>>> Friday suits me well.\n```\nand note that 2 > 1.",
    "> A quote from somewhere else entirely.",
]


def create_messages_df(spark, rows):
    messages_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    return messages_df.withColumns(
        {
            name: F.lit(name)
            for name in ("message", "position", "level", "lines", "depth")
        }
    )


def test_links_and_strips_quotes_and_orders_replies_after_parents(either_spark):
    rows = [(1, 10 * index, "user", text) for index, text in enumerate(THREAD)] + [
        (2, 0, "user", THREAD[3])
    ]
    linked_df = link_quotations(create_messages_df(either_spark, rows)).checkpoint()
    expected = [
        (1, 0, 0, THREAD[0], None, 0, []),
        (1, 1, 10, "Friday suits me well.", 0, 1, [(1, 0)]),
        (1, 2, 30, "Then it is settled.", 10, 2, [(1, 10), (2, 0)]),
        (1, 3, 40, THREAD[4], 30, 3, []),
        (1, 4, 50, "", 40, 4, []),
        (1, 5, 20, "The caretaker has it.\r\nAsk at the gate.", 0, 1, [(1, 0)]),
        (2, 0, 0, "Then it is settled.", None, 0, []),
    ]
    assert_same_rows(linked_df.drop("role").collect(), expected)
    messages = [("user", row[3]) for row in expected]
    assert_same_rows(
        as_transcripts(linked_df, 4).collect(),
        [(1, 0, messages[:4]), (1, 1, messages[4:6]), (2, 0, messages[6:])],
    )


def test_edge_case_messages_have_well_defined_positions(spark):
    long_text = generate_text(random.Random(0), 20_000)
    edge_case_rows = [
        (1, turn, None, text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_rows = [
        (None, None, "user", long_text),
        (None, 1, "user", "ok"),
        (None, 2, "user", f"> {long_text}\nToo long."),
    ]
    tied_rows = [(3, 0, "user", "left"), (3, 0, "user", "right")]
    linked_df = link_quotations(
        create_messages_df(
            spark, edge_case_rows + edge_case_rows + null_id_rows + tied_rows
        )
    ).checkpoint()
    assert_same_rows(
        linked_df.filter("conv_id = 1").select("conv_id", "position", "role", "text"),
        edge_case_rows,
    )
    expected = [(0, None, long_text, 0), (1, 1, "ok", 1), (2, 2, "Too long.", 1)]
    assert_same_rows(
        linked_df.filter("conv_id IS NULL").select("position", "turn", "text", "depth"),
        expected,
    )
    assert_same_rows(linked_df.filter("conv_id = 3").select("position"), [(0,), (1,)])


def test_quotes_of_repeated_passage_link_to_first_occurrence(spark):
    rows = [
        (1, turn, "user", "> Thanks for the help!\nThanks for the help!")
        for turn in range(30)
    ]
    linked_df = link_quotations(create_messages_df(spark, rows)).select(
        "turn", "position", "reply_to"
    )
    assert_same_rows(
        linked_df, [(turn, turn, 0 if turn else None) for turn in range(30)]
    )


def test_reply_order_matches_depth_first_traversal(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 3, 7, 20, 250]):
        replies = defaultdict(list)
        for message_id in range(1, size + 1):
            parent_id = rng.choice(
                [
                    message_id - 1,
                    message_id - 1,
                    rng.randrange(message_id),
                    min(1, message_id - 1),
                ]
            )
            replies[parent_id].append(message_id)
            rows.append((conv_id, message_id, parent_id))
        stack = [(message_id, 0) for message_id in replies[0]]
        for position in range(size):
            message_id, depth = stack.pop(0)
            expected.append((conv_id, message_id, position, depth))
            stack[:0] = [(reply_id, depth + 1) for reply_id in replies[message_id]]
    assert_same_rows(
        compute_reply_order(
            create_df(spark, "conversation long, number long, parent long", rows)
        ),
        expected,
    )
