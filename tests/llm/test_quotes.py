"""Replies that quote a part of a message; all messages are made up for the tests."""

from gridledger.llm.quotes import link_quotes


def replies(spark, rows):
    found = link_quotes(spark.createDataFrame(rows, "conv_id long, turn int, text string")).collect()
    return {r.turn: (r.own_text, r.reply_to, r.thread, r.depth) for r in found}


def test_parts_of_a_message_are_found(spark):
    first = "The pump is loud. It began on\nMonday after the storm.\n\nCan you send someone?"
    rows = [(1, 0, first), (1, 1, "Which pump? There are two."),
            (1, 2, "> Can you send someone?\nYes, today."),  # a paragraph
            (1, 3, "> It began on Monday\n> after the storm.\nSo did mine."),  # a sentence, wrapped anew
            (1, 4, "> Which pump?\nThe left one.\n> There are two.\nI see only one."),  # answers between quotes
            (1, 5, "> Yes, today.\n> Something else.\nThanks.")]
    assert {k: v[1:] for k, v in replies(spark, rows).items()} == {
        0: (None, 0, 0), 1: (None, 1, 0), 2: (0, 0, 1), 3: (0, 0, 1), 4: (1, 1, 1), 5: (2, 0, 2)}


def test_most_of_the_quote_decides(spark):
    rows = [(1, 0, "Yes."), (1, 1, "Yes. The door has been open since noon."), (1, 2, "> Yes. The door has been open since noon.\nOh.")]
    assert replies(spark, rows)[2] == ("Oh.", 1, 1, 1)


def test_deep_quotes_are_found(spark):
    rows = [(1, 0, "Hello there"), (1, 1, "> " * 12 + "Hello there\n> not known\nFine")]
    assert replies(spark, rows)[1] == ("Fine", 0, 0, 1)
