from pyspark.sql import functions as F

from churnwise.llm.quotes import conversations

# Mails made up for the tests.
MAILS = [
    (1, "Shall we meet on Monday?\n\nBring the plans."),
    (2, "> Shall we meet\n> on   monday?\n>\n> Bring the plans.\nYes, at noon."),
    (3, "> > Shall we meet on Monday?\n> Yes, at noon.\nFine by me."),
    (4, ">> Yes, at noon.\n> Fine by me.\nMe too."),
    (5, "> Bring the plans.\nWhich plans?"),
    (6, "> Nobody wrote this.\nA new start."),
    (7, None), (8, ""), (None, "lost"), (2, "> Shall we meet\n> on   monday?\n>\n> Bring the plans.\nYes, at noon."),
    (9, ">>> Bring the plans.\n>> Never written.\nOnly a deep quote is known."),
]


def test_replies_find_their_messages(spark):
    mails = spark.createDataFrame(MAILS, "message_id long, text string").withColumn("depth", F.lit("clash"))
    got = {r.message_id: r for r in conversations(mails).collect()}
    assert {i: r.reply_to for i, r in got.items()} == {1: None, 2: 1, 3: 2, 4: 3, 5: 1, 6: None, 7: None, 8: None, 9: 1}
    assert {i: r.depth for i, r in got.items()} == {1: 0, 2: 1, 3: 2, 4: 3, 5: 1, 6: 0, 7: 0, 8: 0, 9: 1}
    assert [i for i, r in sorted(got.items(), key=lambda x: (x[1].conversation_id, x[1].position))] == [1, 2, 5, 9, 3, 4, 6, 7, 8]
    assert got[2].text == "Yes, at noon." and got[1].text == MAILS[0][1] and got[7].text == ""
    assert conversations(mails.limit(0)).count() == 0


def test_long_thread(spark):
    mails = [(i, f"> message {i - 1}\nmessage {i}") for i in range(200)]
    got = conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert all(r.conversation_id == 0 and r.depth == r.message_id == r.position - 1 for r in got)


def test_repeated_passages_stay_in_their_threads(spark):
    # Mails made up for the tests: ten threads with the same thanks, interleaved, then one after another.
    mails, expected = [], {}
    for k in range(10):
        mails += [(k, f"Question {k}?"), (100 + k, f"> Question {k}?\nThank you."), (200 + k, f"> Thank you.\n>> Question {k}?\nWelcome.\n\nBye."),
                  (300 + k, f"> Welcome.\n>\n> Bye.\n>> Thank you.\n>>> Question {k}?\nDone.")]
        expected |= {k: None, 100 + k: k, 200 + k: 100 + k, 300 + k: 200 + k}
        mails += [(1000 + 3 * k, "Hello."), (1001 + 3 * k, "> Hello.\nHello."), (1002 + 3 * k, "> Hello.\n>> Hello.\nAgain.")]
        expected |= {1000 + 3 * k: None, 1001 + 3 * k: 1000 + 3 * k, 1002 + 3 * k: 1001 + 3 * k}
    got = conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == expected
    assert len({r.conversation_id for r in got}) == 20
