"""Which message is answered when quotes come from several conversations; all messages are made up for the test."""

from clickpath.llm import quotes

ROWS = [(1, 0, "a", "Own line"), (1, 1, "b", "> Own line\n> A far line that is long enough to be one\n> Another far line that is long enough to be two\nYes."), (2, 0, "c", "A far line that is long enough to be one\nAnother far line that is long enough to be two")]


def _parent(frame):
    return next((r["parent_conv"], r["parent_turn"]) for r in quotes.reply_threads(frame).collect() if (r["conv_id"], r["turn"]) == (1, 1))


def test_a_later_conversation_takes_no_votes(spark):
    assert _parent(spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string")) == (1, 0)


def test_times_tell_which_conversation_is_earlier(spark):
    timed = [(*r, 10 if r[0] == 2 else 20 + r[1]) for r in ROWS]
    assert _parent(spark.createDataFrame(timed, "conv_id long, turn int, role string, text string, time long")) == (2, 0)
