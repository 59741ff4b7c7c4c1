"""Which quoted lines are linked and which stay; all messages are made up for the test."""

import random
import re

from clickpath.llm import quotes

SCHEMA = "conv_id long, turn int, role string, text string"


def test_lines_without_a_known_writer_stay(spark):
    long = "The quarterly figures for the northern region are still missing."
    rows = [(1, 0, "a", f"Thanks!\n{long}"), (2, 0, "b", "> Thanks!\nFor what?"), (3, 0, "c", f"> {long}\n>\nI will send them."),
            (4, 0, "d", ">>> print('x')\n> a note to myself\nDone."), (5, 0, "e", "First short line\nand the second short line"),
            (6, 0, "f", "> First short line\n> and the second short line\nBoth known.")]
    got = {r["conv_id"]: (r["text"], r["parent_conv"]) for r in quotes.reply_threads(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (rows[0][3], None), 2: (rows[1][3], None), 3: ("I will send them.", 1), 4: (rows[3][3], None), 5: (rows[4][3], None), 6: ("Both known.", 5)}


def _replies(rows):
    """Parent and remaining text of each message, found message by message."""
    marks, norm = re.compile(r"^(?:[ \t]*>)+"), lambda line: " ".join(re.findall(r"[a-z0-9]+", line.lower()))
    parsed = {}
    for conv, turn, _, text in rows:
        lines = [((m[0].count(">") if (m := marks.match(line)) else 0), norm(marks.sub("", line))) for line in text.split("\n")]
        found = [(i, 1, level, words) for i, (level, words) in enumerate(lines)]
        found += [(i, 2, a[0], f"{a[1]}\n{b[1]}") for i, (a, b) in enumerate(zip(lines, lines[1:])) if a[0] == b[0]]
        parsed[conv, turn] = found
    result = {}
    for conv, turn, _, text in rows:
        votes, gone = {}, set()
        for place, used, level, words in parsed[conv, turn]:
            if not level:
                continue
            has = lambda key: any(lv == 0 and w == words for _, _, lv, w in parsed[key])
            source = max((k for k in parsed if k[0] == conv and k[1] < turn and has(k)), default=None)
            if source is None and len(words.split()) >= quotes.LONG_PASSAGE:
                source = min((k for k in parsed if has(k)), default=None)
                source = source if source and source[0] < conv else None
            if source:
                gone |= set(range(place, place + used))
                votes[source] = votes.get(source, 0) + (level == 1)
        best = max(((n, k[1], k[0]) for k, n in votes.items() if n), default=None)
        left = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        result[conv, turn] = (best and (best[2], best[1]), left.strip(" "))
    return result


def test_replies_equal_a_plain_search(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 5, 9]))) for _ in range(14)]
    rows = [(c, t, "r", "\n".join(rng.choice(["", "", "> ", "> > "]) + rng.choice(lines) for _ in range(rng.randint(1, 5)))) for c in range(12) for t in range(5)]
    got = quotes.reply_threads(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(r["conv_id"], r["turn"]): (r["parent_conv"] is not None and (r["parent_conv"], r["parent_turn"]) or None, r["text"]) for r in got}
    assert found == _replies(rows)
