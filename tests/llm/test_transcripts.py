"""Transcript parsing: roles recovered on held-out transcripts, and odd input."""

import random

from shopsight.llm.transcripts import fit_roles, format_transcripts, render

STYLES = [("User: ", "Assistant: "), ("Q: ", "A: "), ("[me] - ", "[bot] - ")]


def made_up(seed):
    """An invented chat: its turns, its labelled lines and its plain text."""
    draw = random.Random(seed)
    style, turns, lines = draw.choice(STYLES), [], []
    for i in range(draw.randint(2, 8)):
        role = ("user", "assistant")[i % 2]
        part = [" ".join(draw.choices(["apples", "how", "blue", "are", "so"], k=draw.randint(3, 8) if i % 2 == 0 else 25)) + "?."[i % 2]
                for _ in range(1 + i % 2 * draw.randint(0, 2))]
        turns.append((role, "\n".join(part)))
        marker = style[i % 2] if draw.random() < 0.9 else ""
        lines += [(marker * (k == 0) + line, role, k == 0) for k, line in enumerate(part)]
    return turns, lines, "\n".join(x[0] for x in lines)


def test_roles_and_rendering(spark):
    chats = [made_up(i) for i in range(400)]
    labelled = spark.createDataFrame([(lines,) for _, lines, _ in chats[:300]],
                                     "lines array<struct<line: string, role: string, opens: boolean>>")
    model = fit_roles(labelled)
    assert model.roles == ("assistant", "user")
    docs = spark.createDataFrame([(i, text, "x") for i, (_, _, text) in enumerate(chats)], "doc_id long, text string, turns string")
    got = {r.doc_id: r for r in format_transcripts(docs, model).collect()}
    right = sum([tuple(t) for t in got[i].turns] == chats[i][0] for i in range(300, 400))
    assert right >= 95
    i = next(i for i in range(400) if [tuple(t) for t in got[i].turns] == chats[i][0])
    assert got[i].chat == render(chats[i][0]) and got[i].chat.startswith("<|user|>\n")

    odd = spark.createDataFrame([(1, None), (2, ""), (2, " \n "), (None, "no marker"), (4, "Q: how are?\nA: so.\n" * 10_000)], "doc_id long, text string")
    rows = format_transcripts(odd, model).collect()
    assert len(rows) == 5 and [len(r.turns) for r in rows[:3]] == [0, 0, 0]
    assert len(rows[3].turns) == 1 and len(rows[4].turns) > 10_000


def test_nothing_learned(spark):
    none = spark.createDataFrame([(None,), ([(None, None, None)],)], "lines array<struct<line: string, role: string, opens: boolean>>")
    docs = spark.createDataFrame([(1, "User: a")], "doc_id long, text string")
    assert format_transcripts(docs, fit_roles(none)).first().chat == ""
    assert format_transcripts(docs.limit(0), fit_roles(none.limit(0))).count() == 0
