"""Chat transcripts as plain text, parsed into turns with roles.

A hidden Markov model runs over the lines of a transcript. Its states say whose
turn a line belongs to and whether the line opens that turn; what it observes
is the speaker marker at the line's start ("Q:", "[bot]", "me >"), the line's
length, how it ends and whether a blank line comes before. Viterbi decoding
finds the most likely roles even where markers are missing, odd or misleading.
The turns are then rendered in one canonical format.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.text import documents

MARKER = re.compile(r"\s*[\[<(*]{0,2}([^\W\d_][\w .]{0,18}?)[\])*]{0,2}\s?[:>\]|-]+\s+")
MOST_MARKERS = 2_000


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: ``first`` and ``then`` of states, ``seen`` of (observation, value) by state."""

    roles: tuple[str, ...]
    first: np.ndarray
    then: np.ndarray
    seen: dict[tuple[int, str], np.ndarray]
    unseen: np.ndarray
    markers: frozenset[str]


def observe(line: str, before: str | None) -> tuple[str, ...]:
    marker = MARKER.match(line)
    return (marker[1].lower() if marker else "", str(min(9, int(math.log2(len(line) + 1)))),
            line.rstrip()[-1:] if line.rstrip()[-1:] in "?.!:,;" else "-",
            "start" if before is None else "blank" if not before.strip() else "text")


def fit_roles(labelled: DataFrame, lines: str = "lines") -> RoleModel:
    """Count states, their sequence and their observations over all labelled transcripts.

    ``lines`` is an array of (line, role, opens), in order. Lines with a null
    role are skipped. Each task sends sums, and the driver receives one row per
    state pair and per observed value, of which only the ``MOST_MARKERS`` most
    frequent markers are kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: Counter = Counter()
            for rows in batch.column("lines").to_pylist():
                state, before = "", None
                for row in rows or []:
                    line = row["line"] or ""
                    if row["role"] is not None:
                        own = row["role"] + ("/opens" if row["opens"] else "/goes on")
                        sums["then", 0, state, own] += 1
                        for i, value in enumerate(observe(line, before)):
                            sums["seen", i, value, own] += 1
                        state = own
                    before = line
            keys = list(zip(*sums)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.string()),
                 pa.array(keys[3], pa.string()), pa.array(sums.values(), pa.int64())], names=["kind", "place", "value", "state", "n"])

    sums = (labelled.select(F.col(lines).alias("lines"))
            .mapInArrow(count, "kind string, place int, value string, state string, n long")
            .groupBy("kind", "place", "value", "state").agg(F.sum("n").alias("n")))
    states = len(sums.select("state").distinct().collect())
    known = sums.where("kind = 'then' or place > 0").collect()
    known += sums.where("kind = 'seen' and place = 0").orderBy(F.desc("n"), "value", "state").limit(MOST_MARKERS).collect()
    names = sorted({r["state"] for r in known})
    roles = tuple(sorted({n.rpartition("/")[0] for n in names}))
    names = [f"{role}/{part}" for role in roles for part in ("opens", "goes on")]
    at = {n: i for i, n in enumerate(names)}
    then, first = np.full((len(names),) * 2, 0.1), np.full(len(names), 0.1)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if b.endswith("/goes on") and a.rpartition("/")[0] != b.rpartition("/")[0]:
                then[i, j] = 1e-12  # a turn only goes on in its own role
    first[1::2] = 1e-12
    seen: dict[tuple[int, str], np.ndarray] = {}
    for r in known:
        if r["kind"] == "then" and r["value"] in at:
            then[at[r["value"]], at[r["state"]]] += r["n"]
        elif r["kind"] == "then":
            first[at[r["state"]]] += r["n"]
        else:
            seen.setdefault((r["place"], r["value"]), np.full(len(names), 0.1))[at[r["state"]]] += r["n"]
    total = then.sum(1) if states else np.zeros(0)
    scale = np.log(sum((v for (place, _), v in seen.items() if place == 1), np.ones(len(names))))
    return RoleModel(roles, np.log(first / max(first.sum(), 1e-12)) if states else first,
                     np.log(then / total[:, None]) if states else then,
                     {k: np.log(v) - scale for k, v in seen.items()}, np.log(0.1) - scale,
                     frozenset(v for place, v in seen if place == 0 and v))


def decode(lines: list[str], model: RoleModel) -> list[int]:
    """The most likely state of each line."""
    back, score = [], None
    for i, line in enumerate(lines):
        fit = sum(model.seen.get((k, v), model.unseen) for k, v in enumerate(observe(line, lines[i - 1] if i else None)))
        if score is None:
            score = model.first + fit
        else:
            paths = score[:, None] + model.then
            back.append(paths.argmax(0))
            score = paths.max(0) + fit
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn, without its speaker marker."""
    if not text.strip() or not model.roles:
        return []
    out: list[tuple[str, list[str]]] = []
    lines = text.split("\n")
    for line, state in zip(lines, decode(lines, model)):
        if state % 2 == 0 or not out:
            marker = MARKER.match(line)
            out.append((model.roles[state // 2], [line[marker.end():] if marker and marker[1].lower() in model.markers else line]))
        else:
            out[-1][1].append(line)
    return [(role, "\n".join(part).strip()) for role, part in out]


def render(parsed: list[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in parsed)


def format_transcripts(docs: DataFrame, model: RoleModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, turns, chat), one row per input row.

    ``turns`` is an array of (role, text) and ``chat`` their canonical
    rendering. Null and blank texts, and a model without roles, give no turns.
    """
    texts = documents(docs, doc_id, text)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [turns(t, shared.value) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[{"role": r, "text": t} for r, t in p] for p in parsed], turn),
                 pa.array(map(render, parsed), pa.string())], names=["doc_id", "turns", "chat"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(parse, f"doc_id {kind}, turns array<struct<role: string, text: string>>, chat string")
