"""Recover who speaks in plain-text transcripts, and render them as chats."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ROLES = ("system", "user", "assistant")
#: Names that transcripts use for each role, before a colon or in brackets.
NAMES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
}
_MARKER = re.compile(r"^[ \t>*#\[(]*(" + "|".join(n for r in ROLES for n in NAMES[r]) + r")[ \t*\])]*[:>\]][*]*[ \t]*", re.IGNORECASE)
_ROLE_OF = {n: i for i, r in enumerate(ROLES) for n in NAMES[r]}
_LENGTHS = (0, 20, 60, 120, 240, 480)
STEP_LINES = 200_000  # lines that are decoded in step, each text's counted as the longest one's
N_STATES = 2 * len(ROLES)  # a role's first line, then its further lines
_TABLES = {"start": (1, N_STATES), "step": (N_STATES, N_STATES), "marker": (N_STATES, len(ROLES) + 1), "length": (N_STATES, len(_LENGTHS) + 1), "gap": (N_STATES, 2)}


def _features(lines: list[str]) -> np.ndarray:
    """For each line: role of its speaker marker (or none), length class, and if a blank line precedes it."""
    marker = [_ROLE_OF[m[1].lower()] if (m := _MARKER.match(line)) else len(ROLES) for line in lines]
    length = np.searchsorted(_LENGTHS, [len(line) for line in lines])
    gap = [i > 0 and not lines[i - 1].strip() for i in range(len(lines))]
    return np.stack([marker, length, np.array(gap, int)], axis=1)


def _counter() -> Callable[..., Column]:
    @arrow_udf("array<long>")
    def count(text: pa.Array, roles: pa.Array, lines: pa.Array) -> pa.Array:
        """Flattened counts of the model's tables in each transcript."""
        out = []
        for t, speakers, sizes in zip(text.to_pylist(), roles.to_pylist(), lines.to_pylist(), strict=True):
            found = {k: np.zeros(shape, np.int64) for k, shape in _TABLES.items()}
            state = [2 * ROLES.index(r) + (i > 0) for r, n in zip(speakers or [], sizes or [], strict=True) if r in ROLES for i in range(n)]
            seen = _features((t or "").split("\n"))
            if state and len(state) == len(seen):
                found["start"][0, state[0]] += 1
                np.add.at(found["step"], (state[:-1], state[1:]), 1)
                for i, k in enumerate(("marker", "length", "gap")):
                    np.add.at(found[k], (state, seen[:, i]), 1)
            out.append(np.concatenate([found[k].ravel() for k in _TABLES]))
        return pa.array(out, pa.list_(pa.int64()))

    return count


def fit_roles(transcripts: DataFrame, text: str = "text", roles: str = "roles", lines: str = "lines") -> dict[str, np.ndarray]:
    """Log probabilities of the hidden Markov model, from transcripts with known speakers.

    ``roles`` is an array with the role of each turn, ``lines`` one with its number of lines.
    Transcripts with unknown roles, or whose turns don't add up to their lines, are left
    out. Counts are summed by Spark; only the tables of the model reach the driver.
    Every event counts once more than seen, so nothing is impossible.
    """
    counted = transcripts.select(F.posexplode(_counter()(F.col(text), F.col(roles), F.col(lines))).alias("at", "n"))
    seen = np.ones(sum(a * b for a, b in _TABLES.values()))
    for r in counted.groupBy("at").agg(F.sum("n").alias("n")).collect():
        seen[r["at"]] += r["n"]
    model, at = {}, 0
    for name, shape in _TABLES.items():
        table = seen[at : at + shape[0] * shape[1]].reshape(shape)
        model[name], at = np.log(table / table.sum(axis=1, keepdims=True)), at + table.size
    for role in range(len(ROLES)):  # a role's further lines follow only its own
        for other in range(N_STATES):
            if other // 2 != role:
                model["step"][other, 2 * role + 1] = -np.inf
        model["start"][0, 2 * role + 1] = -np.inf
    return model


def _best_states(model: dict[str, np.ndarray], texts: list[np.ndarray]) -> list[np.ndarray]:
    """Viterbi: the likeliest states of each text's lines, for many texts in step."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    size = np.array([len(texts[i]) for i in order])
    longest = size[0] if len(size) else 0
    seen = np.zeros((len(texts), longest, 3), int)
    for row, i in enumerate(order):
        seen[row, : size[row]] = texts[i]
    shown = sum(model[k].T[seen[:, :, i]] for i, k in enumerate(("marker", "length", "gap")))
    came = np.zeros((longest, len(texts), N_STATES), np.int8)
    chance = shown[:, 0] + model["start"]
    for line in range(1, longest):
        going = int(np.searchsorted(-size, -line))
        paths = chance[:going, :, None] + model["step"]
        came[line, :going] = paths.argmax(axis=1)
        chance[:going] = paths.max(axis=1) + shown[:going, line]
    states = np.zeros((len(texts), longest), np.int8)
    now, rows = chance.argmax(axis=1), np.arange(len(texts))
    for line in range(longest - 1, -1, -1):
        inside = size > line
        states[inside, line] = now[inside]
        now = np.where(inside, came[line, rows, now], now)
    out = [np.zeros(0, np.int8)] * len(texts)
    for row, i in enumerate(order):
        out[i] = states[row, : size[row]]
    return out


def _in_step(sizes: list[int]) -> list[list[int]]:
    """Put texts of similar length together, so that no long one makes room for many short ones."""
    groups: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if not groups or (len(groups[-1]) + 1) * sizes[groups[-1][0]] > STEP_LINES:
            groups.append([])
        groups[-1].append(i)
    return groups


def _parser(model: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    @arrow_udf("array<struct<role:string,text:string>>")
    def parse(text: pa.Array) -> pa.Array:
        lines, turns = [t.split("\n") if t else [] for t in text.to_pylist()], []
        filled = [i for i, own in enumerate(lines) if own]
        states = {}
        for group in _in_step([len(lines[i]) for i in filled]):
            mine = [filled[i] for i in group]
            states |= zip(mine, _best_states(model, [_features(lines[i]) for i in mine]), strict=True)
        for i, own in enumerate(lines):
            found: list[dict[str, str]] = []
            for line, state in zip(own, states.get(i, ()), strict=True):
                if state % 2 == 0:
                    found.append({"role": ROLES[state // 2], "text": _MARKER.sub("", line)})
                else:
                    found[-1]["text"] += "\n" + line
            turns.append([t | {"text": t["text"].strip()} for t in found])
        return pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return parse


def format_chats(transcripts: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``turns`` (role and text of each) and ``chat``, their canonical rendering.

    The model weighs speaker markers, line lengths and blank lines along the whole
    transcript, so turns without a marker, or with a marker inside quoted text, can still
    go to the right speaker. A turn's own marker is taken off. ``chat`` puts
    ``<|role|>`` on a line before each turn and ``<|end|>`` on one after it. ``<|`` inside a turn
    becomes ``<\\|``, so no text can end its turn or open another.

    Null and empty texts have no turns and an empty ``chat``. Repeated rows get equal
    results. An empty table gives an empty one. Input columns named like the added ones
    are replaced.
    """
    line = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), F.replace(t["text"], F.lit("<|"), F.lit("<\\|")), F.lit("\n<|end|>\n"))
    return transcripts.withColumn("turns", _parser(model)(F.col(text))).withColumn("chat", F.array_join(F.transform("turns", line), ""))
