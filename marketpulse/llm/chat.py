"""Repair of chat roles at minimum cost, and rendering in a chat template.

A legal conversation has at most one system turn at its start, then user and
assistant turns in alternation, and ends with the assistant. Recorded turns
break this rule in many ways. Each turn can be kept, given another role, or
merged into the turn before it, and an empty turn can be put before it; dynamic
programming over the states of the legal order finds the cheapest repair.

A conversation of any length is split over tasks: a task describes its part of
it by the cheapest cost from each state to each other one, these small tables
are chained, and then every task repairs its part between known states.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

#: States: before the first turn, or the role of the last turn.
STATES = ("start", "system", "user", "assistant")
#: Roles that may follow each state.
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
INSERT, MERGE_SAME, MERGE_OTHER, RELABEL, NAME_UNKNOWN = 2.0, 1.0, 5.0, 3.0, 1.0
NEVER = 1e18

Move = tuple[int, float, str, tuple[str, ...], str]


def moves(role: str | None, state: int) -> list[Move]:
    """What a turn can become after a state: the next state, cost, action, roles of empty turns before it, and role."""
    found: list[Move] = []
    last = STATES[state]
    if state:
        found.append((state, MERGE_SAME if role == last else MERGE_OTHER, "merge", (), last))
    ways = [((), last), *(((one,), one) for one in FOLLOWS[last])]
    for before, reached in ways:
        for new in FOLLOWS[reached]:
            cost = 0.0 if new == role else RELABEL if role in STATES[1:] else NAME_UNKNOWN
            action = "keep" if new == role else "relabel"
            found.append((STATES.index(new), cost + INSERT * len(before), action, before, new))
    return found


MOVES = {role: [moves(role, s) for s in range(len(STATES))] for role in (*STATES[1:], None)}
#: Cost of ending in each state: an empty assistant turn follows a user turn; after a system turn two are needed.
ENDING = np.array([NEVER, 2 * INSERT, INSERT, 0.0])


def _step(costs: np.ndarray, role: str | None) -> tuple[np.ndarray, list[tuple[int, Move] | None]]:
    """Cheapest cost of each state after a turn, and the state and move that lead there."""
    after, ways = np.full(len(STATES), NEVER), [None] * len(STATES)
    for state, cost in enumerate(costs):
        if cost < NEVER:
            for move in MOVES[role][state]:
                if cost + move[1] < after[move[0]]:
                    after[move[0]], ways[move[0]] = cost + move[1], (state, move)
    return after, ways


def _known(role: object) -> str | None:
    return role if role in STATES[1:] else None


def passage(roles: list[str | None]) -> np.ndarray:
    """Cheapest cost through a run of turns, from each state to each other one."""
    table = np.full((len(STATES),) * 2, NEVER)
    np.fill_diagonal(table, 0)
    for role in roles:
        table = np.array([_step(row, role)[0] for row in table])
    return table


def repair(roles: list[str | None], start: int = 0, end: int | None = None) -> list[Move]:
    """The cheapest moves from a state to another one, or to a legal end."""
    costs, steps = np.where(np.arange(len(STATES)) == start, 0.0, NEVER), []
    for role in roles:
        costs, ways = _step(costs, role)
        steps.append(ways)
    state = int(np.argmin(costs + ENDING)) if end is None else end
    chosen = []
    for ways in reversed(steps):
        state, move = ways[state]
        chosen.append(move)
    return chosen[::-1]


def _turn(role: str, text: str = "") -> str:
    return f"<|{role}|>\n{text}"


def _passages(rows: pd.DataFrame) -> pd.DataFrame:
    """The first and the last conversation of a part, which other parts may share."""
    rows = rows.sort_values("place")
    shown = []
    groups = rows.groupby("conversation", sort=False, dropna=False)["role"]
    keys = list(dict.fromkeys((rows["conversation"].iloc[0], rows["conversation"].iloc[-1])))
    for key in keys:
        shown.append((rows["part"].iloc[0], key, passage([_known(r) for r in groups.get_group(key)]).ravel().tolist()))
    return pd.DataFrame(shown, columns=["part", "conversation", "costs"])


def _borders(tables: list) -> dict[tuple[int, str], tuple[int, int | None, bool]]:
    """For each part of a conversation in several parts: the states it begins and ends in, and whether it is the last."""
    runs: dict[str, list] = {}
    for r in sorted(tables, key=lambda r: r.part):
        runs.setdefault(r.conversation, []).append((r.part, np.array(r.costs).reshape(len(STATES), -1)))
    borders = {}
    for key, parts in runs.items():
        costs, ways = np.where(np.arange(len(STATES)) == 0, 0.0, NEVER), []
        for _, table in parts:
            through = costs[:, None] + table
            ways.append(through.argmin(axis=0))
            costs = through.min(axis=0)
        state = int(np.argmin(costs + ENDING))
        for k in range(len(parts) - 1, -1, -1):
            before = int(ways[k][state])
            borders[parts[k][0], key] = (before, state, k == len(parts) - 1)
            state = before
    return borders


def _repaired(borders: dict):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows, shown = rows.sort_values("place"), []
        part = rows["part"].iloc[0]
        for key, own in rows.groupby("conversation", sort=False):
            start, end, last = borders.get((part, key), (0, None, True))
            chosen = repair([_known(r) for r in own["role"]], start, end)
            for i, (turn, move) in enumerate(zip(own.itertuples(), chosen)):
                state, _, action, before, role = move
                text = turn.text or ""
                piece = f"\n{text}" if action == "merge" else "".join(
                    ("<|end|>\n" if k or i or start else "") + _turn(r, text if k == len(before) else "")
                    for k, r in enumerate((*before, role)))
                if last and i == len(own) - 1:
                    missing = {"system": ("user", "assistant"), "user": ("assistant",)}.get(STATES[state], ())
                    piece += "<|end|>\n" + "".join(_turn(r) + "<|end|>\n" for r in missing)
                shown.append((turn.conv_id, turn.turn, part, turn.place, turn.role, action, role, len(before), piece))
        return pd.DataFrame(shown, columns=["conv_id", "turn", "part", "place", "role", "action", "new_role", "inserted", "rendered"])
    return run


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per recorded turn: what became of it, and its piece of the rendered conversation.

    The pieces of a conversation in the order of ``part`` and ``place`` are its
    whole rendered text; merged turns and empty turns are in the piece of the
    turn they belong to. Needs conv_id, turn, role and text. Turns come in the
    order of ``turn``, nulls first; role and text break ties, so repeated rows
    stay as they are. Roles other than system, user and assistant, and null,
    are named by the repair. Null texts are empty. Turns with a null conv_id are
    one conversation.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", "role", "text").repartitionByRange("conv_id", "turn", "role", "text").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    rows = staged(rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
                              F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation")), "turns")
    # Two small tables a part reach the driver.
    tables = rows.groupBy("part").applyInPandas(_passages, "part int, conversation string, costs array<double>").collect()
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.groupBy("part").applyInPandas(
        _repaired(_borders(tables)),
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, part int, place long, role string, action string, new_role string, "
        "inserted int, rendered string")
