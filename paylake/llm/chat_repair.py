"""Repair the order of roles in conversations and render them as training text.

A conversation may start with a system turn, then user and assistant take
turns, and the assistant speaks last. Where a conversation breaks this rule,
the cheapest repair is chosen from merging a turn into the one before it,
giving it another role, and inserting an empty turn.

The search is a shortest path through the states of the rule. It is done for
chunks of ``CHUNK_TURNS`` turn numbers at once, from every state to every
state. The chunks' cost tables are then chained to find the states between
them, and each chunk is rendered on its own, so that a conversation of any
length spreads over tasks.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_TURNS = 256
MERGE, INSERT, RELABEL, RELABEL_UNKNOWN = 1.0, 2.0, 2.5, 0.5

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

Step = tuple[float, tuple[int, ...], bool]  # cost, roles of empty turns before it, whether it merges


def _steps(role: str | None) -> dict[tuple[int, int], Step]:
    """The cheapest way from each state to each state that takes one turn of ``role``."""
    own = ROLES.get((role or "").strip().lower())
    steps: dict[tuple[int, int], Step] = {}
    for state in STATES:
        ways: list[tuple[int, Step]] = []
        gaps = [(state, ())] + [(gap, (gap,)) for gap in NEXT[state]]
        for at, empty in gaps:
            for role_now in NEXT[at]:
                relabel = 0.0 if role_now == own else RELABEL_UNKNOWN if own is None else RELABEL
                ways.append((role_now, (relabel + INSERT * len(empty), empty, False)))
        if state != START:
            relabel = 0.0 if state == own else RELABEL_UNKNOWN if own is None else RELABEL
            ways.append((state, (MERGE + relabel, (), True)))
        for to, way in ways:
            if (state, to) not in steps or way < steps[state, to]:
                steps[state, to] = way
    return steps


_KNOWN = {role: _steps(role) for role in (*ROLES, None)}


def _table(role: str | None) -> dict[tuple[int, int], Step]:
    name = (role or "").strip().lower()
    return _KNOWN[name if name in ROLES else None]


def path_costs(roles: list[str | None], start: int) -> list[list[float]]:
    """Lowest cost to be in each state after each turn, beginning in ``start``."""
    costs = [[0.0 if state == start else math.inf for state in STATES]]
    for role in roles:
        now = [math.inf] * len(STATES)
        for (a, b), (cost, _, _) in _table(role).items():
            now[b] = min(now[b], costs[-1][a] + cost)
        costs.append(now)
    return costs


def best_steps(roles: list[str | None], start: int, end: int) -> list[tuple[int, Step]]:
    """The repaired role of each turn and how it is reached."""
    costs, state, found = path_costs(roles, start), end, []
    for i in range(len(roles) - 1, -1, -1):
        ways = ((costs[i][a] + step[0], a, step) for (a, b), step in _table(roles[i]).items() if b == state)
        _, before, step = min(ways)
        found.append((state, step))
        state = before
    return found[::-1]


def chain(tables: list[list[float]]) -> list[int]:
    """States before and after each chunk, given each chunk's costs from state to state."""
    size = len(STATES)
    costs = [[0.0, *[math.inf] * (size - 1)]]
    for table in tables:
        costs.append([min(costs[-1][a] + table[a * size + b] for a in STATES) for b in STATES])
    last = min((costs[-1][s] + (0.0 if s == ASSISTANT else INSERT * (1 + (s != USER))), s) for s in STATES)[1]
    states = [last]
    for i in range(len(tables) - 1, -1, -1):
        states.append(min((costs[i][a] + tables[i][a * size + states[-1]], a) for a in STATES)[1])
    return states[::-1]


def _quoted(text: str | None) -> str:
    """A turn's text, in which nothing reads like the marks between turns."""
    return (text or "").replace("<|", "< |")


def render(turns: list[dict], start: int, end: int, final: bool) -> tuple[str, int]:
    """A chunk's text and how many turns were changed or added.

    A turn's end is written by what follows it, since a later turn may still
    be merged into it.
    """
    out, repairs, open_ = [], 0, start != START
    steps = best_steps([turn["role"] for turn in turns], start, end)
    tail = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(end, ()) if final else ()
    for (role, (cost, empty, merged)), turn in zip(steps, turns):
        repairs += cost > 0
        if merged:
            out.append("\n" + _quoted(turn["text"]))
            continue
        for now, text in [*((r, "") for r in empty), (role, _quoted(turn["text"]))]:
            out.append("<|end|>\n" * open_ + f"<|{NAMES[now]}|>\n{text}")
            open_ = True
    for role in tail:
        out.append("<|end|>\n" * open_ + f"<|{NAMES[role]}|>\n")
        open_, repairs = True, repairs + 1
    return "".join(out) + "<|end|>\n" * final, repairs


def _costs(chunks: pa.Array) -> pa.Array:
    made = [[x for start in STATES for x in path_costs(roles, start)[-1]] for roles in chunks.to_pylist()]
    return pa.array(made, pa.list_(pa.float64()))


def _chain(conversations: pa.Array) -> pa.Array:
    return pa.array([chain(tables) for tables in conversations.to_pylist()], pa.list_(pa.int32()))


def _render(turns: pa.Array, start: pa.Array, end: pa.Array, final: pa.Array) -> pa.Array:
    made = [render(*row) for row in zip(turns.to_pylist(), start.to_pylist(), end.to_pylist(), final.to_pylist())]
    texts, repairs = zip(*made) if made else ((), ())
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(repairs, pa.int32())], ["text", "n_repairs"])


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rendered conversations: ``conversation``, ``part``, ``text``, ``n_turns`` and ``n_repairs``.

    A conversation has one row for each ``CHUNK_TURNS`` turn numbers in use;
    its texts, put together by ``part``, are the whole. Turns without a number
    come first; those that share one follow by role and text, and exact copies
    of a turn count once. A role that is null or none of the three can become
    any of them at low cost, and a null text is empty. Turns without a
    conversation id form one conversation. Where a text holds ``<|``, as in the
    marks between turns, a space parts the two characters. An empty table gives
    no rows.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.coalesce(F.floor(F.col(turn) / CHUNK_TURNS), F.lit(-(1 << 62))).alias("chunk"),
        F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("said"),
    )
    chunks = rows.groupBy("conversation", "chunk").agg(F.sort_array(F.collect_set("said")).alias("said"))
    costs = chunks.select("conversation", "chunk", F.arrow_udf(_costs, "array<double>")("said.role").alias("costs"))
    whole = costs.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("chunk", "costs"))).alias("parts"))
    states = whole.select("conversation", F.col("parts.chunk").alias("order"), F.arrow_udf(_chain, "array<int>")("parts.costs").alias("states"))
    spans = states.select("conversation", "states", F.size("order").alias("n_parts"), F.posexplode("order").alias("part", "chunk")).select(
        F.col("conversation").alias("in_conversation"),
        F.col("chunk").alias("in_chunk"),
        "part",
        F.get("states", F.col("part")).alias("start"),
        F.get("states", F.col("part") + 1).alias("end"),
        (F.col("part") == F.col("n_parts") - 1).alias("final"),
    )
    same = F.col("conversation").eqNullSafe(F.col("in_conversation")) & (F.col("chunk") == F.col("in_chunk"))
    rendered = F.arrow_udf(_render, "struct<text:string,n_repairs:int>")("said", "start", "end", "final")
    made = chunks.join(spans, same).select("conversation", "part", F.size("said").alias("n_turns"), rendered.alias("made"))
    return made.select(F.col("conversation").alias(conversation), "part", "made.text", "n_turns", "made.n_repairs")
