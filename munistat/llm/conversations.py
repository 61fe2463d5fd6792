"""Repairs the structure of conversations by the cheapest edits of their turns.

A repaired conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant. The cheapest way there is a
shortest path over the turns and four states. Costs of going on are found backwards and kept
only at checkpoints; the walk forward computes those between two checkpoints anew.

A conversation of any length is cut into blocks of turns. What a block costs from each
state to each other is a table of 16 numbers, so that only these tables, never
its turns, have to come together to find the costs behind a block and the state before it.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches, settle

BLOCK_TURNS = 1 << 16

WHITE = " \t\n\v\f\r"
DELETE, REROLE, INSERT, UNFINISHED = 4, 3, 3, 3

#: States: nothing yet, after a system turn, after an assistant turn, after a user turn.
START, SYSTEM, ASSISTANT, USER = range(4)
ENDS = (0, math.inf, 0, math.inf)
_EXPECTED = {START: ("user", USER), SYSTEM: ("user", USER), ASSISTANT: ("user", USER), USER: ("assistant", ASSISTANT)}
_KEPT = {(START, "s"): SYSTEM, **{(state, role[0]): after for state, (role, after) in _EXPECTED.items()}}

#: How a step is written between tasks: the edit, or for edits that give a role the role's initial, as a capital where the turn is there already.
_INSERTED, _REROLED = {"user": "u", "assistant": "a"}, {"user": "U", "assistant": "A"}


def _choices(state: int, turn: str) -> list[tuple[str, int, int]]:
    """The edits of a turn in a state as (letter, cost, next state), in the order of their letters D, K and R.

    A turn is its role's initial, as a capital if its text is unfinished, or x if it must go.
    """
    found = [("D", DELETE, state)]
    if turn != "x":
        more = UNFINISHED * turn.isupper()
        if (state, turn.lower()) in _KEPT:
            found.append(("K", more, _KEPT[state, turn.lower()]))
        found.append((_REROLED[_EXPECTED[state][0]], REROLE + more, _EXPECTED[state][1]))
    return found


_CHOICES = {(state, turn): _choices(state, turn) for state in range(4) for turn in "suaoSUAOx"}


def _with_inserts(costs: tuple) -> tuple:
    """Costs from each state when turns may be inserted first."""
    costs = list(costs)
    for _ in range(2):
        for state, (_, after) in _EXPECTED.items():
            costs[state] = min(costs[state], INSERT + costs[after])
    return tuple(costs)


_before: dict[tuple, tuple] = {}


def before(turn: str, costs: tuple) -> tuple:
    """Costs from each state before a turn, given those after it. Differences repeat, so results are kept for them."""
    least = min(costs)
    key = (turn, *[c - least for c in costs])
    if key not in _before:
        _before[key] = _with_inserts(tuple(min(cost + key[1 + after] for _, cost, after in _CHOICES[state, turn]) for state in range(4)))
    return tuple([c + least for c in _before[key]])


def table_of(turns: str) -> list[tuple]:
    """For each last state, the costs to get there from each first state."""
    found = []
    for last in range(4):
        costs = _with_inserts(tuple(0 if state == last else math.inf for state in range(4)))
        for turn in reversed(turns):
            costs = before(turn, costs)
        found.append(costs)
    return found


def walk(turns: str, state: int, after: tuple) -> tuple[list[str], int]:
    """The cheapest edits of some turns from a state, the first in ASCII order of several, and the state they end in.

    ``after`` has the costs behind the turns, inserts right there included. Each turn's edits are one string: turns inserted before it, then its own.
    """
    step = max(1, math.isqrt(len(turns)))
    checkpoints, costs = {}, after
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % step == 0 or i == len(turns) - 1:
            checkpoints[i // step] = costs
        costs = before(turns[i], costs)
    found = []
    for start in range(0, len(turns), step):
        part = turns[start : start + step]
        behind = [checkpoints[start // step]]
        for turn in reversed(part):
            behind.append(before(turn, behind[-1]))
        for turn in part:
            costs = behind.pop()
            edits = ""
            while True:
                tight = {letter: next_ for letter, cost, next_ in _CHOICES[state, turn] if cost + behind[-1][next_] == costs[state]}
                role, next_ = _EXPECTED[state]
                if "D" not in tight and INSERT + costs[next_] == costs[state]:
                    edits, state = edits + _INSERTED[role], next_
                    continue
                letter = next(iter(tight))
                found.append(edits + letter)
                state = tight[letter]
                break
    return found, state


def last_inserts(state: int) -> str:
    """The turns inserted behind all others."""
    costs, edits = _with_inserts(ENDS), ""
    while costs[state]:
        role, state = _EXPECTED[state]
        edits += _INSERTED[role]
    return edits


def _faults(turns: DataFrame) -> DataFrame:
    """The turns with their first ``fault``: blank, duplicate of an earlier turn of the conversation, or truncated."""
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    said = F.sha2(F.concat(F.coalesce(F.concat(F.length("role"), F.lit(":"), "role"), F.lit("-")), F.col("text")), 256)
    rows = turns.withColumns({"end": F.coalesce(end, F.lit("")), "said": F.when(end != "", said)})
    repeated = rows.where("said IS NOT NULL").groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    again = rows.join(repeated.withColumnsRenamed({"conv_id": "conv", "said": "words"}), F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("said") == F.col("words")), "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    return again.select("place", "conv_id", "turn", "role", "text", fault.alias("fault"))


def _blocks(turns: DataFrame) -> DataFrame:
    """The turns of each conversation as one letter each, in blocks of bounded length."""
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    rows = turns.select("conv_id", "place", F.expr(f"place div {BLOCK_TURNS}").alias("block"), letter.alias("letter"))
    joined = rows.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("place", "letter"))).alias("letters"))
    return joined.select("conv_id", F.col("letters")[0]["place"].alias("place"), F.array_join("letters.letter", "").alias("turns"))


def _with_tables(batches: Batches) -> Batches:
    for batch in batches:
        tables = [[c for costs in table_of(turns) for c in costs] for turns in batch.column("turns").to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(tables, pa.list_(pa.float64()))], names=["conv_id", "place", "turns", "table"])


def _with_costs_behind(batches: Batches) -> Batches:
    """From the last block of each conversation to its first: the costs behind each block, and whether it is the last."""
    conversation: object = _with_costs_behind
    for batch in batches:
        behind, last = [], []
        for own, table in zip(batch.column("conv_id").to_pylist(), batch.column("table").to_pylist(), strict=True):
            last.append(own != conversation)
            if own != conversation:
                conversation, costs = own, _with_inserts(ENDS)
            behind.append(costs)
            costs = tuple(min(table[4 * to + state] + costs[to] for to in range(4)) for state in range(4))
        yield pa.record_batch([*batch.columns[:3], pa.array(behind, pa.list_(pa.float64())), pa.array(last, pa.bool_())], names=["conv_id", "place", "turns", "behind", "last"])


def _with_exits(batches: Batches) -> Batches:
    """The state after each block for every state before it; not needed behind the last."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("turns", "behind", "last")), strict=True)
        exits = [[] if last else [walk(turns, state, tuple(behind))[1] for state in range(4)] for turns, behind, last in rows]
        yield pa.record_batch([*batch.columns, pa.array(exits, pa.list_(pa.int32()))], names=[*batch.schema.names, "exits"])


def _with_states(batches: Batches) -> Batches:
    """From the first block of each conversation to its last: the state before each block."""
    state = START
    for batch in batches:
        states = []
        for exits in batch.column("exits").to_pylist():
            states.append(state)
            state = exits[state] if exits else START
        yield pa.record_batch([*batch.columns[:5], pa.array(states, pa.int32())], names=[*batch.schema.names[:5], "state"])


def _edits(batches: Batches) -> Batches:
    for batch in batches:
        found = []
        for turns, behind, last, state in zip(*(batch.column(c).to_pylist() for c in ("turns", "behind", "last", "state")), strict=True):
            steps, state = walk(turns, state, tuple(behind))
            if last:
                steps[-1] += last_inserts(state)
            found.append(steps)
        yield pa.record_batch([batch.column("place"), pa.array(found, pa.list_(pa.string()))], names=["first", "steps"])


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation the roles system (at will), then user and assistant in turn.

    Turns are taken in the order of ``turn``, nulls first, then of their role and text (by
    its first 64 characters, then its hash). One row per edit, in the order of ``place`` and ``step``:
    ``edit`` is K (keep), R (give another role; costs 3), D (delete; 4) or I (insert an empty turn; 3).
    A turn whose text is blank or null, or that repeats the role and text of an earlier one, must
    go; one whose text has no end mark costs 3 more if it stays. ``fault`` says which holds:
    blank, duplicate or truncated. ``role`` and ``text`` are those after the edit, ``turn`` and ``old_role`` those
    before it (null for inserts). Of equally cheap repairs, the one whose letters come first in ASCII order is taken.

    A null role is none of the known ones. Turns with a null ``conv_id`` are one
    conversation. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    keys = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.xxhash64("text")]
    rows = settle(rows.withColumn("row", F.monotonically_increasing_id()))
    ordered = rows.repartitionByRange(*keys, "row").sortWithinPartitions(*keys, "row").drop("row")
    placed = settle(ordered.withColumn("place", F.monotonically_increasing_id()))
    faulty = settle(_faults(placed))

    kind = dict(faulty.select("conv_id").dtypes)["conv_id"]
    block = f"conv_id {kind}, place long, turns string"
    tables = map_batches(_blocks(faulty), _with_tables, f"{block}, table array<double>")
    behind = map_batches(tables.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place")), _with_costs_behind, f"{block}, behind array<double>, last boolean")
    exits = map_batches(behind.repartition("place"), _with_exits, f"{block}, behind array<double>, last boolean, exits array<int>")
    states = map_batches(exits.repartition("conv_id").sortWithinPartitions("conv_id", "place"), _with_states, f"{block}, behind array<double>, last boolean, state int")
    edits = map_batches(states.repartition("place"), _edits, "first long, steps array<string>")
    steps = edits.select("first", F.posexplode("steps").alias("at", "steps")).select((F.col("first") + F.col("at")).alias("place"), "steps")

    every = faulty.join(steps, "place").select("*", F.posexplode(F.split("steps", "")).alias("step", "letter"))
    letter, inserted = F.col("letter"), F.col("letter").isin("u", "a")
    given = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant")

    def there(c: Column | str) -> Column:
        return F.when(~inserted, c)

    return every.select(
        "conv_id", "place", "step", F.when(inserted, "I").when(letter.isin("U", "A"), "R").otherwise(letter).alias("edit"), there(F.col("fault")).alias("fault"),
        there(F.col("turn")).alias("turn"), there(F.col("role")).alias("old_role"), F.coalesce(given, "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a hash of the result.

    Takes the result of :func:`repair_conversations`. ``gaps`` counts turn numbers missing between the
    lowest and the highest, ``illegal`` pairs of successive turns whose roles do not
    follow each other, ``audit`` has the letters of all edits, and ``repaired_sha256``
    is the hash of the repaired turns as lines of ``role:text``. Turns pass one by one; no conversation is held in memory.
    """
    names = ("blank", "duplicate", "truncated")
    costs = {"D": DELETE, "R": REROLE, "I": INSERT, "K": 0}
    kind = dict(edits.select("conv_id").dtypes)["conv_id"]

    def summaries(batches: Batches) -> Batches:
        conversation: object = summaries
        counts: dict = {}
        done: dict[str, list] = {}

        def close() -> None:
            if counts:
                turns = counts["turns"]
                row = {"conv_id": conversation, "gaps": turns[1] - turns[0] + 1 - turns[2] if turns else 0, **{n: counts[n] for n in (*names, "illegal", "cost")}}
                row |= {"audit": "".join(counts["audit"]), "repaired_sha256": counts["hash"].hexdigest()}
                for name, value in row.items():
                    done.setdefault(name, []).append(value)

        conv_type = None
        for batch in batches:
            conv_type = batch.schema.field("conv_id").type
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                for conv, edit, fault, turn, old_role, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "edit", "fault", "turn", "old_role", "role", "text")), strict=True):
                    if conv != conversation:
                        close()
                        conversation, counts = conv, dict.fromkeys((*names, "illegal", "cost"), 0) | {"audit": [], "hash": hashlib.sha256(), "turns": None, "before": None, "lines": 0}
                    counts["audit"].append(edit)
                    counts["cost"] += costs[edit] + UNFINISHED * (fault == "truncated" and edit != "D")
                    if edit != "D":
                        counts["hash"].update(("\n" * (counts["lines"] > 0) + f"{role}:{text}").encode())
                        counts["lines"] += 1
                    if edit == "I":
                        continue
                    if fault:
                        counts[fault] += 1
                    initial = (old_role or " ")[0]
                    counts["illegal"] += counts["before"] is not None and counts["before"] + initial not in ("su", "ua", "au")
                    counts["before"] = initial
                    if turn is not None:
                        low, high, distinct = counts["turns"] or (turn, None, 0)
                        counts["turns"] = (low, turn, distinct + (turn != high))
            if done:
                yield pa.table(done, pa.schema([("conv_id", conv_type), *schema])).combine_chunks().to_batches()[0]
                done.clear()
        close()
        if done:
            yield pa.table(done, pa.schema([("conv_id", conv_type), *schema])).combine_chunks().to_batches()[0]

    schema = [(n, pa.int64()) for n in ("gaps", *names, "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return map_batches(ordered, summaries, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
