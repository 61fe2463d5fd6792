"""Repaired conversations against a search through all sequences of edits."""

import hashlib
import heapq
import random
import re

from munistat.llm import conversations
from munistat.llm.conversations import last_inserts, repair_conversations, summarize_repairs, walk

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, letters and lines of the best repair, found by trying edits in the order of cost, then letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        state = (at, roles if roles in ("", "s") else roles[-1] + "+")
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        if state in done:
            continue
        done.add(state)
        steps = [("I", 3, role, role + ":", at) for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append(("D", 4, "", None, at + 1))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps.append(("K", more, (role or " ")[0], f"{role}:{text}", at + 1))
                steps += [("R", 3 + more, r, f"{r}:{text}", at + 1) for r in ("user", "assistant")]
        for letter, price, role, line, next_ in steps:
            after = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(heap, (cost + price, audit + letter, next_, after, lines + ((line,) if line is not None else ())))
    raise AssertionError


def expected(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        turns, seen = [], set()
        for _, _, role, text in own:
            words = re.sub(r"[\x20\x09-\x0D]+$", "", text or "")
            fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [r[1] for r in own if r[1] is not None]
        initials = [(role or " ")[0] for role, _, _ in turns]
        cost, audit, lines = cheapest(turns)
        found[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
    return found


def check(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS place", "'x' AS fault", "'x' AS edit", "'x' AS row")
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(df)).collect()}
    assert got == expected(rows)


def made_up_rows(count, longest, seed):
    """Conversations made up for the test, with all kinds of faults."""
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rng.randrange(1, longest)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = rng.choice(["", " \n", "no end", "Same.", f"Text {turn}. \n", f"Text {turn}?", f"Text {turn}!", f"Open {turn}"])
            rows.append((conv, turn + (turn > 5), role, text))
    return rows


def test_equals_a_search_through_all_edits(spark):
    check(spark, made_up_rows(400, 10, 1))


def test_conversations_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 4)
    check(spark, made_up_rows(60, 40, 2))


def test_odd_turns(spark):
    # Turns made up for the test.
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 9, "assistant", "Yes.")]
    rows += [(None, 1, "system", "Be brief."), (None, 2, "", "?"), (2, None, "assistant", "é" * 50_000 + "."), (3, 1, "system", "Alone.")]
    check(spark, rows)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_walk_with_checkpoints_costs_what_the_tables_say():
    rng = random.Random(5)
    ends = conversations._with_inserts(conversations.ENDS)
    for length in (1, 2, 10, 3000):
        turns = "".join(rng.choices("suaoSUAOx", k=length))
        steps, state = walk(turns, conversations.START, ends)
        letters = "".join(steps) + last_inserts(state)
        cost = 4 * letters.count("D") + 3 * sum(c in "uaUA" for c in letters) + 3 * sum(t.isupper() and s[-1] != "D" for t, s in zip(turns, steps))
        assert cost == min(costs[conversations.START] + end for costs, end in zip(conversations.table_of(turns), ends))
