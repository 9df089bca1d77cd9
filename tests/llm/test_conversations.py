"""Conversation repair against a shortest-path search over single edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from strata.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, source string, at int"
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        core = text.strip(" \t\n\r\x0b\f")
        found.append("b" if not core else "d" if (role, text) in seen else "." if core[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, letters, repaired lines) by Dijkstra's search, least letters first among equals."""
    marks, queue, done = faults(rows), [(0, "", 0, 0, ())], set()
    while queue:
        cost, letters, at, state, lines = heapq.heappop(queue)
        if at == len(rows) and state in (0, 3):
            return cost, letters, list(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(3, "I", at, to, f"{NAMES[role]}:") for (a, role), to in MOVES.items() if a == state and role != "s"]
        if at < len(rows):
            _, own, text = rows[at]
            steps.append((4, "D", at + 1, state, None))
            if marks[at] in ".t":
                extra = 3 * (marks[at] == "t")
                steps += [(extra + 3, "R", at + 1, to, f"{NAMES[role]}:{text}") for (a, role), to in MOVES.items() if a == state and role != "s"]
                steps += [(extra, "K", at + 1, to, f"{own}:{text}") for (a, role), to in MOVES.items() if a == state and own[:1] == role]
        for more, letter, next_at, to, line in steps:
            heapq.heappush(queue, (cost + more, letters + letter, next_at, to, lines + ((line,) if line is not None else ())))


def made_up():
    rng, rows = random.Random(12), []
    for conversation in range(120):
        length = rng.choice([1, 2, 3, 5, 8, 12])
        for turn in range(length):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why?", "and then", " \n", "", None, "½", f"Turn {turn}."])
            rows.append((conversation, rng.choice([turn, turn, turn + 2, None]), role, text))
    return rows + [(None, 1, "user", "Who?"), (None, 2, "assistant", "Me."), (None, 2, "assistant", "Me.")]


def grouped(rows):
    found = {}
    for conversation, turn, role, text in rows:
        found.setdefault(conversation, []).append((turn, role or "", text or ""))
    return {c: sorted(r, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:])) for c, r in found.items()}


def check(spark, rows):
    turns = spark.createDataFrame([(*r, "made up", 7) for r in rows], SCHEMA)
    ordered = conversations.order_turns(turns).persist()
    plans = conversations.plan_repairs(ordered).persist()
    repaired = conversations.repaired_turns(ordered, plans).persist()
    texts, digests = {}, {r.conversation: r.sha256 for r in conversations.digest_turns(repaired).collect()}
    for r in repaired.orderBy("at", "part").collect():
        texts.setdefault(r.conversation, []).append(f"{r.role}:{r.text}")
    found = {r.conversation: r for r in plans.collect()}
    expected = grouped(rows)
    assert set(found) == set(expected)
    for conversation, own in expected.items():
        cost, letters, lines = cheapest(own)
        plan, marks = found[conversation], faults(own)
        assert (plan.cost, plan.audit, texts.get(conversation, [])) == (cost, letters, lines)
        assert (plan.blank, plan.duplicate, plan.truncated) == tuple(map(marks.count, "bdt"))
        numbers = {t for t, *_ in own if t is not None}
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert plan.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert digests.get(conversation) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_repairs_are_the_cheapest(spark):
    check(spark, made_up())


def test_long_conversations_are_parsed_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH_BITS", 2)
    rng = random.Random(4)
    long = [(1, k, rng.choice(["user", "assistant", "system"]), rng.choice([f"Turn {k}.", "So", "Yes."])) for k in range(150)]
    check(spark, made_up() + [(c + 1000, t, r, x) for c, t, r, x in long])


def test_sound_conversations_stay_and_empty_tables_pass(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!")]
    turns = spark.createDataFrame([(*r, "made up", 7) for r in rows], SCHEMA)
    found = conversations.repair(turns.withColumnRenamed("text", "said"), text_col="said").orderBy("at").collect()
    assert [(r.role, r.text, r.edit) for r in found] == [(role, text, "K") for *_, role, text in rows]
    assert conversations.repair(turns.where(F.lit(False))).count() == 0
