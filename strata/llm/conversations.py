"""Repair of conversation structure by weighted interval parsing.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn. A repair keeps, re-roles or deletes each turn and may
insert empty ones; each edit has a cost, and the cheapest repair is wanted.

The grammar is in Chomsky normal form: a nonterminal ``(a, b)`` stands for turns
that lead a conversation from state ``a`` to state ``b``, and derives
``(a, r) (r, b)`` for every ``r``, or one edited turn with any insertions around
it. A cell of the chart holds the cheapest derivation of each nonterminal over
its span of turns, as cost and letters of the edits. Such nonterminals have the
same best derivation wherever a span is divided, so the chart is filled bottom-up
with spans of 1, 2, 4, ... turns only.

Conversations of any length are parsed in stretches of at most ``STRETCH``
turns, each in a group of its own. Of a whole conversation only the letters of
its edits meet in one place, as its result does.
"""

from __future__ import annotations

import hashlib
import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import prepare, stored
from strata.session import ship_with_tasks

#: Costs of the edits, and of leaving a truncated turn in.
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Turns of one stretch, as a power of two.
STRETCH_BITS = 10
#: States: 0 start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn. Ends are 0 and 3.
MOVES = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}

BLANK, DUPLICATE, CUT, SOUND = "bdt."
CELLS = "array<struct<start:int,end:int,cost:bigint,edits:string>>"


def _cheapest(found) -> dict:
    cell: dict = {}
    for states, cost, edits in found:
        if states not in cell or (cost, edits) < cell[states]:
            cell[states] = (cost, edits)
    return cell


def combine(left: dict, right: dict) -> dict:
    """The cell of two neighbouring spans.

    Equally cheap edits of the same turns never begin with one another, so the
    least letters of both parts give the least letters of the whole.
    """
    return _cheapest(
        ((a, b), cost + more, edits + others)
        for (a, r), (cost, edits) in left.items() for (q, b), (more, others) in right.items() if r == q
    )


def insertions() -> dict:
    """The cell of no turns: everything that insertions alone can do."""
    none = {(state, state): (0, "") for state in range(4)}
    one = none | {(a, b): (INSERT, "I") for role in "ua" for a, b in MOVES[role].items()}
    return reduce(combine, [one] * 4)


def turn_cell(role: str, fault: str, inserted: dict) -> dict:
    """The cell of one turn, with insertions before and after it."""
    edits = [((state, state), DELETE, "D") for state in range(4)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        edits += [((a, b), extra, "K") for a, b in MOVES.get(role, {}).items()]
        edits += [((a, b), extra + REROLE, "R") for to in "ua" for a, b in MOVES[to].items()]
    return combine(combine(inserted, _cheapest(edits)), inserted)


def fill_chart(cells: list[dict]) -> dict:
    """The cell of the whole span, from those of its parts in order."""
    while len(cells) > 1:
        cells = [combine(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


def place_edits(edits: str, sizes: list[int]) -> list[str]:
    """The edits of each stretch, with the roles that turns get.

    ``K`` keeps and ``D`` deletes a turn, ``U`` and ``A`` make it the user's or the
    assistant's, ``u`` and ``a`` are inserted turns.
    """
    letters = np.frombuffer(edits.encode(), np.uint8).copy()
    inserted, rerole, stays = letters == ord("I"), letters == ord("R"), letters != ord("D")
    # Roles alternate, so the number of turns that stay tells whether a system turn comes first.
    user = (np.cumsum(stays) - 1 - stays.sum() % 2) % 2 == 0
    letters[inserted] = np.where(user, ord("u"), ord("a"))[inserted]
    letters[rerole] = np.where(user, ord("U"), ord("A"))[rerole]
    last = np.flatnonzero(~inserted)[np.cumsum(sizes) - 1] + 1
    return [part.tobytes().decode() for part in np.split(letters, last[:-1])]


def order_turns(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns as a table (at, conversation, turn, role, text, fault) with ``at`` ascending within each conversation.

    Turns go by their number, NULL first; those of one number by role, then text.
    A turn's first fault counts: ``b`` blank, ``d`` role and text seen earlier in the
    conversation, ``t`` truncated (no full stop, exclamation or question mark at its end).
    """
    prepare(turns.sparkSession)
    plain = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    # The number of the input row lets even repeated rows be divided among tasks.
    order = ["conversation", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), F.monotonically_increasing_id()]
    keyed = plain.select("*", *[c.alias(f"k{n}") for n, c in enumerate(order[3:])])
    keys = ["conversation", "turn", "role", "k0", "k1", "k2"]
    lined = stored(
        keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("k0", "k1", "k2").withColumn("at", F.monotonically_increasing_id()),
        "turns",
    )
    firsts = lined.groupBy("conversation", "role", F.md5("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), BLANK).when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), CUT).otherwise(SOUND)
    )
    return lined.join(firsts, "at", "left").select("at", "conversation", "turn", "role", "text", fault.alias("fault"))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation and what was found wrong with it.

    Takes the table of ``order_turns``. Returns conversation, gaps (missing turn
    numbers), blank, duplicate, truncated, illegal (neighbours whose roles do not
    follow each other), cost, audit (``K`` keep, ``R`` re-role, ``D`` delete, ``I``
    insert; the least of equally cheap ones) and stretches, the edits in place.
    """
    ship_with_tasks(sys.modules[__name__])
    inserted = insertions()
    known: dict[str, dict] = {}

    @F.udf(CELLS, useArrow=True)
    def cells(codes: str) -> list[tuple]:
        parts = []
        for k in range(0, len(codes), 2):
            code = codes[k : k + 2]
            if code not in known:
                known[code] = turn_cell(*code, inserted)
            parts.append(known[code])
        return [(a, b, cost, edits) for (a, b), (cost, edits) in fill_chart(parts).items()]

    @F.udf("cost bigint, audit string, edits array<string>", useArrow=True)
    def whole(charts: list, sizes: list[int]) -> tuple:
        found = fill_chart([{(c["start"], c["end"]): (c["cost"], c["edits"]) for c in chart} for chart in charts])
        cost, edits = min(found[end] for end in ((0, 0), (0, 3)) if end in found)
        return cost, edits, place_edits(edits, list(sizes))

    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), "fault")
    stretches = ordered.groupBy("conversation", F.shiftright("at", STRETCH_BITS).alias("stretch")).agg(
        F.min("at").alias("first"), F.count("*").alias("size"), F.sort_array(F.collect_list(F.struct("at", code.alias("code")))).alias("codes"),
    )
    stretches = stretches.withColumn("codes", F.array_join("codes.code", "")).withColumn("cells", cells("codes"))
    plans = stretches.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("first", "size", "codes", "cells"))).alias("s"))
    codes = F.array_join("s.codes", "")
    plans = plans.select("conversation", codes.alias("codes"), "s.first", whole("s.cells", "s.size").alias("r")).select(
        F.col("conversation").alias("c"),
        *[F.regexp_count("codes", F.lit(letter)).cast("bigint").alias(name) for letter, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (CUT, "truncated"))],
        (F.length("codes") / 2 - 1 - F.regexp_count("codes", F.lit("(?=s.u|u.a|a.u)"))).cast("bigint").alias("illegal"),
        "r.cost", "r.audit", F.arrays_zip("first", "r.edits").alias("stretches"),
    )
    spans = ordered.groupBy("conversation").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    return spans.join(plans, F.col("conversation").eqNullSafe(F.col("c"))).select(
        "conversation", F.coalesce("gaps", F.lit(0).cast("bigint")).alias("gaps"), *plans.columns[1:]
    )


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn (conversation, at, part, role, text, edit), ordered by at and part.

    Inserted turns have an empty text and the ``at`` of the turn beside them.
    """
    places = plans.select(F.explode("stretches").alias("s")).select("s.first", F.expr("regexp_extract_all(s.edits, '[ua]*[KUAD](?:[ua]*$)?', 0)").alias("edits"))
    places = places.select("first", F.posexplode("edits").alias("n", "edits")).select((F.col("first") + F.col("n")).alias("at"), "edits")
    turns = ordered.select("at", "conversation", "role", "text").join(places, "at")
    turns = turns.select("*", F.posexplode(F.split("edits", "")).alias("part", "edit")).where("edit not in ('D', '')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return turns.select(
        "conversation", "at", "part", role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"), "edit"
    )


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 (conversation, sha256) of each conversation's lines ``role:text``, joined by newlines.

    A digest needs its text in order, so a conversation's turns pass through one
    task, but one batch at a time and without being held.
    """

    def digests(batches):
        current, state = None, None
        for batch in batches:
            out = []
            for conversation, role, text in zip(*(batch.column(n).to_pylist() for n in ("conversation", "role", "text"))):
                if state is None or conversation != current:
                    if state is not None:
                        out.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate((batch.schema.field(0).type, pa.string()))], ["conversation", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conversation": [current], "sha256": [state.hexdigest()]})

    kind = turns.schema["conversation"].dataType.simpleString()
    lined = turns.repartition("conversation").sortWithinPartitions("conversation", "at", "part").select("conversation", "role", "text")
    return lined.mapInArrow(digests, f"conversation {kind}, sha256 string")


def repair(turns: DataFrame, **columns: str) -> DataFrame:
    """The conversations of a table with their structure repaired at the least cost, as ``repaired_turns`` returns them.

    ``columns`` names other input columns, see ``order_turns``; further columns are
    ignored. NULL roles and texts count as empty. Conversations without a turn that
    is worth keeping do not appear; an empty table gives an empty one.
    """
    ordered = stored(order_turns(turns, **columns), "ordered-turns")
    return repaired_turns(ordered, plan_repairs(ordered))
