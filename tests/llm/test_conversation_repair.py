"""Repairs equal an exhaustive search over all edits, on made-up broken conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from railpulse.llm.conversation_repair import cheapest_repair, repair_report, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, code int"
WHITE = " \t\n\v\f\r"


def faults(rows):
    """The first fault of each (role, text), as a letter; a dot where there is none."""
    found = []
    for i, row in enumerate(rows):
        text = row[1].strip(WHITE)
        found.append("b" if not text else "d" if row in rows[:i] else "." if text[-1] in ".!?" else "t")
    return found


def exhaustive(rows, most_inserted=2):
    """Cost, letters and turns of the best repair, by trying every choice of edits."""
    options = []
    for (role, text), fault in zip(rows, faults(rows)):
        extra = 5 if fault == "t" else 0
        stay = [] if fault in "bd" else [(extra, "K", role, text), (1 + extra, "R", "user", text), (1 + extra, "R", "assistant", text)]
        options.append([(2, "D", None, None), *stay])
    new = [(5, "I", "user", ""), (5, "I", "assistant", "")]
    gaps = [list(some) for n in range(most_inserted + 1) for some in product(new, repeat=n)]
    best = None
    for inserted in product(gaps, repeat=len(rows) + 1):
        for chosen in product(*options):
            edits = [*inserted[0]]
            for edit, after in zip(chosen, inserted[1:]):
                edits += [edit, *after]
            kept = [e for e in edits if e[1] != "D"]
            if re.fullmatch("(s?(ua)+)?", "".join(e[2][:1] or "?" for e in kept)):
                key = sum(e[0] for e in edits), "".join(e[1] for e in edits)
                if best is None or key < best[:2]:
                    best = *key, [(e[2], e[3]) for e in kept]
    return best


def row_code(role, fault):
    return {"s": 1, "u": 2, "a": 3}.get(role[:1], 0) + 4 * ".bdt".index(fault)


ROLES, TEXTS = ["system", "user", "assistant", "tool"], ["Yes.", "No!", "cut of", " \n", "Why? "]


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_search_equals_exhaustive_search(length):
    rng = random.Random(length)
    for _ in range(40):
        rows = [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(length)]
        codes = bytes(row_code(role, fault) for (role, _), fault in zip(rows, faults(rows)))
        cost, audit = cheapest_repair(codes)
        assert (cost, audit.decode()) == exhaustive(rows, 2 if length < 3 else 1)[:2], rows


def test_search_of_a_long_conversation_ends():
    rng = random.Random(5)
    cost, audit = cheapest_repair(bytes(rng.choice([2, 3, 2, 3, 1, 0, 6, 14]) for _ in range(50_000)))
    assert 0 < cost < 100_000 and len(audit) >= 50_000


def test_report_equals_exhaustive_search(spark):
    rng = random.Random(9)
    conversations = {i: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))] for i in range(60)}
    rows = [(i, 2 * k, role, text, "x", 7) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    listed = spark.createDataFrame([(i,) for i in [*conversations, 99, 99]], "conv_id long")
    report = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), listed).collect()}
    assert len(report) == 61
    for conv_id, turns in (conversations | {99: []}).items():
        cost, audit, repaired = exhaustive(turns, 1)
        found, letters, initials = report[conv_id], faults(turns), [role[0] for role, _ in turns]
        assert (found["cost"], found["audit"]) == (cost, audit)
        assert found["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        assert [found["blank"], found["duplicate"], found["truncated"]] == [letters.count(f) for f in "bdt"]
        assert found["gaps"] == max(len(turns) - 1, 0)
        assert found["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_nulls_ties_long_texts_and_empty_tables(spark):
    long_text = "word " * 200_000 + "end."
    rows = [
        (None, 0, "user", "Hi.", "x", 1), (None, 1, "assistant", long_text, "x", 1),
        (1, None, None, None, None, None), (1, None, "user", "Hi.", "x", 1), (1, 4, "assistant", "Ho.", "x", 1), (1, 4, "assistant", "Ho.", "x", 1),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs, repaired = repaired_conversations(turns)
    assert {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["audit"]) for r in repairs.collect()} == {
        None: (0, 0, 0, "KK"), 1: (0, 1, 1, "DKKD"),
    }
    kept = sorted((r["conv_id"] or 0, r["place"], r["role"], r["text"]) for r in repaired.collect())
    assert kept == [(0, 0, "user", "Hi."), (0, 1, "assistant", long_text), (1, 0, "user", "Hi."), (1, 1, "assistant", "Ho.")]
    nothing = repair_report(turns.limit(0), turns.select("conv_id")).collect()
    assert {tuple(r)[1:] for r in nothing} == {(0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())} and len(nothing) == 2
