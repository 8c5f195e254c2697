"""Finds the cheapest edits that turn broken conversations into well-formed ones.

A well-formed conversation is empty, or has an optional system turn and then
user and assistant turns in alternation, ending with an assistant turn.  A turn
is kept, given another role, or deleted, and empty turns can be inserted; faulty
turns cost more or must go.  Each edit has a letter, and of equally cheap
repairs the one whose letters come first in ASCII order counts.

The search is a depth-first branch and bound over (turns done, last role).  A
table of lower bounds says what the rest of the turns costs at least.  The best
repair so far, and the cheapest way to each node, cut off everything that cannot
beat them; when no open node is left, the repair is proved optimal.  It works on
one byte per turn, so texts stay in Spark: they are numbered, checked for faults
and joined with their edits there, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import stored

DELETE, INSERT, KEEP, REROLE = b"DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5  # of a truncated turn that stays
UNREACHABLE = 1 << 40

# What came last: nothing that stays, or a turn of one of the roles, by initial.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
MAY_FOLLOW = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COMPLETE = (START, ASSISTANT)

# A turn's code is its role, or 0 for other roles, plus four times its fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE_SPACE = " \t\n\v\f\r"

# Repairs of short conversations that a Python worker remembers.
REMEMBERED, LONGEST_REMEMBERED = 1 << 14, 64

REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<place: long, role: string>>"
)


@lru_cache
def insertions(last: int) -> list[tuple[int, int, int]]:
    """Turns that can be inserted after ``last``: letter, cost and their role."""
    return [(INSERT, COSTS[INSERT], role) for role in MAY_FOLLOW[last] if role in NAMES]


@lru_cache
def turn_edits(code: int, last: int) -> list[tuple[int, int, int]]:
    """What can be done with a turn after ``last``: letter, cost and what came last then."""
    fault, role = divmod(code, 4)
    edits = [(DELETE, COSTS[DELETE], last)]
    if fault in (BLANK, DUPLICATE):
        return edits
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if role in MAY_FOLLOW[last]:
        edits.append((KEEP, COSTS[KEEP] + extra, role))
    return edits + [(REROLE, COSTS[REROLE] + extra, new) for new in MAY_FOLLOW[last] if new in NAMES]


def suffix_bounds(codes: bytes) -> array:
    """What the turns from each place on cost at least after each last role, at index 4 * place + role."""
    bounds = array("q", [UNREACHABLE]) * (4 * len(codes) + 4)
    for place in range(len(codes), -1, -1):
        at = 4 * place
        for last in MAY_FOLLOW:
            if place < len(codes):
                bounds[at + last] = min(cost + bounds[at + 4 + then] for _, cost, then in turn_edits(codes[place], last))
            elif last in COMPLETE:
                bounds[at + last] = 0
        for _ in NAMES:  # at most one turn of each role is worth inserting at a place
            for last in MAY_FOLLOW:
                bounds[at + last] = min(bounds[at + last], *(cost + bounds[at + then] for _, cost, then in insertions(last)))
    return bounds


def cheapest_repair(codes: bytes) -> tuple[int, bytes]:
    """Cost and edit letters of the best repair of turns with these codes."""
    bounds = suffix_bounds(codes)
    best_cost, best = COSTS[DELETE] * len(codes), bytes([DELETE]) * len(codes)  # nothing stays
    cheapest = array("q", [UNREACHABLE]) * len(bounds)
    path = bytearray()
    open_nodes = [(0, b"", 0, START, 0)]  # letters before, letter that leads here, turns done, last role, cost
    while open_nodes:
        depth, letter, place, last, cost = open_nodes.pop()
        path[depth:] = letter
        least = cost + bounds[4 * place + last]
        if least > best_cost or least == best_cost and path > best[: len(path)]:
            continue
        if cost >= cheapest[4 * place + last]:
            continue
        cheapest[4 * place + last] = cost
        if place == len(codes) and last in COMPLETE:
            best_cost, best = cost, bytes(path)
            continue
        edits = [(*edit, place) for edit in insertions(last)]
        if place < len(codes):
            edits += [(*edit, place + 1) for edit in turn_edits(codes[place], last)]
        # The edit with the least bound, and of those the first letter, is tried first.
        edits.sort(key=lambda e: (e[1] + bounds[4 * e[3] + e[2]], e[0]), reverse=True)
        open_nodes += [(len(path), bytes([edit]), then_place, then, cost + price) for edit, price, then, then_place in edits]
    return best_cost, best


remembered_repair = lru_cache(REMEMBERED)(cheapest_repair)


def repaired_roles(codes: bytes, audit: bytes) -> list[dict]:
    """The turns after a repair: the place each had, null if it is new, and its new role, null if it keeps its own."""
    place, last, turns = 0, START, []
    for edit in audit:
        old = None if edit == INSERT else place
        place += edit != INSERT
        if edit == KEEP:
            last = codes[old] % 4
            turns.append({"place": old, "role": None})
        elif edit != DELETE:
            last = ASSISTANT if last == USER else USER
            turns.append({"place": old, "role": NAMES[last]})
    return turns


def _repair(conv_id: int | None, codes: bytes, numbers: set[int]) -> dict:
    cost, audit = (remembered_repair if len(codes) <= LONGEST_REMEMBERED else cheapest_repair)(codes)
    faults, roles = [code // 4 for code in codes], [code % 4 for code in codes]
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(pair not in legal for pair in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit.decode(),
        "turns": repaired_roles(codes, audit),
    }


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs conversations whose turns follow each other in order."""
    schema = pa.schema(
        [("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
         ("audit", pa.string()), ("turns", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))]
    )
    current, codes, numbers = None, bytearray(), set()
    for batch in batches:
        done = []
        for conv_id, turn, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code"))):
            if conv_id != current and codes:
                done.append(_repair(current, bytes(codes), numbers))
                codes, numbers = bytearray(), set()
            current = conv_id
            codes.append(code)
            if turn is not None:
                numbers.add(turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if codes:
        yield pa.RecordBatch.from_pylist([_repair(current, bytes(codes), numbers)], schema)


def checked_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, from 0, and a code of role and first fault.

    A turn is blank without a visible character, a duplicate if an earlier turn
    of the conversation has its role and text, and truncated if its last visible
    character ends no sentence.  Turns are ordered by number, those without one
    first, then by role and text.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("place")
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (
        F.when(end == "", BLANK)
        .when(F.row_number().over(copies) > 1, DUPLICATE)
        .when(~end.isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    role = F.lit(0)
    for initial, number in INITIALS.items():
        role = F.when(F.col("role").startswith(initial), number).otherwise(role)
    return (
        rows.withColumns({"place": F.row_number().over(in_order) - 1, "digest": F.sha2(F.col("text").cast("binary"), 256)})
        .withColumn("code", (role + 4 * fault).cast("int"))
        .drop("digest")
    )


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs every conversation of ``turns`` (conv_id, turn, role, text).

    The first result has one row per conversation: conv_id, gaps (turn numbers
    missing between the first and the last), the number of blank, duplicate and
    truncated turns and of neighbours whose roles may not follow each other
    (illegal), the repair's cost and its edit letters (audit).  The second has
    the turns after the repair: conv_id, place, role and text.

    Null texts and roles count as empty; turns without a number have no part in
    gaps; a null conv_id is a conversation; an empty table gives empty results.
    """
    checked = stored(checked_turns(turns), "checked-turns")
    codes = checked.select("conv_id", "place", "turn", "code").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    repairs = stored(codes.select("conv_id", "turn", "code").mapInArrow(_repair_all, REPAIRS), "conversation-repairs")
    new = repairs.select("conv_id", F.posexplode("turns").alias("new_place", "edit")).select(
        "conv_id", "new_place", F.col("edit.place").alias("place"), F.col("edit.role").alias("new_role")
    )
    same = new["conv_id"].eqNullSafe(checked["conv_id"]) & (new["place"] == checked["place"])
    repaired = new.join(checked, same, "left").select(
        new["conv_id"],
        F.col("new_place").cast("long").alias("place"),
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return repairs.drop("turns"), repaired


def _digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns (conv_id, place, role, text) as lines ``role:text``.

    Turns are read in order and never held together, so a conversation can have any length.
    """
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.select("conv_id", "line").mapInArrow(_digest_all, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation that ``conversations`` (conv_id) lists, with the repaired turns' checksum.

    Conversations without turns have no faults and an empty repair.
    """
    repairs, repaired = repaired_conversations(turns)
    found = repairs.withColumnRenamed("conv_id", "_id")
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "_digest_id")
    listed = conversations.select(F.col("conv_id").cast("long")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        listed.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
        .join(digests, F.col("conv_id").eqNullSafe(F.col("_digest_id")), "left")
        .select(
            "conv_id",
            *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
        )
    )
