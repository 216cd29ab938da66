"""Repairs the structure of damaged conversations at the least cost.

A sound conversation may open with a system turn, and user and assistant turns then
alternate, the assistant having the last word. Turns are kept, deleted or given another
role, and empty ones are inserted. Costs to the end are computed backwards for every turn
and every state in between; the edits that attain them form a graph. Each of its nodes is
ranked by the next 1, 2, 4, ... letters of its audit (D, I, K and R for the edits), its
pointer doubling with every round. The doubled pointers then lead along the least audit of
each start, and starts of equal rank share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.operators.sequence import ordered_scan
from rollwise.session import cut_lineage

#: Costs of the edits; keeping a whole turn is free.
DELETE, INSERT, REROLE, KEEP_TRUNCATED = 3, 2, 2, 1
#: States: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user or assistant turn that is due in each state.
DUE = np.array([USER, USER, ASSISTANT, USER])
#: Letters of the edits in their order; the first ends the audit.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
NEVER = 1 << 40
SPACE = " \t\n\x0b\x0c\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's place ``pos`` in its conversation, its first ``fault`` and its ``kind``.

    ``kind`` is the initial of its role (x for unknown ones), a capital if the text is
    truncated, or - if the turn must go. ``illegal`` marks an initial that may not follow the last.
    """
    rows = turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    rows = rows.withColumn("initial", F.substring("role", 1, 1))
    bucket = F.coalesce(F.floor(F.col("turn") / 64).cast("long"), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    placed = ordered_scan(rows, ["conv_id"], order, bucket, previous=["initial"], position="pos", prefix="_r")
    placed = cut_lineage(placed.withColumn("said", F.md5(F.concat_ws("\n", "role", "text"))))
    # One row for each distinct turn, so a turn that is repeated very often burdens no task.
    first = placed.groupBy(F.col("conv_id").alias("c"), F.col("said").alias("s")).agg(F.min("pos").alias("first"))
    seen = placed.join(first, placed["conv_id"].eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")))
    rest = F.rtrim("text", F.lit(SPACE))
    fault = F.when(rest == "", "blank").when(F.col("pos") > F.col("first"), "duplicate").when(~F.substring(rest, -1, 1).isin(".", "!", "?"), "truncated")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    pair = F.concat("_rprev_initial", "initial")
    return seen.withColumn("fault", fault).select("conv_id", "turn", "role", "text", "pos", "fault", kind.alias("kind"), (~pair.isin("su", "ua", "au")).alias("illegal"))


def edit_costs(kind: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
    """Cost to the end of deleting, keeping and giving another role to turns, from each state; ``after`` is that of the next turn."""
    lower = kind | 32
    late = np.where(kind == ord("-"), NEVER, np.where(kind == lower, 0, KEEP_TRUNCATED))[:, None]
    keep = np.full(after.shape, NEVER, np.int64)
    for initial, states, to in (("s", [START], SYSTEM), ("u", [START, SYSTEM, ASSISTANT], USER), ("a", [USER], ASSISTANT)):
        rows = np.flatnonzero(lower == ord(initial))
        keep[np.ix_(rows, states)] = after[rows, to][:, None]
    return [after + DELETE, keep + late, after[:, DUE] + REROLE + late]


def costs_to_end(kinds: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Least cost from each state before every turn and at each end.

    Conversations lie one after the other in ``kinds``, each followed by its end. All take a step back at once.
    """
    costs = np.empty((len(kinds), 4), np.int64)
    costs[ends] = [0, 2 * INSERT, INSERT, 0]
    order = np.argsort(-sizes, kind="stable")
    at, longest_first = ends[order], -sizes[order]
    for step in range(1, int(sizes.max(initial=0)) + 1):
        rows = at[: np.searchsorted(longest_first, -step, side="right")] - step
        least = np.minimum.reduce(edit_costs(kinds[rows], costs[rows + 1]))
        one = least[:, DUE] + INSERT
        costs[rows] = np.minimum.reduce([least, one, one[:, DUE] + INSERT])
    return costs


def least_audits(conversations: list[str]) -> tuple[list[str], list[int]]:
    """The least audit among the cheapest repairs of each conversation, given its kinds, and its cost."""
    sizes = np.array([len(c) for c in conversations], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    kinds = np.frombuffer("".join(c + "." for c in conversations).encode(), np.uint8)
    costs = costs_to_end(kinds, ends, sizes)

    # The edits of least letter that attain the cost: from a node, each letter leads to one node only.
    after = np.minimum(np.arange(len(kinds)) + 1, len(kinds) - 1)
    delete, keep, rerole = edit_costs(kinds, costs[after])
    last, states = np.zeros(len(kinds), bool), np.arange(4)
    last[ends] = True
    for edit in (delete, keep, rerole):
        edit[last] = NEVER
    insert = costs[:, DUE] + INSERT
    edits = [last[:, None] & (costs == 0), delete == costs, insert == costs, keep == costs, rerole == costs]
    letter = np.argmax(edits, axis=0)
    kept = np.select([kinds | 32 == ord(i) for i in "sua"], [SYSTEM, USER, ASSISTANT])[:, None]
    row, next_row = np.arange(len(kinds))[:, None] * 4, after[:, None] * 4
    to = np.choose(letter, [row + states, next_row + states, row + DUE, next_row + kept, next_row + DUE])

    rank, pointers, first = letter.ravel(), [to.ravel()], letter.ravel()
    starts = (ends - sizes) * 4 + START
    rounds = np.where(first[starts] == 0, 0, -1)
    while (rounds < 0).any():
        jump = pointers[-1]
        rounds[(rounds < 0) & (first[jump[starts]] == 0)] = len(pointers)
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        pointers.append(jump[jump])

    _, example, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    audits = [""] * len(example)
    for doublings in np.unique(rounds[example]).tolist():
        which = np.flatnonzero(rounds[example] == doublings)
        path = starts[example[which]][:, None]
        for jump in pointers[:doublings][::-1]:
            path = np.stack([path, jump[path]], axis=2).reshape(len(path), -1)
        for i, found in zip(which.tolist(), LETTERS[first[path]]):
            audits[i] = found.tobytes().rstrip(b"\0").decode()
    return [audits[i] for i in same.tolist()], costs[starts // 4, START].tolist()


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) from numbered turns.

    The letters of a conversation's turns come together in one value, no longer than its audit.
    """

    @F.arrow_udf("struct<audit: string, cost: long>")
    def audit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for kinds in batches:
            audits, costs = least_audits(kinds.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(audits, pa.string()), pa.array(costs, pa.int64())], ["audit", "cost"])

    kinds = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "kind"))), lambda t: t["kind"]), "")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    turns = numbered.groupBy("conv_id").agg(kinds.alias("kinds"))
    counts = numbered.groupBy("conv_id").agg(gaps.alias("gaps"), *faults, F.count_if("illegal").alias("illegal")).withColumnRenamed("conv_id", "c")
    both = turns.join(counts, F.col("conv_id").eqNullSafe(F.col("c"))).withColumn("found", audit("kinds"))
    return both.select("conv_id", *COUNTS[:-1], "found.cost", "found.audit")


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, edit, role, text) of each repaired turn; every conversation's audit comes first, as the text of turn 0.

    At the start of a conversation, one tuple without an edit names it.
    """
    letters, at, spoken, conv = "", 0, 0, None

    def due() -> str:
        return "assistant" if spoken % 2 else "user"

    for batch in batches:
        for row in batch.to_pylist():
            if row["pos"] == 0:
                while at < len(letters):
                    yield conv, "I", due(), ""
                    at, spoken = at + 1, spoken + 1
                letters, at, spoken, conv = row["text"], 0, 0, row["conv_id"]
                yield conv, None, None, None
                continue
            while letters[at] == "I":
                yield conv, "I", due(), ""
                at, spoken = at + 1, spoken + 1
            edit, at = letters[at], at + 1
            if edit != "D":
                role = row["role"] if edit == "K" else due()
                spoken += not role.startswith("s")
                yield conv, edit, role, row["text"]
    while at < len(letters):
        yield conv, "I", due(), ""
        at, spoken = at + 1, spoken + 1


def in_order(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns by conversation and place, each conversation led by its audit, so that tasks read them as a stream."""
    audits = plans.select("conv_id", F.lit(0).alias("pos"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return numbered.select("conv_id", "pos", "role", "text").union(audits).repartition("conv_id").sortWithinPartitions("conv_id", "pos")


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of all repaired conversations, places counting from 1."""

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for conv, edit, role, text in edited(batches):
            place = place + 1 if edit else 0
            if edit:
                rows.append((conv, place, edit, role, text))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = ["conv_id", "place", "edit", "role", "text"]
    return in_order(numbered, plans).mapInArrow(turns, "conv_id long, place long, edit string, role string, text string")


def repaired_digests(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of each repaired conversation, a line ``role:text`` for every turn."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, digest, between = [], None, b""
        for conv, edit, role, text in edited(batches):
            if edit:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
                continue
            if digest:
                found[-1]["repaired_sha256"] = digest.hexdigest()
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
            found.append({"conv_id": conv})
            digest, between = hashlib.sha256(), b""
        if found:
            found[-1]["repaired_sha256"] = digest.hexdigest()
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return in_order(numbered, plans).mapInArrow(digests, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the cheapest repair of every conversation.

    ``turns`` has conv_id, turn, role and text, in any order; turns without a number come
    first, and null roles and texts are empty. Turns that share a number follow by role and
    text. ``conversations`` lists each conv_id once; those without turns need no repair.

    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and
    text occurred before) or ``truncated`` (no . ! or ? at the end). ``gaps`` are missing turn
    numbers, ``illegal`` the neighbours whose roles may not follow each other. Blank and
    duplicate turns are always deleted. Of equally cheap repairs, the one whose audit comes
    first in the alphabet is taken.
    """
    numbered = cut_lineage(number_turns(turns))
    plans = cut_lineage(plan_repairs(numbered))
    digests = repaired_digests(numbered, plans).withColumnRenamed("conv_id", "d")
    found = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("d"))).drop("d").withColumnRenamed("conv_id", "c")
    every = conversations.select("conv_id").join(found, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return every.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS), F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
