"""Conversation repair against a search over all edits, on conversations made up for the test."""

import hashlib
import heapq
import random

from rollwise.llm.repair import least_audits, number_turns, plan_repairs, repair_report, repaired_turns


def cheapest(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Cheapest edits, ties to the least audit, by trying edits in order of cost and audit."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, kept = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, list(kept)
        if (i, state) in done:
            continue
        done.add((i, state))
        due = "assistant" if state == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, due[0], (*kept, f"{due}:")))
        if i < len(turns):
            (role, text), late = turns[i], faults[i] == "truncated"
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state, kept))
            if faults[i] in (None, "truncated"):
                heapq.heappush(queue, (cost + 2 + late, audit + "R", i + 1, due[0], (*kept, f"{due}:{text}")))
                if role[:1] == due[0] or role[:1] == "s" and not state:
                    heapq.heappush(queue, (cost + late, audit + "K", i + 1, role[:1], (*kept, f"{role}:{text}")))


def made_up_turns() -> list[tuple]:
    rng, rows = random.Random(8), []
    for conv in range(150):
        for turn in range(rng.randint(1, 12)):
            text = rng.choice(["Yes.", "No!", "Well", " \t", "", f"Turn {turn}?", f"Turn {turn}", "Done. \n", None])
            rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), text))
    return rows


def test_repairs_equal_a_full_search(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    every = spark.createDataFrame([(c,) for c in range(151)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_report(turns, every).collect()}
    assert len(got) == 151 and got[150]["audit"] == "" and got[150]["cost"] == 0
    for conv in range(150):
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        said = [t[1:] for t in own]
        faults = ["blank" if not x.strip() else "duplicate" if (r, x) in said[:i] else None if x.strip()[-1] in ".!?" else "truncated" for i, (r, x) in enumerate(said)]
        numbers = {t[0] for t in own} - {None}
        cost, audit, kept = cheapest(said, faults)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        want = (conv, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
        assert tuple(got[conv]) == want


def test_repaired_turns(spark):
    rows = [(1, 1, "user", "Hi."), (1, 2, "user", "Hello?"), (2, 1, "system", "Be kind."), (None, 1, "assistant", "So.")]
    numbered = number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {tuple(r) for r in repaired_turns(numbered, plan_repairs(numbered)).collect()}
    assert {r for r in got if r[0] is None} == {(None, 1, "I", "user", ""), (None, 2, "K", "assistant", "So.")}
    assert {r for r in got if r[0] == 1} == {(1, 1, "K", "user", "Hi."), (1, 2, "R", "assistant", "Hello?")}
    assert not {r for r in got if r[0] == 2}  # deleting a lone system turn is cheaper than adding two


def test_long_conversation():
    audits, costs = least_audits(["sua" + "uua" * 20_000, "", "-"])
    assert costs == [40_000, 0, 3] and len(audits[0]) == 60_003 + audits[0].count("I") and audits[1:] == ["", "D"]


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_report(turns, turns.select("conv_id")).collect() == []
