import hashlib
import random
import re
from itertools import pairwise

import pytest

from tripmart.llm import conversation_repair as cr


def repaired_one_by_one(turns: list[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation by Dijkstra-like search over (turns read, state), comparing whole scripts."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0], t[1], hashlib.md5(t[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]+", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(0, ""): (0, "", ())}
    for at in range(len(turns) + 1):
        # Insertions first: twice is enough to come round.
        for _ in range(2):
            for (i, state), (cost, audit, lines) in list(best.items()):
                for role in after[state].replace("s", "") if i == at else "":
                    step = (cost + 2, audit + "I", (*lines, {"u": "user:", "a": "assistant:"}[role]))
                    best[at, role] = min(best.get((at, role), step), step)
        if at == len(turns):
            break
        _, role, text = turns[at]
        for (i, state), (cost, audit, lines) in list(best.items()):
            if i != at:
                continue
            steps = [(state, (cost + 3, audit + "D", lines))]
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                steps += [(r, (cost + 2 + cut, audit + "R", (*lines, {"u": "user:", "a": "assistant:"}[r] + text))) for r in after[state] if r != "s"]
                steps += [(role[0], (cost + cut, audit + "K", (*lines, f"{role}:{text}")))] if role[:1] and role[0] in after[state] else []
            for state_now, step in steps:
                best[at + 1, state_now] = min(best.get((at + 1, state_now), step), step)
    cost, audit, lines = min(best[k] for k in ((len(turns), ""), (len(turns), "a")) if k in best)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Made-up chats, many of them broken; one is long enough for several blocks."""
    draw = random.Random(11)

    def chat(n: int, words: int) -> list[tuple]:
        roles = ["user", "assistant", "system", "tool", " "]
        texts = lambda: draw.choice(["", " \n"]) if draw.random() < 0.1 else f"w{draw.randrange(words)}{draw.choice(['.', '!', '? ', '', '...'])}"
        return [(draw.choice([None, i, i, i, i + 3]), draw.choices(roles, (9, 9, 3, 1, 1))[0], texts()) for i in range(n)]

    return {i: chat(draw.randrange(1, 9), 9) for i in range(400)} | {1000: chat(2600, 10_000)}


def test_repairs_equal_searching_each_conversation(spark, conversations, monkeypatch):
    monkeypatch.setattr(cr, "_BLOCK_BITS", 8)
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    found = cr.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {i: repaired_one_by_one(turns) for i, turns in conversations.items()}


def test_rules_give_the_same_matrices_as_single_turns():
    draw = random.Random(2)
    runs = ["".join(draw.choices("suaxSUAX-", k=draw.randrange(1, 40))) for _ in range(300)] + ["ua" * 500, "-" * 999]
    assert cr.compressed(runs)[1]
    for run, matrix in zip(runs, cr.run_matrices(runs)):
        alone = cr.reduce(cr.then, (cr.TURNS[ord(symbol)] for symbol in run))
        assert {k: (c, cr.flat(e)) for k, (c, e) in matrix.items()} == {k: (c, cr.flat(e)) for k, (c, e) in alone.items()}


def test_null_and_empty_rows(spark):
    schema = "conv_id string, turn long, role string, text string, place string, group int"
    rows = [(None, None, None, None, "x", 1), (None, None, None, None, "x", 1), ("a", 5, "user", "Made up?", None, None)]
    found = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(found[None])[1:] == (0, 2, 0, 0, 1, 6, "DD", empty)
    assert tuple(found["a"])[1:7] == (0, 0, 0, 0, 0, 2) and found["a"].audit == "KI"
    assert cr.repair_conversations(spark.createDataFrame([], schema)).count() == 0
