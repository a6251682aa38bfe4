"""Conversation repair against an exhaustive search, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from trendlens.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string"
BLANKS = " \t\n\x0b\f\r"


def slow_repair(turns):
    """Looks at edits in order of cost and spelling until a sound conversation comes out."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(BLANKS)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, initials, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if not re.fullmatch("s?(ua)*u?", initials) or len(initials) > 2 * len(turns) + 2:
            continue
        options = [("I", 2, at, role[0], (f"{role}:",)) for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            options.append(("D", 3, at + 1, "", ()))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                options.append(("K", extra, at + 1, role[0], (f"{role}:{text}",)))
                options += [("R", 2 + extra, at + 1, new[0], (f"{new}:{text}",)) for new in ("user", "assistant")]
        for edit, price, to, initial, line in options:
            heapq.heappush(queue, (cost + price, audit + edit, to, initials + initial, lines + line))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations():
    rng = random.Random(11)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Fine.", "Why?", "and then", "", " \n", None, "Good! \t", "no end,"]
    found = {}
    for conv_id in range(250):
        numbers = [rng.choice([i, i, i + 1, 3 * i, None]) for i in range(rng.randint(1, 6))]
        found[conv_id] = [(n, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {n}.") for n in numbers]
    return found


def test_every_conversation_gets_its_cheapest_repair(spark):
    found = made_up_conversations()
    rows = [(c, *t, 1, "clash") for c, turns in found.items() for t in turns]
    random.Random(2).shuffle(rows)
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: slow_repair(turns) for c, turns in found.items()}


@pytest.mark.parametrize("role", ["user", "assistant"])
def test_long_runs_of_one_role(spark, role):
    """A made-up conversation in which only one side speaks: an answer is added to each turn."""
    rows = [(1, i, role, f"Line {i}.", 0, "") for i in range(5000)]
    row = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    # Two added turns cost as much as a renamed pair.
    assert row.cost == 5000 and row.illegal == 4999
    assert len(row.audit) == 5000 + row.audit.count("I")
    assert row.audit.count("I") * 2 + row.audit.count("R") * 2 + row.audit.count("D") * 3 == 5000


def test_conversations_without_turns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hello.", 0, ""), (None, 5, "user", None, 0, "")], SCHEMA)
    names = spark.createDataFrame([(1,), (7,), (7,)], "conv_id int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(rows, names).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[7] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got[None] == (0, 1, 0, 0, 0, 3, "D", nothing)
    assert got[1][5:7] == (2, "KI") and len(got) == 3
    assert repair_conversations(rows.limit(0)).count() == 0
