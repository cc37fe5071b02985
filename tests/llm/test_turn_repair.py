"""Repair of conversations against every way to edit them; all turns are made up for the tests."""

import hashlib
import random

from canopy.llm import turn_repair

ROLES, NEXT = ["system", "user", "assistant", " ", "tool"], {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits, lines) of the best repair, from all states and lengths in turn."""
    best = {"": (0, "", ())}

    def insert(found):
        for _ in range(3):
            for last, (cost, edits, lines) in list(found.items()):
                new = NEXT[last]
                way = (cost + 3, edits + "I", lines + ({"u": "user:", "a": "assistant:"}[new],))
                found[new] = min(found.get(new, way), way)
        return found

    for role, text, fault in turns:
        after = {}
        for last, (cost, edits, lines) in insert(best).items():
            ways = [(last, (cost + 4, edits + "D", lines))]
            if fault != "unusable":
                more = 3 if fault == "truncated" else 0
                new = NEXT[last]
                ways.append((new, (cost + 3 + more, edits + "R", lines + ({"u": "user:", "a": "assistant:"}[new] + text,))))
                if role[:1] == new or (role[:1] == "s" and last == ""):
                    ways.append((role[:1], (cost + more, edits + "K", lines + (f"{role}:{text}",))))
            for state, way in ways:
                after[state] = min(after.get(state, way), way)
        best = after
    best = insert(best)
    return min(best[s] for s in ("", "a") if s in best)


def expected(rows):
    """The result for one conversation by plain loops."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not said else "duplicate" if (role, text) in seen else
                 "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, "unusable" if fault in ("blank", "duplicate") else fault))
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    known = {t for t, _, _ in rows if t is not None}
    cost, edits, lines = cheapest(turns)
    return (max(known) - min(known) + 1 - len(known) if known else 0, *counts.values(), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(rng, n, longest):
    for i in range(n):
        size = rng.choice([1, 2, 3, 5, longest])
        for t in range(size):
            role = rng.choice(ROLES + ROLES[1:3] * 3) if rng.random() < 0.4 else ROLES[1 + t % 2]
            yield i, rng.choice([t, t, t, None, t + 5]), rng.choice([role] * 9 + [None]), rng.choice(
                ["Yes.", f"Number {t}!", f"Why {t}?\n", f"and {t}", "", " \t", None, f"{t}\xa0"])


def test_repairs_equal_all_ways_tried(spark):
    rows = list(conversations(random.Random(5), 300, 12)) + [(None, 1, "user", "Hi."), (None, None, None, None)]
    rows += list((1000, t, r, x) for _, t, r, x in conversations(random.Random(6), 40, 9))  # one that is long
    wanted = {}
    for key, *row in rows:
        wanted.setdefault(key, []).append(row)
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    known = spark.createDataFrame([(5,), (-7,), (5000,)], "conv_id long")
    for block in (4, 128):
        got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_conversations(table, known, block=block).collect()}
        nothing = (0,) * 6 + ("", hashlib.sha256().hexdigest())
        assert got == {k: expected(v) for k, v in wanted.items()} | {-7: nothing, 5000: nothing}
    assert turn_repair.repair_conversations(table.limit(0)).count() == 0
