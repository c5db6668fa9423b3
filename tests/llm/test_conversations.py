"""Conversation repair against a plain search over all edits.  The chat turns are made up for the tests."""

from __future__ import annotations

import collections
import functools
import hashlib
import random

from channelwise.llm import conversations

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain(rows):
    """What ``report`` should say of one conversation, by trying every edit of every row."""
    rows = sorted(((t, r or " " if r is None else r, x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(i, last, inserts):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserts < 3:
            for initial, name in (("u", "user"), ("a", "assistant")):
                if (last, initial) in AFTER and (found := best(i, initial, inserts + 1)):
                    ways.append((5 + found[0], "I" + found[1], (f"{name}:", *found[2])))
        if i < len(rows):
            _, role, text = rows[i]
            if found := best(i + 1, last, 0):
                ways.append((2 + found[0], "D" + found[1], found[2]))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                for initial, name, price, edit in ((role[:1], role, 0, "K"), ("u", "user", 1, "R"), ("a", "assistant", 1, "R")):
                    if (last, initial) in AFTER and (found := best(i + 1, initial, 0)):
                        ways.append((price + more + found[0], edit + found[1], (f"{name}:{text}", *found[2])))
        return min(ways) if ways else None

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    n = collections.Counter(faults)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def reports(spark, rows, memory=conversations.MEMORY):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, edit int").repartition(3)
    found = conversations.report(conversations.repair(df, memory)).collect()
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: tuple(r)[1:] for r in found}


def test_cheapest_edits(spark):
    rng = random.Random(8)
    rows, by = [], collections.defaultdict(list)
    for conv in [None, *range(2**60, 2**60 + 600)]:
        for i in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No! ", "cut off", "", " \n", None, f"Point {i}.", f"Point {i}", "é?\t"])
            turn = rng.choice([i, i, i, i + 2, None])
            rows.append((conv, turn, role, text, "x", 1))
            by[None if conv is None else str(conv)].append((turn, role, text))
    found = reports(spark, rows)
    assert found == {conv: plain(own) for conv, own in by.items()}


def test_long_conversation_over_many_batches(spark):
    """One conversation holds most rows and one text is very long; its notes and rows leave memory."""
    rows = [(1, i, "user" if i % 3 else "assistant", "word " * 60_000 + "." if i == 7 else f"Line {i}.", "", 0) for i in range(240)] + [(2, 0, "user", "Hi.", "", 0)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = reports(spark, rows, memory=1 << 12)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found["1"] == plain([r[1:4] for r in rows if r[0] == 1])
    assert found["2"][5:7] == (2, "D")


def test_no_rows(spark):
    assert reports(spark, []) == {}
