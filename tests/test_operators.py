"""Operators against brute-force Python versions on small, odd inputs."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from channelwise.operators.constraints import Check, conflicting_keys, failed, flag_keys, passed, repeated_keys, with_reasons
from channelwise.operators.copies import content_digest, copy_survivors, extra_copies


def _random_rows(n, seed):
    rnd = random.Random(seed)
    words = ["a", "A", "b", None, "", "B "]
    rows = []
    for i in range(n):
        file = rnd.choice(["f1", "f2", "f3"])
        rows.append((file, rnd.randint(2, 30), rnd.choice(words), rnd.choice(words)))
    # replays: identical rows at the same position
    rows += rows[: n // 5]
    return rows


SCHEMA = "export_file string, line_no long, k string, v string"


def _fold(x):
    return None if x is None else x.upper()


def _dedupe_positions(rows):
    """Rows at one position must be identical (a replayed file): keep the first seen."""
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1]), r)
    return [r for r in rows if seen[(r[0], r[1])] == r]


def test_copy_survivors_and_extra_copies_match_brute_force(spark):
    for seed in range(3):
        rows = _dedupe_positions(_random_rows(80, seed))
        df = spark.createDataFrame(rows, SCHEMA)
        groups = {}
        for r in rows:
            groups.setdefault((_fold(r[2]), _fold(r[3])), []).append(r)
        expected_survivors = sorted(min(g, key=lambda r: (r[0], r[1])) for g in groups.values())
        got = sorted(tuple(r) for r in copy_survivors(df, ["k", "v"]).collect())
        assert got == expected_survivors
        expected_extra = Counter()
        for g in groups.values():
            first = min(g, key=lambda r: (r[0], r[1]))
            rest = list(g)
            rest.remove(first)
            expected_extra.update(r[2] for r in rest)
        got_extra = Counter(r[0] for r in extra_copies(df, ["k", "v"], F.col("k")).collect())
        assert got_extra == expected_extra


def test_repeated_keys_ignore_case_and_nulls(spark):
    df = spark.createDataFrame([("A",), ("a",), ("b",), (None,), (None,), ("",), ("",)], "k string")
    got = sorted(r[0] for r in repeated_keys(df, F.col("k")).collect())
    assert got == ["", "A"]


def test_conflicting_keys_equal_repeated_keys_of_survivors(spark):
    for seed in range(3):
        df = spark.createDataFrame(_dedupe_positions(_random_rows(60, seed)) + [("f4", 2, "once", "x"), ("f4", 3, "ONCE", "X")], SCHEMA)
        survivors = copy_survivors(df, ["k", "v"])
        expected = sorted(r[0] for r in repeated_keys(survivors, F.col("k")).collect())
        assert expected and sorted(r[0] for r in conflicting_keys(df, F.col("k"), ["k", "v"]).collect()) == expected


def test_rows_without_a_key_are_spread_in_the_conflict_join(spark):
    """Three quarters of the rows have a NULL or empty key; the shuffle join still deals them evenly."""
    keys = [None, "", None, "", None, "", "k"]
    rows = [(i, f"k{i // 2}" if keys[i % 7] == "k" else keys[i % 7]) for i in range(7000)] + [(7000, "Twice"), (7001, "tWICE")]
    df = spark.createDataFrame(rows, "n int, k string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        flagged = flag_keys(df, F.col("k"), repeated_keys(df, F.col("k")), "repeated", ["n"])
        got = flagged.select("n", "repeated", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.n: r.repeated for r in got} == {n: k == "" or n >= 7000 for n, k in rows} and len(got) == len(rows)
    sizes = Counter(r.task for r in got)
    assert len(sizes) == 8 and max(sizes.values()) < 2 * len(rows) / 8


def test_reasons_name_every_failed_check(spark):
    df = spark.createDataFrame([(1, None), (-1, "x"), (None, "y")], "a int, b string")
    checked = with_reasons(
        df, [Check("negative_a", F.col("a") < 0), Check("missing_b", F.col("b").isNull()), Check("missing_a", F.col("a").isNull())]
    )
    assert sorted(tuple(r.reasons) for r in failed(checked).collect()) == [("missing_a",), ("missing_b",), ("negative_a",)]
    assert passed(checked).count() == 0


def test_hot_copy_group_is_reduced_before_the_shuffle(spark):
    # A third of all rows repeat one order line (as a runaway retry would).
    hot = [("hot.csv", 2 + i, "TXN1", "same") for i in range(3000)]
    rest = [("f.csv", 2 + i, f"TXN{i + 10}", "x") for i in range(6000)]
    df = spark.createDataFrame(hot + rest, SCHEMA).repartition(8)
    survivors = copy_survivors(df, ["k", "v"])
    assert survivors.count() == 6001
    assert [tuple(r) for r in survivors.filter("k = 'TXN1'").collect()] == [("hot.csv", 2, "TXN1", "same")]
    assert extra_copies(df, ["k", "v"], F.col("k")).count() == 2999
    plan = survivors._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_copies_are_grouped_by_a_short_digest(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc"), ("AB", "C")]
    df = spark.createDataFrame(rows, "k string, v string")
    assert df.select(content_digest(["k", "v"]).alias("d")).distinct().count() == 5
    placed = spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], SCHEMA)
    plan = copy_survivors(placed, ["k", "v"])._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\), ENSURE", plan)
    assert keys and all(len(k.split(",")) == 2 for k in keys)  # the digest and the number of partitions
