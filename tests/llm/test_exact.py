"""Operators with an exact answer, against plain versions on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channelwise.llm import decontamination, mixing, page_quality, repeated_text, similar_texts, tables, token_files

SPACE = r"[^\x20\x09-\x0D]+"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t", "a", "A", "a b", "a b c a b c", "x" * 3000, "é ü\n\nß  ", "same text " * 40, "same text " * 40]


def frame(spark, texts):
    """Documents with a source that repeats, a NULL source, and extra columns that could clash."""
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "x", i, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string, n long, score double")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def near_texts():
    """Copies of one text with a few words changed, and odd texts."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(60)]
    out = list(ODD)
    for _ in range(120):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = f"z{rng.randrange(40)}"
        out.append(" ".join(words))
    return out


def test_similar_texts_lose_no_link(spark, near_texts):
    sets = []
    for t in near_texts:
        w = re.findall(SPACE, (t or "").translate(FOLD))
        sets.append({tuple(w[j : j + 3]) for j in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    parent = list(range(len(sets)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    found = similar_texts.group(frame(spark, near_texts), similar_texts.Rule(3, 90), counters=1 << 14)
    assert rows_of(found) == [(i, len(s), top(i)) for i, s in enumerate(sets)]


def test_repeated_text_goes_byte_by_byte(spark):
    rng = random.Random(2)
    parts = ["".join(rng.choice("abé \n") for _ in range(rng.choice([30, 49, 50, 51, 140]))) for _ in range(12)]
    texts = ODD + ["".join(rng.choice(parts) if rng.random() < 0.5 else "".join(rng.choice("abcdé ") for _ in range(40)) for _ in range(5)) for _ in range(60)]
    raw = [(t or "").encode() for t in texts]
    first = {}
    for i, r in enumerate(raw):
        for k in range(len(r) - 49):
            first.setdefault(r[k : k + 50], i)
    expected = []
    for i, r in enumerate(raw):
        gone = np.zeros(len(r) + 2, bool)
        for k in range(len(r) - 49):
            if first[r[k : k + 50]] < i:
                gone[k + 1 : k + 51] = True
        kept = bytes(b for b, g in zip(r, gone[1:]) if not g)
        expected.append((i, len(r), len(r) - len(kept), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert rows_of(repeated_text.remove_repeats(frame(spark, texts))) == expected


def test_benchmark_windows_are_found_word_by_word(spark):
    long = " ".join(f"w{i}" for i in range(30))
    texts = ODD + ["one two three four five", "a " * 16, f"x {long}", "the the", "B one two"]
    items = ["one two", "a " * 13, None, "...", " ".join(f"W{i}" for i in range(5, 25)), "the", "one two", "w3 w4 w5 w6 w7 w8 w9"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    windows = collections.defaultdict(set)
    for i, t in enumerate(items):
        w = split(t)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[k : k + n])].add(str(i))
    expected = []
    for i, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= own
        expected.append((i, len(w), len(hit), sorted(found), len(found)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert rows_of(decontamination.find_overlaps(frame(spark, texts), benchmark)) == expected


def test_text_measures_and_shared_lines(spark):
    texts = ODD + ["a b c d e f a b c d e", "one # two\none # two\nthree"] + [f"Home | About\n{' '.join(f'k{i}{j}' for j in range(12))}" for i in range(40)]
    texts += [f"Home | About | Contact us | Imprint and terms\nn{i} a b c d e f" for i in range(70)]
    got = {r["doc_id"]: r for r in page_quality.judge(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        w, lines = re.findall(SPACE, t), [x for x in t.split("\n") if re.search(SPACE, x)]
        runs = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][1:6]) == expected
        assert got[i]["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert all(got[i]["kept"] for i in range(len(ODD) + 2, len(ODD) + 42))
    assert not any(r["kept"] for r in got.values() if r["base_failed"])


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = ODD + ["w " * (5 + i % 9) for i in range(200)]
    plan = mixing.plan_mix(frame(spark, texts)).toPandas()
    again = mixing.plan_mix(frame(spark, texts)).toPandas()
    assert plan.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert plan["size"].sum() == sum(len((t or "").split()) for t in texts) and (plan.taken <= 2 * plan["size"]).all()
    per_source = plan.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(per_source.target - per_source.taken) <= 1).all()
    assert per_source.target.sum() == pytest.approx(1.5 * plan["size"].sum())


def test_mix_and_near_copies_treat_rows_with_null_or_equal_ids_one_by_one(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(40)]
    ids = [None] * 10 + [7] * 10 + list(range(100, 120))
    rows = spark.createDataFrame([(d, t, "s") for d, t in zip(ids, texts)], "doc_id long, text string, source string")
    taken = collections.Counter(r.text for r in mixing.mix(rows).collect())
    assert set(taken) == set(texts) and max(taken.values()) <= 2 and sum(taken.values()) == 60
    copies = rows.union(rows).union(spark.createDataFrame([(3, texts[0], "s"), (5, texts[25], "s")], rows.schema))
    kept = {r.text: r.doc_id for r in similar_texts.keep_first(copies, similar_texts.Rule(3, 90)).collect()}
    assert kept == dict(zip(texts, ids)) | {texts[0]: 3, texts[25]: 5}
    assert similar_texts.keep_first(copies, similar_texts.Rule(3, 90)).count() == 40


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ODD + ["a   b", "a \t \t b", "x\n  y", " lead", "trail  ", "don't  we'll 12 %%"]
    # Made-up texts that spell out the tokenizer's own end mark.
    texts += ["<|endoftext|>", "one <|endoftext|> two<|endoftext|>three", "one  <|endoftext|>  two", "<|endoftext|> two <|endoftext|>", "one <|endoftext|>"]
    expected, start = [], 0
    for i, t in enumerate(texts):
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows_of(token_files.tokenized(frame(spark, texts), path)) == expected


def test_nothing_to_find_in_a_benchmark_without_words(spark):
    docs = frame(spark, ["one two three " * 10, None, ""])
    for benchmark in ([], [("q", None), ("r", " .. ")]):
        found = decontamination.find_overlaps(docs, spark.createDataFrame(benchmark, "item_id string, text string")).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in found) == [(0, 30, 0, []), (1, 0, 0, []), (2, 0, 0, [])]
        assert decontamination.keep_clean(docs, spark.createDataFrame(benchmark, "item_id string, text string")).count() == 3


def test_documents_of_shared_lines_go_and_number_tables_stay(spark):
    """``kept`` against a plain count of the texts of a host that hold each line."""
    rng = random.Random(6)
    menu = [f"Menu entry {i} with several words in it" for i in range(6)]
    texts = ["\n".join([*menu, f"only line {i} of this page says something"]) for i in range(30)]
    texts += ["\n".join(" ".join(str(rng.randrange(10**6)) for _ in range(6)) for _ in range(8)) for _ in range(40)]
    texts += ["\n".join([menu[0], *(f"own {rng.random()} sentence {rng.random()} and {rng.random()}" for _ in range(5))]) for i in range(30)]
    df = spark.createDataFrame([(i, t, None if i % 2 else "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    holders = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for line in t.split("\n"):
            holders[i % 2, line].add(t)
    expected = {}
    for i, t in enumerate(texts):
        lines = t.split("\n")
        left = sum(len(x) for x in lines if len(holders[i % 2, x]) <= 10)
        expected[i] = left >= 0.5 * sum(map(len, lines))
    found = {r.doc_id: r.kept for r in page_quality.judge(df, most_documents=10).collect()}
    assert found == expected and set(expected.values()) == {True, False}
    assert all(found[i] for i in range(30, 100)) and not any(found[i] for i in range(30))


def test_token_files_hold_the_order_of_the_mix(spark, scratch_dir):
    docs = frame(spark, [f"text number {i} " * (i % 5 + 1) for i in range(200)])
    mixing.mix(docs).write.parquet(f"{scratch_dir}/mixed")
    mixed = spark.read.parquet(f"{scratch_dir}/mixed")
    placed = tables.with_position(mixed, "place")
    order = [r.doc_id for r in placed.orderBy("place").collect()]
    for name, rows, by in (("sorted", placed, "place"), ("as-stored", mixed, None)):
        written = token_files.write(rows, f"{scratch_dir}/{name}", token_files.default_tokenizer(), 2, order=by)
        stored = [i for s in written.shards for i in np.array(token_files.flat(written.folder, s.name, "documents", "<i8")).tolist()]
        assert stored == order != sorted(order)


def test_positions_without_files(spark):
    """Rows that come from no file are stored first; a row keeps its columns."""
    rows = spark.range(50).withColumn("place", F.col("id") * 2).repartition(4)
    found = tables.with_position(rows, "at").collect()
    assert len({r["at"] for r in found}) == 50 and all(r.place == 2 * r.id for r in found)


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    for result in (repeated_text.remove_repeats(docs), similar_texts.group(docs), similar_texts.keep_first(docs), mixing.plan_mix(docs), mixing.mix(docs),
                   page_quality.judge(docs), token_files.tokenized(docs, token_files.default_tokenizer())):
        assert result.collect() == []


def test_a_passage_that_most_documents_share_goes_from_all_but_one(spark):
    """One passage in nearly every text, ids above 2**53 and a NULL id; small Arrow batches split its rows."""
    passage = "This passage of well over fifty bytes stands in most of the documents here. "
    texts = [f"{i} begins so. {passage if i % 10 else ''}And text {i * 7919} ends it." for i in range(300)]
    first = 2**60
    rows = [(None if i == 1 else first + i, t) for i, t in enumerate(texts)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = {r.doc_id: r for r in repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for doc_id, text in rows:
        raw, before = text.encode(), {t[k : k + 50] for i, t in rows if i is not None and doc_id is not None and i < doc_id for k in range(len(t) - 49)}
        gone = {k + j for k in range(len(raw) - 49) if raw[k : k + 50].decode() in before for j in range(50)}
        kept = bytes(c for k, c in enumerate(raw) if k not in gone)
        assert (found[doc_id].n_removed, found[doc_id].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
    assert sum(r.n_removed > 50 for r in found.values()) == 268
