"""The hash tree against one that is built whole, and every fold against a tree built anew."""

from __future__ import annotations

import hashlib

import pytest

from channelwise.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, i):
    """Root of ``nodes`` and the siblings on the way up from node ``i``."""
    siblings = []
    while len(nodes) > 1:
        at = i // 8 * 8
        siblings += [d for k, d in enumerate(nodes[at : at + 8], at) if k != i]
        nodes, i = [h(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], i // 8
    return nodes[0], siblings


def expected(rows):
    """rows: (doc_id, source, lang, n_chars, text, received)."""
    trees = {}
    for r in rows:
        trees.setdefault("" if r[2] is None else "=" + r[2], []).append((r[0] is not None, r[0] or 0, plain_leaf(r[:5]), plain_leaf((*r[:4], r[5]))))
    names = sorted(trees, key=str.encode)
    trees = {t: sorted(trees[t]) for t in names}
    tops = [climb([r[2] for r in trees[t]], 0)[0] for t in names]
    out = []
    for k, t in enumerate(names):
        digests = [r[2] for r in trees[t]]
        for i, (known, doc_id, leaf, now) in enumerate(trees[t]):
            sub, low = climb(digests, i)
            root, high = climb(tops, k)
            folded = climb([*tops[:k], climb([*digests[:i], now, *digests[i + 1 :]], i)[0], *tops[k + 1 :]], k)[0]
            out.append((doc_id if known else None, leaf, sub, root, h(*low, *high), folded, folded == root))
    return sorted(out, key=repr)


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, pos int, size int, digest string, now string"


@pytest.mark.parametrize("levels", [1, 4])
def test_every_row_folds_to_the_root(spark, levels):
    """With one level a block, the tree needs several layers of blocks."""
    texts = ["", None, "Öl", "a" * 100_000, "Same", "Same"]
    rows = []
    for i in range(330):
        lang = ["en", "en", "en", "de", None, "é"][i % 6] if i < 100 else "en"
        text = texts[i % len(texts)]
        rows.append((2**60 + i, None if i % 9 == 0 else f"s{i % 4}", lang, i, text, text.lower() if text and i % 3 == 0 else text))
    rows += [(None, "s", "en", None, "no id", "no id"), (5, "s", "fr", 1, "alone", "changed"), (5, "s", "en", 1, "twice", "twice"), (5, "s", "en", 1, "twice", "twice")]
    df = spark.createDataFrame([(*r, "x", 1, 2, "y", "z") for r in rows], COLUMNS).repartition(5)
    assert sorted((tuple(r) for r in manifest.verify(df, "received", levels=levels).collect()), key=repr) == expected(rows)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None, "x", 1, 2, "y", "z")], COLUMNS)
    (row,) = manifest.verify(one, "received").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("1:1----") and row.proof_sha256 == h("") and row.verified
    assert manifest.verify(one.limit(0), "received").collect() == []
