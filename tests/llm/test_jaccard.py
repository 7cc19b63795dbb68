"""Near copies against a comparison of all pairs, over small corpora made here."""

import random
import re

import pytest

from fleetlens.llm import jaccard
from fleetlens.llm.components import components


def groups(rows: list, n: int, percent: int) -> dict:
    """Compare each text with each."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return {d: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if root[j] == root[i])) for i, (d, _) in enumerate(rows)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}É" for i in range(300)]
    base = [rng.choices(words, k=rng.choice([3, 8, 40, 150])) for _ in range(8)]
    passage = rng.choices(words, k=40)
    texts = [None, "", "  \n", "One", "one", "ONE two", "one two three four five"]
    for _ in range(120):  # copies with a few words changed: some alike enough, some linked only through others
        w = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            w[rng.randrange(len(w))] = rng.choice(words)
        texts.append(" ".join(w))
    texts += [" ".join(rng.choices(words, k=20) + passage) for _ in range(15)]
    rows = list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as signature")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_copies(docs).collect()}
    assert got == groups(rows, 5, 80)


def test_long_texts_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for size in (900, 1100, 2300, 4500):  # around the sizes at which sets get larger bit maps
        base = rng.choices(words, k=size)
        for share in (0, 0.01, 0.018, 0.021, 0.023, 0.03):  # near both sides of the threshold
            w = list(base)
            for at in rng.sample(range(size), int(size * share)):
                w[at] = rng.choice(words)
            texts.append(" ".join(w))
        texts.append(" ".join(base[: int(size * 0.81)]))
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == groups(rows, 5, 80)


def test_empty_table_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None)], "doc_id long, text string")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_copies(docs).collect()]
    assert sorted(got, key=str) == [(7, 1, 7), (7, 1, 7), (None, 0, None), (None, 1, 7)]
    assert jaccard.near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (50, 50), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 90, 90: 90, 50: 50}
