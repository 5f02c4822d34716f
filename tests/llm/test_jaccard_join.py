import random

from llm_texts import prose
from plain_words import blank_separated, lower
from uptake.llm import jaccard_join as j
from uptake.llm.components import connected_components


def shingles(text):
    w = blank_separated(lower(text))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    """Shingles and group of each row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for k in range(i):
            if a and 100 * len(a & sets[k]) >= 80 * len(a | sets[k]):
                top[root(i)] = root(k)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc)
    return sorted((doc, len(s), min(ids[root(i)])) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def edited(words, edits, r):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def near_copies():
    r = random.Random(3)
    texts = []
    for g in range(12):
        base = prose(g, r.choice([6, 9, 25, 120, 400])).split()
        texts += [edited(base, r.randint(0, len(base) // 40 + 1), r) for _ in range(r.choice([2, 3, 12]))]
    passage = prose(99, 60)
    return texts + [f"{passage} {prose(200 + i, 150)}" for i in range(20)]


def test_groups_equal_brute_force(spark, odd_texts):
    rows = list(enumerate(odd_texts + near_copies()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = j.near_duplicate_groups(docs)
    assert sorted(map(tuple, found.collect())) == brute(rows)
    # Branches cut into blocks give the same groups.
    assert sorted(map(tuple, j.near_duplicate_groups(docs, block=4).collect())) == brute(rows)


def test_no_documents(no_docs):
    assert j.near_duplicate_groups(no_docs).collect() == []


def test_trie_finds_every_link():
    import numpy as np

    r = random.Random(4)
    sets = [np.array(sorted(r.sample(range(40), r.randint(1, 30)))) for _ in range(80)]
    sets += [np.unique(np.append(s, 40 + i)) for i, s in enumerate(sets)]
    trie = j.Trie(sets)
    found = {frozenset((trie.order[i], trie.order[k])) for i in range(len(sets)) for k in trie.links(i, np.arange(len(sets)) > i)}
    plain = [set(s.tolist()) for s in sets]
    assert found == {frozenset((i, k)) for i in range(len(sets)) for k in range(i) if 100 * len(plain[i] & plain[k]) >= 80 * len(plain[i] | plain[k])}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 102), (101, 100), (200, 200), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_branch_of_near_copies_and_shared_passages():
    import numpy as np
    import pyarrow as pa

    r = np.random.default_rng(1)
    for size in (6, 30):
        bodies = [r.integers(0, 60, r.integers(1, size)) for _ in range(6)]
        sets = []
        for _ in range(60):
            one = bodies[r.integers(6)].copy()
            changed = r.random(len(one)) < r.choice([0, 0.05, 0.15])
            one[changed] = r.integers(0, 60, changed.sum())
            sets.append(np.unique(one).astype(">u8"))
        packed = [s.view(np.uint8).reshape(-1, 8)[:, 8 - j.HASH_BYTES :].tobytes() for s in sets]
        found = j._join_branch(pa.table({"packed": packed, "node": list(range(60)), "grp": list(range(60))}))
        plain = [set(s.tolist()) for s in sets]
        links = [(i, k) for i in range(60) for k in range(i) if 100 * len(plain[i] & plain[k]) >= 80 * len(plain[i] | plain[k])]
        united = list(zip(found["a"].to_pylist(), found["b"].to_pylist()))
        assert {tuple(sorted(pair, reverse=True)) for pair in united} <= set(links)
        assert components(links, 60) == components(united, 60)


def components(links, n):
    names = list(range(n))
    for pair in links:
        a, b = sorted(names[x] for x in pair)
        names = [a if x == b else x for x in names]
    return names


def test_each_set_is_made_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, None)], "doc long, text string")
    sets = j.packed_sets(docs, spark.createDataFrame([(7, 1), (8, 2)], "node long, doc long"))
    assert sets._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sets.collect() == []  # no text has one of these nodes
