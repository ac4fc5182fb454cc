import re
from itertools import combinations

from cohortlab.llm.linking import connected_components, group_links
from cohortlab.llm.near_duplicates import NearDuplicateConfig, fewest_matches, near_duplicates

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_set(text):
    words = WORD.findall((text or "").encode().translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def expected(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), c) for i, c in components(sets, links).items()}


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows if r.doc_id is not None)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_documents_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert found(near_duplicates(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one Two"), (5, "ONE two"), (6, "one two three"), (7, "É é"), (8, "é é")]
    rows += [(10 + i, " ".join(words[: 40 + i])) for i in range(12)]
    rows += [(40, "x " * 30_000), (41, "x " * 6)]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, grp string, component_id int")
    assert found(near_duplicates(docs)) == expected(rows)
    assert near_duplicates(docs.limit(0)).count() == 0
    lone = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in lone) == [(0, None), (3, 3), (3, 3)]


def test_large_groups_link_like_all_pairs(spark):
    """A group cut into many blocks connects the same ids as comparing everything with everything."""
    import numpy as np

    def close(payloads):
        values = payloads.to_numpy()
        return lambda i, others: np.abs(values[others] - values[i]) <= 2

    values = [(g, 100 * g + i, (i * 37 % 100) * (1 + (i * 37 % 100) // 60)) for g in (1, 2) for i in range(100)]
    members = spark.createDataFrame(values, "grp long, id long, payload long")
    links = [(a[1], b[1]) for a, b in combinations(values, 2) if a[0] == b[0] and abs(a[2] - b[2]) <= 2]
    want = components([v[1] for v in values], links)
    for block_rows in (7, 30, 1000):
        got = {r.id: r.component for r in connected_components(group_links(members, close, block_rows)).collect()}
        assert {i: got.get(i, i) for i in want} == want


def test_pruning_bound_rises_with_the_evidence():
    config = NearDuplicateConfig()
    bounds = [fewest_matches(n, config.percent / 100, config.miss) for n in (16, 32, 64, 96)]
    assert bounds == sorted(bounds)
    assert 0 < bounds[0] < 12 and 40 < bounds[-1] < 72
