import numpy as np
import pytest

from cohortlab.llm.embeddings import PivotConfig, near_vectors


def expected(rows, least=0.93):
    sound = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding]
    sound = [r for r in sound if np.isfinite(r.embedding).all() and np.any(r.embedding)]
    links, component = {r.vec_id: set() for r in rows}, {r.vec_id: r.vec_id for r in rows}
    for label in {r.label for r in sound}:
        own = [r for r in sound if r.label == label]
        unit = np.array([np.array(r.embedding, dtype=float) / np.linalg.norm(np.array(r.embedding, dtype=float)) for r in own])
        for i, j in zip(*np.nonzero(unit @ unit.T >= least), strict=True):
            if i != j:
                links[own[i].vec_id].add(own[j].vec_id)
    for start in sorted(links):
        front = [start] if component[start] == start else []
        while front:
            for other in links[front.pop()]:
                if component[other] > start:
                    component[other] = start
                    front.append(other)
    return {i: (len(links[i]), component[i]) for i in links}


@pytest.fixture(scope="module")
def vectors(spark, data_dir):
    """Given vectors and, made up for the test, copies of a third of them at cosines from 0.9 to 1."""
    rng, rows = np.random.default_rng(3), spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").collect()
    out = [(r.vec_id, list(map(float, r.embedding)), r.label) for r in rows]
    for k, r in enumerate(rows[::3]):
        base = np.array(r.embedding, dtype=float) / np.linalg.norm(r.embedding)
        for j in range(1 + k % 4):
            noise = rng.normal(size=len(base))
            noise -= noise @ base * base
            cosine = rng.uniform(0.9, 1)
            copy = cosine * base + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)
            out.append((1_000_000 + 10 * k + j, copy.tolist(), r.label))
    return spark.createDataFrame(out, "vec_id long, embedding array<double>, label int").cache()


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_recall_against_brute_force(vectors, block_rows):
    want = expected(vectors.collect())
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors, PivotConfig(block_rows=block_rows)).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] and got[i][1] >= want[i][1] for i in want)
    found, there = (sum(n for n, _ in x.values()) for x in (got, want))
    assert there > 1000 and found >= 0.95 * there, (found, there)


def test_odd_rows(spark):
    near = [1.0, 0.1, 0.0]
    rows = [(1, near, 1), (2, near, 1), (3, near, 2), (4, near, None), (5, None, 1), (6, [0.0, 0.0, 0.0], 1), (7, [1.0, None, 0.0], 1)]
    rows += [(8, [float("nan"), 1.0, 0.0], 1), (9, [float("inf"), 1.0, 0.0], 1), (10, [], 1), (11, [2.0, 0.2, 0.01], 1), (12, [0.0, 0.0, 1.0], 1)]
    vectors = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors).collect()}
    linked = {1: (2, 1, True), 2: (2, 1, False), 11: (2, 1, False)}
    assert got == {i: linked.get(i, (0, i, True)) for i, *_ in rows}
    assert near_vectors(vectors.limit(0)).count() == 0


def test_very_large_and_small_numbers(spark):
    """Six nearly parallel vectors of any length link with each other, and none with a seventh."""
    near = [[0.1, 0.99], [0.1, 1.0], [1e199, 1e200], [1.1e199, 1e200], [1e-201, 1e-200], [1e-320, 1e-319]]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*near, [1e-200, 1e-201]])], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
    assert got == {**dict.fromkeys(range(6), (5, 0)), 6: (0, 6)}
