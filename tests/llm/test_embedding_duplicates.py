import numpy as np

from gridcast.llm.embedding_duplicates import Quantiser, link_embeddings

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((700, 24))
    near = [b + rng.standard_normal(24) * s for b in base[:120] for s in rng.uniform(0.05, 0.5, 3)]
    data = np.concatenate([base, near, base[:1] + rng.standard_normal((300, 24)) * 0.1, base[:40] * 3, base[:40]])
    data = data.astype(np.float32)[rng.permutation(len(data))]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(5000 + i, v, "x") for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    unit = data.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    counts = linked.sum(axis=1)
    found = np.array([got[i].n_links for i in range(len(data))])
    assert (found <= counts).all() and found.sum() >= 0.995 * counts.sum()
    label = np.arange(len(data))
    while True:
        new = np.minimum(label, np.where(linked, label, len(data)).min(axis=1))
        if (new == label).all():
            break
        label = new
    same = sum(got[i].component_id == label[i] for i in range(len(data)))
    assert same >= 0.99 * len(data)
    for i in range(5000, 5000 + len(odd)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], None), (1, [1.0, 0.0], None), (2, [1.0, 0.1], None), (None, [1.0, 0.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, link_embeddings(df).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)], key=str)
    assert link_embeddings(df.limit(0)).count() == 0


def brute_force_counts(data):
    unit = data.astype(np.float64) / np.linalg.norm(data.astype(np.float64), axis=1, keepdims=True)
    return (unit @ unit.T >= 0.9).sum(axis=1) - 1


def test_uneven_components_and_two_lengths(spark):
    """Components of falling size, as real embeddings have: neighbours then differ mostly along the borders of lists."""
    rng = np.random.default_rng(11)
    sides = []
    for dimensions, n in ((64, 12_000), (16, 300)):
        spectrum = np.arange(1, dimensions + 1) ** -0.7
        base = rng.standard_normal((n // 4, dimensions)) * spectrum
        sides.append((np.repeat(base, 4, axis=0) + 0.35 * rng.standard_normal((n // 4 * 4, dimensions)) * spectrum).astype(np.float32))
    rows = [v.tolist() for side in sides for v in side]
    got = {r.vec_id: r.n_links for r in link_embeddings(spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], SCHEMA)).collect()}
    expected = np.concatenate([brute_force_counts(side) for side in sides])
    assert expected[12_000:].sum() > 0 and [got[i] for i in range(len(rows))] == expected.tolist()


def test_vectors_are_sent_to_few_tasks():
    """Lists share blocks, so the number of tasks a vector meets doesn't grow with the lists it searches."""
    sizes = np.random.default_rng(5).integers(0, 50, 400)
    sizes[7] = 5_000
    first, last = Quantiser(np.zeros((400, 4)), [], np.cumsum(sizes) / sizes.sum()).blocks(6)
    assert (first[0], last[-1]) == (0, 5) and (first <= last).all() and (first[1:] >= last[:-1]).all()
    assert last[7] > first[7] and (last - first)[sizes < 50].sum() <= 5 + last[7] - first[7]
