import numpy as np

from skylens.llm.similar_vectors import hadamard, similar_vectors


def brute_force(ids, x, least):
    x = x / np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= least
    group = np.array(ids)
    while True:
        new = np.array([group[row].min() for row in linked])
        if (new == group).all():
            return dict(zip(ids, zip((linked.sum(1) - 1).tolist(), group.tolist())))
        group = new


def test_links_and_groups_equal_brute_force(spark):
    """Made-up vectors: copies, scaled copies, close clusters, a loose one, a chain and unrelated ones."""
    rng = np.random.default_rng(4)
    unit = lambda n: (lambda y: y / np.linalg.norm(y, axis=1)[:, None])(rng.normal(size=(n, 64)))
    x = [unit(200)]
    for size, noise in ((80, 0.1), (40, 0.02), (30, 0.22)):
        x.append(unit(1) + noise * unit(size))
    x += [np.repeat(unit(1), 50, 0), unit(1) * np.arange(1, 9)[:, None]]
    a, b = unit(2)
    turn = np.linspace(0, 1.5, 12)[:, None]
    x.append(np.cos(turn) * a + np.sin(turn) * (b - (a @ b) * a) / np.linalg.norm(b - (a @ b) * a))
    x = np.concatenate(x)
    ids = rng.permutation(len(x)).tolist()
    want = brute_force(ids, x, 0.95)
    table = spark.createDataFrame([(i, v.tolist(), 1, 2) for i, v in zip(ids, x)], "vec_id long, embedding array<double>, n_links int, cluster int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table, recall=0.99999).collect()}
    assert found == want
    kept = similar_vectors(table, recall=0.99999).where("kept").count()
    assert kept == len({g for _, g in want.values()})


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, nan]), (7, [inf, 1.0]), (8, [1.0, None]), (None, [1.0, 2.0]), (9, [1e300, 2e300]), (9, [1e300, 2e300])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: tuple(r)[1:] for r in similar_vectors(table).collect()}
    assert found == {i: (2, 1, i == 1) for i in (1, 2, 9)} | {i: (0, i, True) for i in range(3, 9)} | {None: (0, None, True)}
    assert similar_vectors(table.where("false")).count() == 0 and similar_vectors(table.where("vec_id = 3")).count() == 1


def test_hadamard_keeps_lengths_and_undoes_itself():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x) and np.allclose((hadamard(x) ** 2).sum(1), (x**2).sum(1))
