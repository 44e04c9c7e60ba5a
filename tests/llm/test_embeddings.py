import numpy as np

from propel.llm import embeddings


def brute_force(rows):
    ids = [i for i, _ in rows]
    valid = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) for _, v in rows]
    unit = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(48) for ok, (_, v) in zip(valid, rows)])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    lowest = np.array(ids)
    for _ in rows:
        lowest = np.minimum(lowest, np.where(linked, lowest, 10 ** 9).min(axis=1))
    return {(i, int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), lowest)}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(60):
        base = rng.standard_normal(48)
        rows += [base, base, base * 3] + [base + rng.standard_normal(48) * s for s in (0.05, 0.1, 0.2, 0.25, 0.6)]
    rows = [r.tolist() for r in rows] + [None, [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [0.0] * 48]
    rows = list(enumerate(rows))
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, node int")
    got = {tuple(r) for r in embeddings.near_duplicates(vectors).collect()}
    # A pair just above the threshold may be missed by all slices, in 1 of 500 cases.
    assert len(got ^ brute_force(rows)) <= 4
    assert embeddings.near_duplicates(vectors.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((4000, 48))
    y = x + rng.standard_normal((4000, 48)) * rng.uniform(0, 2, (4000, 1))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    turned = x @ embeddings.rotation(48, 512).T
    factors = np.abs(turned).sum(axis=1) / np.sqrt(512) / np.linalg.norm(turned, axis=1)
    estimate, scale = embeddings.estimates(np.where(turned > 0, 1.0, -1.0), factors, y)
    true = (x * y).sum(axis=1)
    assert abs((estimate - true).mean()) < 0.005
    assert (np.abs(estimate - true) <= 5 * scale * np.sqrt(1 - true ** 2) + 0.02).mean() > 0.999
