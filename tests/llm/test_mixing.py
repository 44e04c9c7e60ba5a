import random
from collections import defaultdict

from pyspark.sql import functions as F

from propel.llm import mixing


def fill(sizes, weights):
    """Targets by sharing out the excess again and again."""
    total, target, capped = sum(sizes), [0.0] * len(sizes), set()
    while True:
        left = total - sum(3 * sizes[i] for i in capped)
        free = sum(w for i, w in enumerate(weights) if i not in capped)
        target = [3.0 * s if i in capped else left * weights[i] / free for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if target[i] > 3 * s + 1e-9}
        if not over:
            return target
        capped |= over


def test_targets_are_met_and_positions_follow_the_schedule(spark):
    rng = random.Random(4)
    counts = {"a": 200, "b": 5000, "c": 300, "d": 900, None: 100}
    rows = [(i, s, int(rng.lognormvariate(4, 1))) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.curriculum(docs).collect()
    assert len(got) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and len(r.positions or []) == r.copies
        assert all(0 <= p <= 1 for p in r.positions or [])
    want = dict(zip(counts, fill([size[s] for s in counts], [5, 2, 1, 5, 2])))
    for s in counts:
        assert abs(target[s] - want[s]) < 1e-6 * want[s] + 1e-6
        assert abs(taken[s] - target[s]) <= 0.01 * size[s]
    early = sum(r["size"] for r in got for p in r.positions or [] if r.source == "d" and p < 0.25)
    assert abs(early / taken["d"] - 1.3 / 4) < 0.05


def test_mixed_documents_keep_their_columns_and_reruns_agree(spark):
    rows = [(i, "one two three" if i % 7 else None, "s" if i % 3 else None, i) for i in range(300)] + [(5, "x y", "s", 9)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    first, again = mixing.mixed(docs), mixing.mixed(docs.repartition(5))
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0
