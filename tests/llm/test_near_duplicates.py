import os
import random

import numpy as np

from propel.llm import graph, near_duplicates


def plain_similarity(a, b):
    def shingle(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    a, b = shingle(a), shingle(b)
    return len(a & b) / len(a | b)


def test_links_equal_brute_force_away_from_the_threshold(spark):
    """Families of made-up texts with more and more changed words."""
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for changes in (0, 0, 1, 2, 3, 5, 12, 40):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(200)] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert len(found) == len(texts)
    for i, a in enumerate(texts):
        for j in range(i):
            similar = plain_similarity(a, texts[j])
            if similar >= 0.82:
                assert found[i] == found[j]
            if i // 8 != j // 8:
                assert found[i] != found[j]
    kept = near_duplicates.classes(docs).where("kept").count()
    assert kept == len(set(found.values()))


def test_close_pairs_inside_a_large_family(spark):
    """Made-up pages that share a template, 0.7 alike, among them pairs that are close only to each other."""
    rng = random.Random(5)
    fresh = lambda n: [f"x{rng.randrange(10 ** 9)}" for _ in range(n)]
    template = fresh(204)
    texts = [template + fresh(43) for _ in range(1000)]
    texts += [text[:-15] + fresh(15) for text in texts[:40]]
    assert plain_similarity(" ".join(texts[0]), " ".join(texts[1])) < 0.72
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert found == {i: i if i < 1000 else i - 1000 for i in range(1040)}


def test_similar_pairs_equal_the_pairwise_similarity(spark):
    import pyarrow as pa
    rng = random.Random(6)
    base = [f"w{rng.randrange(30)}" for _ in range(80)] + ["again"] * 40
    texts = [" ".join(base[:rng.randrange(60, 121)]) for _ in range(30)] + ["", "one two"]
    idf = np.linspace(1, 2, near_duplicates.FREQUENCY_SLOTS).astype(np.float32)
    i, j = near_duplicates.similar_pairs(pa.array(texts), pa.array(texts), idf)
    pairs = spark.createDataFrame([(a, b, x, y) for a, x in enumerate(texts) for b, y in enumerate(texts)],
                                  "i long, j long, x string, y string")
    wanted = pairs.where(near_duplicates.similarity(pairs.x, pairs.y, idf) >= near_duplicates.SIMILARITY).collect()
    assert set(zip(i.tolist(), j.tolist())) == {(r.i, r.j) for r in wanted}


def test_draws_agree_as_often_as_texts_are_similar():
    import pyarrow as pa
    idf = np.ones(near_duplicates.FREQUENCY_SLOTS, np.float32)
    words = [f"w{i}" for i in range(4000)]
    pair = pa.array([" ".join(words), " ".join(words[:3000])])
    drawn = near_duplicates.draws(pair, idf)
    assert abs((drawn[0] == drawn[1]).mean() - 0.75) < 0.2


def test_odd_rows(spark):
    rows = [(1, "one two", "a"), (2, "one two", None), (2, "one two", None), (None, "one two", "b"), (3, None, "c"),
            (4, "", "d"), (5, " \n ", "e"), (6, "other " * 50_000, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = sorted(((r.doc_id, r.class_id, r.kept) for r in near_duplicates.classes(docs).collect()), key=str)
    assert got == sorted([(1, 1, True), (2, 1, False), (2, 1, False), (None, 1, False), (3, 3, True), (4, 4, True),
                          (5, 5, True), (6, 6, True)], key=str)
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}


def test_repeated_documents_of_a_table(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").toPandas()
    found = {r.doc_id: r.class_id for r in near_duplicates.document_classes(spark, source).collect()}
    for ids in docs.groupby("text").doc_id.apply(list):
        assert len({found[i] for i in ids}) == 1
