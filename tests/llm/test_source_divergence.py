import random
import re
from collections import Counter, defaultdict

from propel.llm import source_divergence, tables
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least=10):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(values)]
    return sorted(out)


def test_equals_a_sum_over_all_terms(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}é" for a in "abcdefghijklmnopqrst" for b in "UVWXYZ"] + ["Ünter", "straße"]
    rows = []
    for _ in range(400):
        lang, source = rng.choice(["en", "de", None, "", "rare"]), rng.choice(["a", "b", "", None, "é", "z"])
        own = vocabulary[:40] if source == "a" else vocabulary
        text = " 7,".join(own[min(int(rng.expovariate(0.05)), len(own) - 1)] for _ in range(rng.randrange(60)))
        rows.append((lang, source, rng.choice([None, ""]) if lang == "rare" else text))
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence.compare_sources(docs).collect())) == expected(rows)
    monkeypatch.setattr(source_divergence, "SLICE_TERMS", 50)
    assert sorted(map(tuple, source_divergence.compare_sources(docs).collect())) == expected(rows)


def test_equals_a_sum_over_all_terms_in_the_sample(spark):
    docs = tables.read(spark, data_dir("sf0.01"), "documents")
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert sorted(map(tuple, source_divergence.compare_sources(docs).collect())) == expected(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([("en", "a", "word " * 100_000, 1), ("en", "b", None, 2)], "lang string, source string, text string, term int")
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0
    assert sorted(map(tuple, source_divergence.compare_sources(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_shares_stay_exact_for_huge_counts():
    assert source_divergence.share(10 ** 13, 10 ** 14, 10 ** 6) == 1 + 10 ** 9 * (10 ** 13 + 2) // (10 ** 14 + 2 * 10 ** 6)
