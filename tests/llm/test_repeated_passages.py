import random

from propel.llm import repeated_passages


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n)).capitalize() + "."


def test_a_passage_stays_in_the_first_document_only(spark):
    rng = random.Random(8)
    passage = " ".join(sentence(rng, 12) for _ in range(5))
    common = sentence(rng, 6)
    rows = []
    for i in range(30):
        own = [" ".join(sentence(rng, 9) for _ in range(4)) for _ in range(2)]
        middle = passage.upper() if i == 7 else passage
        rows.append((i, f"{own[0]} {middle} {own[1]}\n{common}" if i % 3 else f"{own[0]} {own[1]}\n{common}"))
    got = {r.doc_id: r for r in repeated_passages.deduplicate(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        if i % 3 and i > 1:
            (span,) = got[i].removed
            assert text[span.start:span.end].strip().lower() == passage.lower()
            assert got[i].text == text[:span.start] + text[span.end:]
        else:
            assert (got[i].text, got[i].removed) == (text, [])


def test_a_passage_that_begins_and_ends_inside_sentences(spark):
    rng = random.Random(9)
    head, whole, tail, common = sentence(rng, 40), sentence(rng, 12), sentence(rng, 50), sentence(rng, 12)
    copied = " ".join([*head.split()[-30:], whole, *tail.split()[:35]])
    rows = [(1, f"{head} {whole} {tail} {common}"), (2, f"Own words {copied} and more. {common} {sentence(rng, 30)}"),
            (3, f"{head} {whole} {tail} {common}")]
    got = {r.doc_id: r for r in repeated_passages.deduplicate(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == ""
    assert got[2].text == rows[1][1].replace(f"{copied} ", "")


def test_equals_a_search_for_every_stretch_of_words(spark):
    """Later documents copy 40 to 120 words, cut anywhere, from earlier ones into their own text."""
    rng = random.Random(12)
    rows = [" ".join(sentence(rng, rng.randrange(3, 13)) for _ in range(60)) for _ in range(12)]
    for _ in range(40):
        text = []
        for _ in range(3):
            source = rng.choice(rows[:12]).split()
            start, size = rng.randrange(len(source) - 130), rng.randrange(40, 120)
            text += [*(sentence(rng, 8) for _ in range(2)), sentence(rng, 5)[:-1], *source[start:start + size]]
        rows.append(f"{" ".join(text)} {sentence(rng, 2)}")
    seen, want = set(), []
    for text in rows:
        words = text.split()
        keys = [tuple(w.lower() for w in words[i:i + 25]) for i in range(len(words) - 24)]
        gone = {i + j for i, key in enumerate(keys) if key in seen for j in range(25)}
        seen.update(keys)
        want.append([w for i, w in enumerate(words) if i not in gone])
    got = repeated_passages.deduplicate(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert [r.text.split() for r in sorted(got)] == want


def test_texts_without_an_id_that_begin_alike(spark):
    rng = random.Random(10)
    header, own = sentence(rng, 40), [sentence(rng, 30) for _ in range(2)]
    docs = spark.createDataFrame([(None, f"{header} {text}") for text in own], "doc_id long, text string")
    left = sorted(r.text for r in repeated_passages.deduplicate(docs).collect())
    assert left in [sorted([f"{header} {own[0]}", own[1]]), sorted([own[0], f"{header} {own[1]}"])]


def test_odd_rows(spark):
    long = " ".join(f"v{i}" for i in range(60)) + "."
    rows = [(None, long, 1), (4, long, 2), (2, None, 3), (3, " \n ", 4), (3, "", 4), (9, long * 2000, 5), (4, long, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed int")
    got = sorted(((r.doc_id, r.text) for r in repeated_passages.deduplicate(docs).collect()), key=str)
    assert got == sorted([(None, ""), (4, long), (4, long), (2, None), (3, " \n "), (3, ""), (9, long * 2000)], key=str)
    assert repeated_passages.deduplicate(docs.limit(0)).count() == 0
