import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from propel.llm import tables
from propel.llm import tokenizer_alignment as alignment
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def files():
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            out.append(file.read())
    return out


def expected(docs, files):
    first, second = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    value, count, texts = alignment.printable_bytes(), Counter(), []

    def spans(tokens):
        out, at = [], 0
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out, b"".join(data for _, data in tokens)

    for doc_id, text in docs:
        tokens = first.encode(" " + (text or ""), add_special_tokens=False)
        a, joined_a = spans([(i, bytes(value[c] for c in t)) for i, t in zip(tokens.ids, tokens.tokens)])
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b, joined_b = spans([(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or not joined_a == joined_b == f" {text}".encode():
            texts.append((doc_id, [], [], [], []))
            continue
        links, start = [], 0
        for i, x, y in a:
            while b[start][2] <= x:
                start += 1
            at = start
            while at < len(b) and b[at][1] < y:
                links.append((i, b[at][0]))
                at += 1
        count.update(links)
        shared = sorted({t[2] for t in a} & {t[2] for t in b})
        groups = [[[], []] for _ in shared]
        for side, of in ((0, a), (1, b)):
            at = 0
            for i, _, y in of:
                groups[at][side].append(str(i))
                at += y == shared[at]
        texts.append((doc_id, a, b, links, groups))
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    out = []
    for doc_id, a, b, links, groups in texts:
        written = ";".join("|".join(map(",".join, g)) for g in groups)
        out.append((doc_id, len(a), len(b), len(groups), len(links), sum(count[x] == best[x[1]] for x in links),
                    sum(count[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return sorted(out, key=str)


def test_equals_an_alignment_token_by_token(spark, files, monkeypatch):
    docs = [(1, "Tokenisation überall: naïve 東京 \U0001f600!"), (2, "aaaa  bbb\n\n\tc"), (3, None), (3, ""), (None, " "), (5, "x" * 500_000),
            (6, "a ▁ real block"), (7, "<|endoftext|> <s> [INST]"), (8, " " * 20_000 + "end"), (9, "nul \0 ﬁ  "), (9, "aaaa  bbb\n\n\tc")]
    docs += [(i, "many copies of one text") for i in range(20, 60)]
    rows = spark.createDataFrame([(*r, b"") for r in docs], "doc_id long, text string, digest binary")
    want = expected(docs, files)
    assert sorted(map(tuple, alignment.align(rows, *files).collect()), key=str) == want
    monkeypatch.setattr(alignment, "GATHERED_PAIRS", 5)
    assert sorted(map(tuple, alignment.align(rows, *files, block_pairs=20).collect()), key=str) == want
    assert alignment.align(rows.limit(0), *files).count() == 0


def test_equals_an_alignment_token_by_token_in_the_sample(spark, files):
    docs = tables.read(spark, data_dir("sf0.001"), "documents")
    want = expected([(r.doc_id, r.text) for r in docs.collect()], files)
    assert sorted(map(tuple, alignment.aligned_documents(spark, data_dir("sf0.001")).collect()), key=str) == want


def test_every_token_merges_back_to_itself(files):
    """Then the ids are merge ranks, which the faster library relies on."""
    both = alignment.tokenizers(*files)
    special = {t.content for t in both.exact.get_added_tokens_decoder().values()}
    assert all([x.value for x in both.exact.model.tokenize(t)] == [t] for t in both.exact.get_vocab() if t not in special)
