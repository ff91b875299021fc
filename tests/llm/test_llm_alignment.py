"""Tokenizer alignment against a plain count over made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from martforge.llm import token_alignment

TEXTS = [
    "The quick brown fox, it's 1234 times quicker!", "the the the\n\n  the", "naïve café — 東京タワー 🙂", "x" * 40, None, "",
    "a  b \t c d", "ﬁne ①", "<|endoftext|> <s> </s>", "The quick brown fox", "The quick brown fox", " leading", "0x" + "9f3a7c" * 30,
    "한국어 문장입니다. Привет, мир!", "\n", " ",
]


@pytest.fixture
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def groups_of(text, a, b):
    """Lists of (A ids, B ids), found by walking through both token lists."""
    if not text:
        return []
    whole = (" " + text).encode()
    x = a.encode(" " + text, add_special_tokens=False)
    x_bytes = [bytes(token_alignment.byte_letters()[c] for c in t) for t in x.tokens]
    y = b.encode(text)
    y_bytes = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(y, map(b.id_to_piece, y))]
    if b"".join(x_bytes) != whole or b"".join(y_bytes) != whole:
        return []
    out, i, j, at, to = [([], [])], 0, 0, 0, 0
    while i < len(x.ids) or j < len(y):
        if at <= to and i < len(x.ids):
            out[-1][0].append(x.ids[i])
            at, i = at + len(x_bytes[i]), i + 1
        else:
            out[-1][1].append(y[j])
            to, j = to + len(y_bytes[j]), j + 1
        if at == to and i + j < len(x.ids) + len(y):
            out.append(([], []))
    return out


def expected(rows, paths):
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    groups = [groups_of(t, a, b) for _, t in rows]
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in groups]
    count = Counter(p for own in links for p in set(own))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for (doc_id, _), g, own in zip(rows, groups, links):
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in g)
        yield (doc_id, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own), sum(count[p] == best[p[0]] for p in own),
               sum(count[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if text else ""), text


def test_large_groups_and_long_texts_give_the_same_links(paths, monkeypatch):
    own = token_alignment.Aligner(*paths)
    groups = [own.groups(t) for t in TEXTS]

    def totals():
        found = [own.links(*g) for g in groups if g]
        return [sum((Counter({p: n}) for p, n in zip(pairs.tolist(), times.tolist())), Counter()) for pairs, times in found]

    plain = totals()
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 1)
    assert totals() == plain
    monkeypatch.setattr(token_alignment, "LONG_TEXT", 0)
    assert all(str(own.groups(t)) == str(g) for t, g in zip(TEXTS, groups))


@pytest.mark.parametrize("small", [False, True])
def test_counts_match_plain_counting(spark, paths, small, monkeypatch):
    rows = [(i if i % 7 else None, t) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, pairs string").repartition(5)
    if small:  # several runs in each task, several rounds of merging
        monkeypatch.setattr(token_alignment, "RUN_LINKS", 9)
        monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    got = sorted(map(tuple, token_alignment.alignment_counts(docs, *paths).collect()), key=str)
    assert got == sorted((r for r, _ in expected(rows, paths)), key=str)


def test_groups_are_written_out(spark, paths):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_groups int")
    got = {r.doc_id: r.token_groups for r in token_alignment.align(docs, *paths).collect()}
    assert got == {r[0]: text for r, text in expected(list(enumerate(TEXTS)), paths)}


def test_no_documents(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_counts(docs, *paths).count() == 0
    assert token_alignment.alignment_counts(spark.createDataFrame([(1, None)], docs.schema), *paths).first().n_links == 0
