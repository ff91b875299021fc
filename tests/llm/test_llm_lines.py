"""Removal of shared lines against a plain count over made-up texts."""

import random
from collections import Counter

import pytest

from martforge.llm import line_bloom

BLANK = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    pool = ["Read more", "read MORE \t", "Élan", "élan", "", " ", "\r", "one ", "shared by all", "x" * 3000] + [f"line {i}" for i in range(40)]
    made = []
    for i in range(60):
        lines = [r.choice(pool) for _ in range(r.randrange(12))] + ["shared by all"] * (i % 3 > 0) + [f"own {i}"] * (i % 4)
        made.append((i if i % 11 else None, "\n".join(lines), "extra"))
    return made + made[:3] + [(900, None, None), (901, "", None), (902, "\n\n", None)]


def expected(rows, min_docs, min_chars, keep_first):
    keys = [[key(x) for x in (t or "").split("\n")] for _, t, _ in rows]
    count = Counter(k for own in keys for k in set(own))
    order = [float("inf") if i is None else i for i, *_ in rows]
    for (doc_id, text, _), own, at in zip(rows, keys, order):
        kept, met = [], set()
        for line, k in zip((text or "").split("\n"), own):
            often = count[k] >= min_docs and len(k) >= min_chars
            first = keep_first and k not in met and at == min(o for o, other in zip(order, keys) if k in other)
            met.add(k)
            if not often or first:
                kept.append(line)
        yield str(doc_id), len(own), len(own) - len(kept), None if text is None else "\n".join(kept)


@pytest.mark.parametrize("min_docs, min_chars, keep_first", [(10, 1, False), (2, 0, False), (5, 7, True)])
def test_shared_lines_go(spark, rows, min_docs, min_chars, keep_first):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").repartition(4)
    got = line_bloom.drop_repeated_lines(docs, min_docs, min_chars, keep_first)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    found = sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in got.collect())
    assert sorted(found, key=str) == sorted(expected(rows, min_docs, min_chars, keep_first), key=str)


def test_full_filters_change_no_result(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    full = {page: line_bloom.zstandard.compress(b"\xff" * ((1 << line_bloom.PAGE_BITS) // 8)) for page in range(line_bloom.PAGES)}
    assert sum(line_bloom.seen_twice(docs).keys()) < sum(full)
    monkeypatch.setattr(line_bloom, "seen_twice", lambda *_: full)
    found = sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in line_bloom.drop_repeated_lines(docs).collect())
    assert sorted(found, key=str) == sorted(expected(rows, 10, 1, False), key=str)


def test_no_documents(spark):
    assert line_bloom.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
