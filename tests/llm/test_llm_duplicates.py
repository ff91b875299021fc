"""Repeated passages and near-duplicates against brute force, on made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from martforge.llm import recompression, simhash_tree, suffix_repeats

WORDS = "[^\\x20\\x09-\\x0D]+"


@pytest.fixture(scope="module")
def passages(spark):
    r = random.Random(3)
    base = [[r.choice("abcdefgh") for _ in range(300)] for _ in range(4)] + [["x"] * 200, ["x", "y"] * 100, list("abc") * 80]
    rows = []
    for i in range(120):
        words = []
        for _ in range(r.randrange(1, 5)):
            b = r.choice(base)
            a = r.randrange(len(b) - 60)
            words += b[a : a + r.randrange(20, 130)] + [r.choice("qrstuvw") for _ in range(r.randrange(3))]
        rows.append((r.choice([i, i, i // 2, None]), " ".join(words), "extra"))
    rows += rows[:4] + [(900, None, None), (901, "", None), (902, " \n", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, window string")


def expected(rows):
    order = [float("inf") if i is None else i for i, *_ in rows]
    texts = [re.findall(WORDS, t or "") for _, t, *_ in rows]
    first = {}
    for i, w in zip(order, texts):
        for k in range(len(w) - 49):
            first[tuple(w[k : k + 50])] = min(first.get(tuple(w[k : k + 50]), i), i)
    for (doc_id, *_), i, w in zip(rows, order, texts):
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        yield str(doc_id), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("remove", [recompression.remove_repeated_passages, suffix_repeats.remove_repeated_suffixes])
def test_repeated_passages_match_brute_force(passages, remove):
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in remove(passages).collect())
    assert got == sorted(expected(passages.collect()))
    assert remove(passages.limit(0)).count() == 0


def fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(WORDS, text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, ids):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4:
                x, y = group[i], group[j]
                group = [min(x, y) if g in (x, y) else g for g in group]
    known = {}
    for g, i in zip(group, ids):
        if i is not None:
            known[g] = min(known.get(g, i), i)
    return [known.get(g) for g in group], group


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(1)
    base = [[r.choice("abcdefghijklmnop") + r.choice("xyz") for _ in range(150)] for _ in range(6)]
    rows = []
    for i in range(90):
        w = list(r.choice(base))
        for _ in range(r.randrange(4)):
            w[r.randrange(len(w))] = "é" + str(r.randrange(9))
        rows.append((i if i % 9 else None, " ".join(w).upper() if i % 2 else " ".join(w)))
    rows += [rows[1], (500, None), (501, ""), (None, "\n"), (502, "One two"), (None, "alone here"), (None, "alone there")]
    docs = spark.createDataFrame([(*x, i) for i, x in enumerate(rows)], "doc_id long, text string, component_id int")
    marks = [fingerprint(t) for _, t in rows]
    least, group = components(marks, [i for i, _ in rows])
    got = simhash_tree.near_duplicates(docs).collect()
    assert sorted((str(x.doc_id), x.fingerprint % 2**64, str(x.component_id)) for x in got) == sorted(
        (str(i), m, str(c)) for (i, _), m, c in zip(rows, marks, least))
    kept = simhash_tree.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash_tree.near_duplicates(docs.limit(0)).count() == 0


def test_tree_links_dense_and_sparse_groups():
    rng = np.random.default_rng(2)
    ball = {int(rng.integers(2**62)) for _ in range(300)}
    centre = int(rng.integers(2**62))
    for _ in range(700):
        value = centre
        for bit in rng.integers(0, 64, rng.integers(0, 9)):
            value ^= 1 << int(bit)
        ball.add(value)
    values = sorted(ball)
    shard = np.sort(rng.integers(0, 3, len(values)))
    group = simhash_tree.Forest(np.array(values, np.uint64), shard).groups(4)
    for s in range(3):
        own = np.flatnonzero(shard == s)
        _, want = components([values[i] for i in own], own.tolist())
        assert (group[own] == own[0] + np.array(want)).all()
