"""Fingerprints, mixing, tokens, pseudonyms and the pipeline; all texts, numbers and secrets are made up."""

import os
import re

import numpy as np
import pytest

from martforge.llm import budget_mix, order_minhash, prefix_bpe, pseudonyms

ODD = [None, "", " ", "é", "a b", "word " * 3000]


def test_edited_text_and_likeness(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 5000, 300)) for _ in range(30)] + ODD
    ids = [int(i) for i in rng.permutation(len(texts)) * 7]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, next_text string")
    got = {r.doc_id: r for r in order_minhash.edit_fingerprints(docs, 5).collect()}
    order = sorted(zip(ids, texts), key=lambda x: x[0])
    from hashlib import sha256
    for k, (i, t) in enumerate(order):
        t, after = t or "", order[(k + 1) % len(order)][1] or ""
        edited = t[: len(t) - len(t) // 2] + after[: len(t) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), sha256(edited.encode()).hexdigest())
        if len(t) > 1000 and len(after) > 1000 and t[:5] != after[:5] and "word" not in t + after:
            assert got[i].near_edited > got[i].near_next
    assert got[ids[30]].fingerprint == got[ids[31]].fingerprint == got[ids[32]].fingerprint == ""
    assert order_minhash.edit_fingerprints(docs.limit(0), 5).count() == 0


def test_word_order_changes_the_fingerprint(spark):
    words = [f"w{i}" for i in range(400)]
    blocks = [words[i : i + 2] for i in range(0, 400, 2)]
    moved = [w for b in reversed(blocks) for w in b]
    a, b, c = (r.fingerprint for r in order_minhash.with_fingerprint(
        spark.createDataFrame([(" ".join(words),), (" ".join(moved),), (" ".join(words),)], "text string")).collect())
    assert a == c and len(set(a) & set(b)) < len(a) / 2


def test_repeated_passages_count_in_the_fingerprint(spark):
    line, words = "one line of six plain words ", [f"w{i}" for i in range(400)]
    moved = [w for i in range(398, -1, -2) for w in words[i : i + 2]]
    texts = [line * 20, line * 2000, " ".join(words * 2), " ".join(moved * 2)]
    few, many, doubled, reordered = (set(r.fingerprint) for r in order_minhash.with_fingerprint(
        spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect())
    assert len(few & many) < len(many) / 10
    assert len(doubled & reordered) < 0.7 * len(doubled)


def test_mix_fits_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(n), [None, "a", "b", "é", "hot"][min(i % 9, 4)], 1) for i, n in enumerate(rng.integers(0, 60, 900))]
    rows += [(5, None, "a", 1), (None, "x y", None, 1), (7, "one", "b", 1), (7, "one", "b", 1), (8, "", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = budget_mix.mix(docs).collect()
    again = budget_mix.mix(docs.repartition(7)).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, again))
    sources = {}
    for r in got:
        key = (r.source_size, r.target)
        sources[key] = sources.get(key, 0) + r.size * r.times
        assert 0 <= r.times <= 2
    assert all(abs(taken - target) <= 1 and target <= 2 * size for (size, target), taken in sources.items())
    words = sum(len((t or "").split()) for _, t, *_ in rows)
    assert abs(sum(t for _, t in sources) - 1.5 * words) < 1e-6
    mixed = budget_mix.mixed_rows(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in got)
    assert budget_mix.mix(docs.limit(0)).count() == 0


def test_fit_is_exact_where_a_sum_exists():
    rng = np.random.default_rng(3)
    for _ in range(100):
        sizes = np.unique(rng.integers(1, 40, 8))
        counts = rng.integers(1, 6, len(sizes))
        want = int((sizes * [rng.integers(0, c + 1) for c in counts]).sum())
        taken = budget_mix.fit_counts(sizes, counts, want)
        assert (taken >= 0).all() and (taken <= counts).all() and 0 <= want - (sizes * taken).sum() < sizes[-1]
        assert want > sizes[-1] or (sizes * taken).sum() == want


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = prefix_bpe.default_vocabulary()
    own, library = prefix_bpe.vocabulary(path), Tokenizer.from_file(path)
    rng = np.random.default_rng(4)
    every = "".join(chr(c) for c in range(0x3000))
    texts = [every, "a" * 3000, "<|endoftext|> x<|endoftext|>", "it's  we'll\n\n  x ", *(t or "" for t in ODD)]
    texts += ["".join(rng.choice(list("ab 's.\nthe in\té日😀01"), 60)) for _ in range(500)]
    for t in texts:
        ids = library.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(t), "<u4").tolist() == ids
        assert own.decode(own.encode(t)) == library.decode(ids, skip_special_tokens=False) == t
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, token_ids int")
    got = prefix_bpe.decode(prefix_bpe.encode(docs, path), path).collect()
    assert all(r.decoded == (r.text or "") for r in got)


def test_pseudonyms_keep_format_and_links(spark):
    texts = [
        "cards 4111 1111 1111 1111 and 4111111111111111, not 4111111111111112",
        "born 1980-02-29, 29.02.1980 or 02/29/1980; not 1980-02-31",
        "call +1 (017) 555-7713, mail a.b@mail.example.org, host 10.1.2.3, not 999.1.1.1",
        'token = "04dbebab91ab85687d33eeaaf9a04dbebab91ab8"', None, "", "version 3 of 2020", "a1" * 20000,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, n_replaced string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert [got[i][1] for i in range(9)] == [2, 3, 3, 1, 0, 0, 0, 0, 2]
    assert got[0][0] == got[8][0] and all(got[i][0] == texts[i] for i in (4, 5, 6, 7))
    spaced, plain = re.search(r"cards (\d{4} \d{4} \d{4} \d{4}) and (\d{16}), not 4111111111111112", got[0][0]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    digits = [int(c) for c in reversed(plain)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    y, m, d = re.search(r"born (\d{4})-(\d\d)-(\d\d), ", got[1][0]).groups()
    assert f"{d}.{m}.{y} or {m}/{d}/{y}; not 1980-02-31" in got[1][0] or f"{d}.{m}.{y}" in got[1][0]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}, mail u\w{12}@example.com, host (\d+\.){3}\d+, not 999.1.1.1", got[2][0])
    other = pseudonyms.pseudonymise(docs, "other key").where("doc_id = 0").first().text
    assert other != got[0][0]


def test_secrets_are_replaced_whole(spark):
    # All secrets here are made up for the test.
    long, header, slash = "a1B2c3D4" * 25, "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.Sfl_KxwRJ-SMeKKF2QT4", "wJalr/XUtn+FEMI7/K7MDENG=="
    forms = [("token = '", long, "' end"), ("token=", header, " end"), ("API_KEY=", slash, "\nend"), ('{"secret": "', slash, '"}'),
             ("(Password: ", "abcdef0123456789!$%@x.yz", "), end"), ("key=", "4111111111111112", "."), ("token=", long * 50, "")]
    docs = spark.createDataFrame([(i, "".join(f)) for i, f in enumerate(forms)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for i, (before, value, after) in enumerate(forms):
        new = got[i].text[len(before) : len(before) + len(value)]
        assert got[i].text == before + new + after and got[i].n_replaced == 1
        assert re.fullmatch("[0-9a-f]+", new) and new != value


def test_phone_numbers_of_any_grouping(spark):
    # All numbers here are made up for the test.
    numbers = ["+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 12345678", "+34 612 34 56 78", "+44 (0)20 7946 0958", "+1 (017) 555-7713", "+442079460958"]
    others = ["+49 30 12", "+1234567890123456", "UTC+3 2020 10 10"]
    docs = spark.createDataFrame([(i, f"call {n} 7 times, or {n}. 7") for i, n in enumerate(numbers + others)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for i, n in enumerate(numbers):
        new = got[i].text[5 : 5 + len(n)]
        assert got[i].text == f"call {new} 7 times, or {new}. 7" and new != n
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", n) and (" " not in n or new.split()[0] == n.split()[0])
    assert all(got[i].n_replaced == 0 for i in range(len(numbers), len(numbers + others)))


def test_dates_are_permuted_one_to_one(spark):
    from pyspark.sql import functions as F

    days = spark.range(0, 4000).select(F.date_format(F.date_add(F.lit("1995-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    got = pseudonyms.pseudonymise(days, "key")
    assert got.select("text").distinct().count() == 4000 and got.where("text between '1900-01-01' and '2099-12-31'").count() == 4000


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_pipeline_runs_all_stages(spark, data_dir, scale):
    import corpus_pipeline

    folder = os.path.join(data_dir, scale)
    got = corpus_pipeline.run(spark, folder)
    assert got.where("decodes").count() == got.count() > 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
