"""Quality rules, classifier and licence search on small texts made up for these tests."""

import re
from collections import Counter

import numpy as np
import pytest

from martforge.llm import license_alignment, likelihood_ratio, nb_svm

GOOD = "the quick brown fox jumps over the lazy dog while the old man reads his book by the river"
BAD = "buy### cheap%%% pills&&& now$$$ click### here%%% win&&& big$$$ cash### today%%% free&&& offer$$$"


def shuffled(text, seed):
    words = text.split()
    np.random.default_rng(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, shuffled(GOOD if i % 4 else BAD, i), "x", i) for i in range(240)]
    rows += [(None, GOOD, None, 0), (900, None, None, 0), (901, "", None, 0), (902, " \n\t", None, 0), (903, GOOD, "x", 0), (903, GOOD, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, score int")  # the last two names clash with results
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0), 0) for i in range(240)] + [(None, 1, 0), (5, None, 0), (7, 1, 0)], "doc_id long, quality int, toxic int")
    return docs, labels


def rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_rule_counts_match_plain_counting(spark):
    texts = [None, "", " \n", "é ß", "a b c d e x a b c d e y", "l1 a\nl2\nl1 a\n\n\n l1 a", "a " * 40, "<b>|#$ %&*" * 3, "one\x0btwo\x0cthree\rfour"]
    got = likelihood_ratio.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), np.zeros(likelihood_ratio.BUCKETS))
    for r in got.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == rules(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept == (not r.base_failed)


def test_ratio_keeps_what_reads_like_trusted_text(corpus):
    docs, labels = corpus
    ratios = likelihood_ratio.log_ratios(likelihood_ratio.ngram_counts(docs, likelihood_ratio.trusted_documents(labels)))
    got = likelihood_ratio.judge(docs, ratios).collect()
    assert len(got) == docs.count()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in got if r.doc_id is not None and r.doc_id < 240)
    assert not any(r.kept for r in got if r.doc_id in (900, 901, 902))


def test_empty_tables(spark, corpus):
    docs, labels = (t.limit(0) for t in corpus)
    assert likelihood_ratio.judge(docs, likelihood_ratio.log_ratios(likelihood_ratio.ngram_counts(docs, labels.select("doc_id")))).count() == 0
    model = nb_svm.train(docs, labels)
    assert nb_svm.classify(docs, model).count() == 0
    assert all(r.score == 0.5 for r in nb_svm.classify(corpus[0], model).collect())
    assert license_alignment.find_licenses(docs).count() == 0


def test_classifier_on_held_out_documents(corpus):
    docs, labels = corpus
    model = nb_svm.train(docs, labels)
    got = nb_svm.classify(docs, model).collect()
    held = [r for r in got if r.held_out and r.doc_id < 240]
    assert len(held) > 20 and all(r.predicted == int(r.doc_id % 4 > 0) for r in held)
    assert all(0 <= r.score <= 1 for r in got)
    kept = nb_svm.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in got)


def test_all_trusted_documents_count(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'word' AS text", "1 AS quality")
    counts = likelihood_ratio.ngram_counts(docs, likelihood_ratio.trusted_documents(docs))
    assert [(r.trusted, r.raw) for r in counts.collect()] == [(60_000, 60_000)]


def test_licences_that_differ_in_a_name_or_version():
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = license_alignment.NOTICES
    texts = {
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0, see version 2.0": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 3.0. Licensed under CC BY 4.0.": ["CC-BY-NC-SA-3.0", "CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Released under the BSD License": ["BSD"],
        "Released under the Fair License": [],
        "Licensed under the MIT License": ["MIT"],
        "Licensed under the Apache License, Version 1.1": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later"],
        gnu.format("program", "General", "2"): ["GPL-2.0-or-later"],
        gnu.format("library", "Lesser General", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("program", "Affero General", "3"): ["AGPL-3.0-or-later"],
        "1. " + notices["BSD-3-Clause"].split("\n")[-1].replace("Redistributions", "2. Redistributions"): ["BSD-3-Clause"],
        notices["BSD-2-Clause"].split("\n")[-1] + " THIS SOFTWARE IS PROVIDED": ["BSD-2-Clause"],
    }
    words = license_alignment._plain_words([t.encode() for t in texts])
    got = license_alignment._search(words, notices, license_alignment.COVERAGE)
    assert {t: [x["license"] for x in g] for t, g in zip(texts, got)} == texts
    for name, wordings in notices.items():
        for wording in wordings.split("\n"):
            found = license_alignment._search(license_alignment._plain_words([wording.encode()]), notices, license_alignment.COVERAGE)
            assert [x["license"] for x in found[0]] == [name], wording


def test_licence_notices(spark):
    apache = license_alignment.NOTICES["Apache-2.0"]
    wrapped = "# " + license_alignment.NOTICES["ISC"].replace(" for ", "\n#  for ").replace("granted", "given")
    texts = [f"intro {apache} middle words\n{apache} end", wrapped, "the license of the version", None, "", "x " * 5000 + apache]
    got = {r.doc_id: r.licenses for r in license_alignment.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(x.license, x.first_word, x.last_word) for x in got[0]] == [("Apache-2.0", 1, 8), ("Apache-2.0", 11, 18)]
    assert [x.license for x in got[1]] == ["ISC"] and 0.9 < got[1][0].coverage < 1
    assert got[2] == got[3] == got[4] == [] and got[5][0].first_word == 5000


def test_alignment_is_a_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = (rng.integers(0, 12, rng.integers(0, 25)).tolist() for _ in range(2))
        pairs = license_alignment.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
    assert len(license_alignment.align(a, a)) == len(a)
