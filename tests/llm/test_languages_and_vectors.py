"""Language profiles, whitening and hard negatives, on small rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from weft.llm import hard_negatives, languages, queries, whitening

DOC = "doc_id long, text string, lang string, lang_pred string, score string"
SYLLABLES = {"one": ["ba", "ko", "ri", "tun"], "two": ["schl", "üge", "off", "ant"], "три": ["жо", "ва", "сти", "не"]}
ROW = "vec_id long, embedding array<float>, label int, id string, anchor string"


def made_up(lang, seed, n=12):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n)).capitalize() + "."


def test_languages_of_texts_never_seen(spark):
    seen = [(i, made_up(lang, i), lang, None, None) for i in range(40) for lang in SYLLABLES]
    profiles = languages.learn_languages(spark.createDataFrame([*seen, (1, None, "one", None, None), (2, "ba", None, None, None),
                                                                (3, "12 !", "none", None, None)], DOC))
    assert profiles.names == sorted(SYLLABLES)
    new = [(i, made_up(lang, 100 + i), lang, "x", "y") for i, lang in enumerate([*SYLLABLES] * 30)]
    odd = [(900, None, None, "x", "y"), (901, "", None, "x", "y"), (902, "12, 34 ?!", "one", "x", "y"), (None, "kobari", None, "x", "y"),
           (903, "KOBARI " * 60_000, None, "x", "y"), (903, "KOBARI " * 60_000, None, "x", "y")]
    found = languages.identify_languages(spark.createDataFrame([*new, *odd], DOC), profiles).collect()
    assert len(found) == len(new) + len(odd) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert all(by_id[i][0] == lang for i, _, lang, _, _ in new)
    assert by_id[900] == by_id[901] == by_id[902] == ("und", 0) and by_id[None][0] == by_id[903][0] == "one"


def test_no_known_language(spark):
    docs = spark.createDataFrame([(1, "a word", None, None, None)], DOC)
    profiles = languages.learn_languages(docs)
    assert languages.identify_languages(docs, profiles).collect()[0][:] == (1, "und", 0.0)
    assert languages.identify_languages(docs.limit(0), profiles).count() == 0


def test_a_long_text_has_the_vector_of_its_parts():
    text = "".join(random.Random(1).choices("ab çд-.", k=400_000))
    whole = languages.text_vectors([text])[0]
    letters = [0]
    for c in text + " ":
        code = ord(c) if c.isalpha() else 0
        if code or letters[-1]:
            letters.append(code)
    counts = {}
    for gram in zip(letters, letters[1:], letters[2:]):
        counts[gram] = counts.get(gram, 0) + 1
    codes = np.array([a << 42 | b << 21 | c for a, b, c in counts], dtype=np.uint64)
    plain = np.array(list(counts.values()), float) @ languages._gram_vectors(codes)
    assert np.allclose(whole, plain / np.linalg.norm(plain), atol=1e-4)


def test_held_out_documents(spark, sf001):
    rows = queries.document_languages(spark, sf001).alias("p").join(
        spark.read.parquet(f"{sf001}/documents.parquet").alias("d"), "doc_id").filter("held_out and lang is not null").select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert rows[0] > 0.97 and rows[1] > 100


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, .5], [3, 3, 3, 1, 1, 0], [1e6, 1, 1e-3, 0, 0, 0], [2] * 6, [0] * 6,
                                    [1, 0, -1, 0, 1, -1], [1 + 1e-13, 1, 1 - 1e-13, 1e-9, 0, 0]])
def test_leading_components_of_known_spectra(values):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    a = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.leading_components((a + a.T) / 2, 4)
    scale = max(map(abs, values)) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * scale * 10


def test_components_of_a_wide_spectrum():
    x = np.random.default_rng(5).standard_normal((300, 90)) * np.geomspace(1, 1e-4, 90)
    a = x.T @ x
    values, vectors = whitening.leading_components(a, 90)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-12 * values[0])
    assert np.abs(vectors.T @ a @ vectors - np.diag(values)).max() < 1e-12 * values[0]


def test_whitening_leaves_unsound_vectors_out(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in (rng.normal(), rng.normal() * 3 + 7, 4)], 1, "x", "y") for i in range(50)]
    unsound = [(90, None, 1, "x", "y"), (91, [], 1, "x", "y"), (92, [1.0, None, 2.0], 1, "x", "y"), (93, [math.nan] * 3, 1, "x", "y"),
               (94, [math.inf] * 3, 1, "x", "y"), (95, [1.0, 2.0], 1, "x", "y")]
    table = spark.createDataFrame([*rows, rows[0], *unsound], ROW)
    fit = whitening.learn_whitening(table)
    white = whitening.whiten(table, fit)
    assert fit.n == 51 and sorted(r.vec_id for r in white.collect()) == sorted([0, *range(50)])
    x = np.array([r.whitened for r in white.collect()])
    assert np.allclose(np.cov(x.T, bias=True), np.diag([1, 1, 0]), atol=1e-9)     # the third dimension never varies
    assert abs(whitening.identity_error(white) - 1) < 1e-9
    assert whitening.learn_whitening(table.limit(0)) is None and whitening.identity_error(white.limit(0)) == 0


def test_packed_scores_are_inner_products():
    rng = np.random.default_rng(4)
    for width, reach, planes in ((1, 1, 2), (13, 100, 8), (64, 1 << 20, 22), (3, 0, 1)):
        x, y = (rng.integers(-reach, reach + 1, (n, width)) for n in (2100, 7))
        found = hard_negatives.score_rows(hard_negatives.pack_planes(y, planes), hard_negatives.pack_planes(x, planes))
        assert (found == x @ y.T).all()


def test_hard_negatives_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 40)
    rng = np.random.default_rng(6)
    x = rng.integers(-3, 9, (300, 5))       # few values, so that many scores tie
    label = np.where(rng.random(300) < 0.4, 0, rng.integers(1, 6, 300))
    rows = [(i, [v / 256 for v in map(float, x[i])], int(label[i]), "x", "y") for i in range(300)]
    unsound = [(300, None, 1, "x", "y"), (305, [math.nan] * 5, 1, "x", "y"), (310, [1.0] * 5, None, "x", "y"),
               (315, [1.0, 1.0], 1, "x", "y"), (320, [], 1, "x", "y"), (None, [1.0] * 5, 1, "x", "y"), rows[0], rows[7]]
    table = spark.createDataFrame([*rows, *unsound], ROW)
    expected = []
    for a in range(0, 300, 5):
        scored = sorted((-int(x[i] @ x[a]), i) for i in range(300) if i != a)
        for p, positive in [s for s in scored if label[s[1]] == label[a]][:4]:
            fit = [(n, i) for n, i in scored if label[i] != label[a] and 50 * -p <= 100 * -n <= 95 * -p]
            expected += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:3], 1)]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, positives=4)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 300
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
