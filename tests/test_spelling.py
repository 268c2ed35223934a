"""Spelling variants against a comparison of all terms."""

from __future__ import annotations

import random

from weft.operators.spelling import spelling_variants


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, word, letters):
    for _ in range(rng.randint(1, 3)):
        i = rng.randint(0, len(word))
        word = rng.choice([word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i + 1:]])
    return word


def test_variants_equal_a_comparison_of_all_terms(spark):
    rng, letters = random.Random(4), "abé的😀"
    terms = {"".join(rng.choices(letters, k=n)) for n in range(1, 32) for _ in range(3)} | {"Sword", "sword", "swords", "e\u0301abc"}
    terms |= {edited(rng, t, letters) for t in sorted(terms) for _ in range(3)} - {""}
    counts = {t: i for i, t in enumerate(sorted(terms), 1)}
    expected = set()
    for a in terms:
        for b in terms:
            if a != b and abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2 and 2 * d < min(len(a), len(b)):
                expected.add((a, b, d, counts[a], counts[b]))
    got = [tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "term string, tf long")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {min(len(a), len(b)) for a, b, *_ in expected} >= set(range(4, 30))


def test_very_long_and_missing_terms(spark):
    word = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    rows = [(word, 1), (word[:9000] + word[9001:] + "x", 2), (word[1:], 3), ("ab", 4), ("ac", 5)]
    got = {(r.term_tf, r.variant_tf, r.distance) for r in spelling_variants(spark.createDataFrame(rows, "term string, tf long")).collect()}
    assert got == {(1, 2, 2), (2, 1, 2), (1, 3, 1), (3, 1, 1)}
    assert spelling_variants(spark.createDataFrame([], "term string, tf long")).count() == 0
