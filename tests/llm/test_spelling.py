"""Grouping of spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from pacehouse.llm import spelling


def near(one, other):
    if len(one) < len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(one) == len(other) + 1 and any(
        one[:n] + one[n + 1:] == other for n in range(len(one)))


def expected(counts):
    forms = {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=(0, None))
        form = best[1] if -best[0] >= 5 * n else None
        forms[word] = (form, n, len(others), -best[0] if form else None)
    rows = set()
    for word, (form, *figures) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.add((word, form, root, *figures))
    return rows


@pytest.mark.parametrize("pass_blocks", [700, 8 << 20])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, pass_blocks):
    monkeypatch.setattr(spelling, "PASS_BLOCKS", pass_blocks)
    monkeypatch.setattr(spelling, "LEAST_BLOCKS", 128)
    rng = random.Random(2)
    counts = Counter({"aaaaaa": 3125, "aaaaab": 625, "aaaabb": 125, "aaabbb": 25, "aabbbb": 5,
                      "élégant": 50, "elégant": 6, "ÉlÉgant": 7, "x" * 3000: 40, "x" * 2999: 8,
                      "common": 4, "short": 900})
    counts.update({"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.choice([5, 9, 60])
                   for _ in range(300)})
    runs = [word.upper() if word.isascii() and rng.random() < 0.5 else word
            for word, n in counts.items() for _ in range(n)]
    texts = [" ".join(runs[n::7]) for n in range(7)] + [None, "", "123 ... 中文"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs)
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert {tuple(r) for r in found.collect()} == expected(kept)
    assert found.count() == len(kept)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b c",)], "text string")
    assert spelling.spelling_variants(docs).isEmpty()
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()
