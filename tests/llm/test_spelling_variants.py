"""Spelling variants against a comparison of all pairs, on texts made up for the test."""

import random
import zlib
from collections import Counter

import pytest

from hitcast.llm import spelling_variants
from hitcast.llm.spelling_variants import count_words, spelling_forms

LETTERS = {chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))}


def plain_counts(rows, one_in):
    counts = Counter()
    for doc_id, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for run in "".join(c if c in LETTERS else " " for c in text).split():
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if one_in and mark % one_in == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            counts[run] += 1
    counts.pop("", None)
    return dict(counts)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("one_in", [None, 3])
def test_words_are_counted_as_by_hand(spark, one_in):
    texts = ["Été ÉTÉ x×y 1a2b", None, "", "don't STOP", "日本 word", "aaa " * 500, "ÿ÷", "the the thé"]
    rows = list(enumerate(texts)) + [(None, "word"), (0, "Été")]
    got = count_words(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int"), one_in=one_in)
    assert {r["word"]: r["n"] for r in got.collect()} == plain_counts(rows, one_in)


@pytest.mark.parametrize("limit", [10**6, 40])
def test_forms_equal_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling_variants, "TASK_LETTERS", limit)  # the small one spreads gatherings over tasks
    draw, counts = random.Random(2), {"é": 3, "a": 20, "ab": 4, "aaaaaaa": 9, "aaaaaaaa": 9, "z" * 300: 50, "z" * 299 + "y": 2}
    counts |= {"kitten": 3000, "kitte": 500, "kitt": 60, "kit": 7, "ki": 1, "k": 1}  # a chain of forms
    for _ in range(150):
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(3, 9)))
        counts[word] = draw.choice([1, 2, 10, 10, 60, 400])
    rows = [(w, n, "x") for w, n in counts.items()]
    got = spelling_forms(spark.createDataFrame(rows, "word string, n long, form string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain_forms(counts, 5)))


def test_no_words_have_no_forms(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).isEmpty()
