"""Collocations against a plain count of every phrase, on texts made up for the test."""

import random
from collections import Counter, defaultdict

import pytest

from hitcast.llm.phrases import collocations

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def plain_collocations(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        pieces = [[]]
        for c in text or "":
            if c in ".,;:!?\n\v\f\r":
                pieces.append([])
            else:
                pieces[-1].append(c.lower() if c.isascii() else c)
        for piece in pieces:
            words = [w for w in "".join(piece).replace("\t", " ").split(" ") if w]
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = set()
        for longer, a in candidates.items():
            for i in range(len(longer)):
                for j in range(i + 2, len(longer) + 1):
                    if j - i < len(longer) and a >= f[longer[i:j]]:
                        inner.add(longer[i:j])
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("best", [5, 2000])
def test_collocations_equal_a_plain_count(spark, best):
    draw = random.Random(4)
    words = ["New", "york", "city", "É", "é", "of", "of", "THE", "日本", "a|b", "\x00", "x y"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(draw.randrange(60))),
             draw.choice(["en", "fr", None])) for _ in range(300)]
    rows += [("new york city hall stands", "en")] * 40 + [(None, "en"), ("", None), (" \t.", "xx"), ("of " * 5000, "fr")]
    table = spark.createDataFrame([(t, g, 1, "n") for t, g in rows], "text string, lang string, a int, phrase string")
    got = collocations(table, least=10, best=best)
    assert got.columns == list(COLUMNS)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, best)


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
