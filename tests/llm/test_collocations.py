"""Phrases of made-up texts against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from roster.llm.collocations import collocations, top_collocations


def plain(rows, least, percent):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            found.update(tuple(words[k : k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    want = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        phrases = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        for phrase, a in phrases.items():
            longer = [c for p, c in phrases.items() if len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} "]
            if all(100 * c < percent * a for c in longer):
                score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                want.append((lang, " ".join(phrase), a, l, r, n, score))
    return want


def test_collocations(spark):
    rng = random.Random(4)
    idioms = ["by the way", "New York", "as soon as possible", "é à"]

    def text():
        return "".join(rng.choice([*idioms, *"abcdefgh", "rare%d" % rng.randrange(999)]) + rng.choice([" "] * 9 + [", ", ".\n", "\t"]) for _ in range(120))

    rows = [(rng.choice(["en", "en", "de", None, "und"]), text()) for _ in range(60)] + [("fr", None), ("fr", ""), (None, "..")]
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows], "lang string, text string, word string, a int")
    want = plain(rows, 5, 80)
    assert {len(w[1].split()) for w in want} == {2, 3, 4}
    assert sorted(map(tuple, collocations(docs, least=5).collect())) == sorted(want)
    best = [tuple(r) for r in top_collocations(docs, 3).orderBy("lang", "rank").collect()]
    want = plain(rows, 30, 80)
    ranked = [sorted((w for w in want if w[0] == lang), key=lambda w: (-w[6], -w[2], w[1].encode()))[:3] for lang in sorted({w[0] for w in want})]
    assert best == [(w[0], k, *w[1:]) for group in ranked for k, w in enumerate(group, 1)]
    assert collocations(docs.filter("false")).count() == 0


def test_longer_phrase_below_least_count(spark):
    rows = [("en", "one two three.")] * 9 + [("en", "one two. three")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = plain(rows, 10, 80)
    assert [w[1] for w in want] == ["one two"]  # "one two three" comes 9 times, too few to stand for it
    assert sorted(map(tuple, collocations(docs, least=10).collect())) == want
