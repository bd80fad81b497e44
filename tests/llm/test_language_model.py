"""The stored model against the same formulas over plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from roster.llm import language_model as L
from roster.llm.common import text_bytes


def expected(train: list[str | None], texts: list[str | None]) -> list[tuple]:
    def tokens(text):
        return [*(text or "").encode().lower().split(), b" "]

    words = Counter(w for t in train for w in tokens(t))
    pairs = Counter(p for t in train for p in zip([b" ", *tokens(t)], tokens(t), strict=False))
    after = Counter(w for _, w in pairs)
    d, e = (L.discounts(*[Counter(c.values())[k] for k in (1, 2, 3, 4)]) for c in (pairs, after))
    unseen = sum(e[min(c, 3) - 1] for c in after.values()) / len(pairs) / (len(words) + 1)
    left = Counter()
    for (v, _), n in pairs.items():
        left[v] += d[min(n, 3) - 1]

    def chance(v, w):
        low = unseen + ((after[w] - e[min(after[w], 3) - 1]) / len(pairs) if w in after else 0)
        if v not in words:
            return low
        n = pairs[v, w]
        return (n and n - d[min(n, 3) - 1]) / words[v] + left[v] / words[v] * low

    assert math.isclose(sum(chance(b" ", w) for w in [*words, b"never seen"]), 1)
    scores = []
    for text in texts:
        found = tokens(text)
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in found)
        model = sum(math.log10(chance(v, w)) for v, w in zip([b" ", *found], found, strict=False))
        scores.append((len(found), sum(w in words for w in found), pytest.approx(model), pytest.approx(base)))
    return scores


def test_scores_equal_a_plain_model(documents):
    rng = random.Random(3)
    some = [" ".join(rng.choices("the a Cat dog ran sat über Über on".split(), k=rng.randint(1, 30))) for _ in range(60)]
    train = [*some, None, "", "  ", some[0], "same " * 2000]
    new = ["the cat flew", None, "", "zzz", "a" * 50_000]
    model = L.train(documents(*enumerate(train)))
    docs = documents(*enumerate(train + new))
    rows = docs.select("doc_id", L.score(model)(text_bytes()).alias("s")).orderBy("doc_id").collect()
    assert [tuple(r.s) for r in rows] == expected(train, train + new)


def test_without_training_texts(documents):
    model = L.train(documents((1, "a")).filter("false"))
    row = documents((1, "a b")).select(L.score(model)(text_bytes()).alias("s")).first().s
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


def test_a_folder_that_is_not_shared_is_an_error(tmp_path):
    with pytest.raises(FileNotFoundError, match="not shared"):
        _ = L.Model(str(tmp_path), 3, 9).words
