"""Documents linked by shared n-grams against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import pytest

from roster.llm import ngram_join
from roster.llm.ngram_join import ngram_components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()


def plain_components(rows):
    sets, group = [shingles(text) for _, text, *_ in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize("block", [4096, 7])
def test_components(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "_BLOCK_SETS", block)
    rng = random.Random(block)
    passage = [f"p{k}" for k in range(40)]  # stands in many texts

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        return words

    texts = [None, "", " \n", "One", "one", "one two", "One two", "one two three four", "É é è e", "é é è e"]
    for size, copies in ((60, 60), (200, 40), (200, 12), (30, 8), (7, 5), (4, 3)):
        for _ in range(3 if copies < 20 else 1):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [" ".join(edited(base, rng.randrange(size // 25 + 2))) for _ in range(copies)]
    texts += [" ".join([f"u{rng.randrange(5000)}" for _ in range(rng.randrange(90))] + passage) for _ in range(40)]
    texts += rng.sample(texts, 20)
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)] + [(None, "One", None, None), (3, "One", None, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, set string, n int")
    assert sorted(map(repr, map(tuple, ngram_components(docs).collect()))) == sorted(map(repr, plain_components(rows)))


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_common_passage_brings_no_texts_together(spark, monkeypatch):
    sizes, links = [], ngram_join._links

    def seen(members, *args):
        sizes.extend(row["count"] for row in members.groupBy("group").count().collect())
        return links(members, *args)

    monkeypatch.setattr(ngram_join, "_links", seen)
    rng = random.Random(1)
    passage = [f"p{k}" for k in range(50)]
    texts = [" ".join([f"u{rng.randrange(10**6)}" for _ in range(100)] + passage) for _ in range(200)]
    texts += [f"{text} end" for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in ngram_components(docs).collect()}
    assert found == {k: k if k < 200 else k - 200 for k in range(220)}
    assert max(sizes) < 20
