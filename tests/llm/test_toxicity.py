"""Toxicity on made-up texts: held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from roster.llm import toxicity as T

PLAIN = [a + b for a in ("ta", "mo", "ri", "se", "lu", "pen") for b in ("no", "ka", "vi", "du", "rel")]


def text(rng: random.Random, toxic: bool) -> str:
    found = rng.choices(PLAIN, k=rng.randint(20, 120))
    if toxic:
        found[rng.randrange(len(found))] = "grumbl" + rng.choice(PLAIN)  # a made-up insult with any ending
    return " ".join(found)


def test_unseen_forms_of_a_stem_are_found(spark, documents):
    rng = random.Random(1)
    rows = [(k, text(rng, k % 3 == 0)) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)] + [(None, 1), (3, None), (3, 0)], "doc_id long, toxic int")
    docs = documents(*rows)
    net = T.fit(docs.filter("doc_id < 400"), labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", T.toxicity(docs, net).alias("score")).collect()}
    right = [(scores[k] >= T.THRESHOLD) == (k % 3 == 0) for k in range(400, 600)]
    assert np.mean(right) > 0.95


def test_odd_texts_and_missing_classes(spark, documents):
    docs = documents((1, None), (2, ""), (3, "!?"), (4, "word"), (None, "x" * 100_000), (5, "a b " * 50_000))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert T.fit(docs, labels) is None
    net = T.train(["good words here", "grumbl words"], [0, 1], rounds=1)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", T.toxicity(docs, net).alias("score")).collect()}
    assert scores[1] == scores[2] == scores[3] == 0
    assert all(0 <= score <= 1 for score in scores.values())
    assert T.drop_toxic(docs.filter("false"), labels).count() == 0


def test_windows_begin_at_every_word():
    rng = random.Random(2)
    net = T.new_network(np.random.default_rng(2))
    texts = [" ".join(rng.choices(PLAIN, k=k)) for k in (1, 31, 32, 33, 50, 200)]
    lexicon, want = T.Lexicon(net), []
    for found in map(lexicon.numbers, map(T.words, texts)):
        windows = [T.windows_of(found[k : k + T.WINDOW_WORDS]) for k in range(max(len(found) - T.WINDOW_WORDS, 0) + 1)]
        want.append(T.window_logits(net, lexicon.gates(), np.vstack(windows)).max())
    assert np.allclose(np.concatenate(list(T.text_logits(net, iter([pd.Series(["", *texts])])))), [-np.inf, *want], atol=1e-5)


def test_windows_cover_every_word():
    for count in (0, 1, 31, 32, 33, 55, 56, 57, 500):
        seen = T.windows_of(np.arange(1, count + 1))
        assert seen.shape[1] == T.WINDOW_WORDS
        assert set(seen.ravel()) - {0} == set(range(1, count + 1))
