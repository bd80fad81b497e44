"""Periodic runs against a search of every period, on made-up words."""

from __future__ import annotations

import hashlib
import random

import pytest

from roster.llm.runs import find_runs, periodic_runs, run_digests


def plain_runs(words):
    """Every stretch that agrees with itself some words on, unless a shorter step does for all of it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for place, equal in enumerate(same):
            if equal and start is None:
                start = place
            elif not equal and start is not None:
                stretch = words[start : place + period]
                smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
                if len(stretch) >= max(6, 4 * period) and not smaller:
                    found.append((start, len(stretch), period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(rng, size, kinds, repeats):
    words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
    for _ in range(repeats):
        start, period = rng.randrange(size), rng.randrange(1, 9)
        for place in range(start + period, min(size, start + period * rng.randrange(2, 9))):
            words[place] = words[place - period]
    return words


@pytest.mark.parametrize("kinds", [1, 2, 3, 50])
def test_find_runs(kinds):
    rng = random.Random(kinds)
    for _ in range(400):
        words = made_up(rng, rng.randrange(1, 70), kinds, rng.randrange(4))
        assert [tuple(r) for r in find_runs([w.encode() for w in words]).tolist()] == plain_runs(words)


def test_rows_with_odd_texts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "a", "a " * 5, "a\t" * 6, "é É " * 4, *(" ".join(made_up(rng, 200, 40, 3)) for _ in range(20))]
    rows = [(k // 2, text, "clash", k) for k, text in enumerate(texts)] + [(None, "b " * 9, None, None)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string, row int"))
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        want.append((doc_id, runs, " ".join(kept)))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    digests = sorted(map(tuple, run_digests(found).collect()), key=repr)
    wanted = []
    for doc_id, runs, text in want:
        start, length, period = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        sums = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{s},{n},{q}\n" for s, n, q in runs), text)]
        wanted.append((doc_id, len(runs), start, length, period, runs and 1000 * length // period or None, *sums))
    assert digests == sorted(wanted, key=repr)
    assert found.filter("false").count() == 0
