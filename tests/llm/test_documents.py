"""Copies, near copies, benchmark passages, mixes and shards of made-up documents, against brute force."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roster.llm import decontaminate as D
from roster.llm import exact_dedup, mixing, shards, simhash

ODD = [(900, None), (901, ""), (902, " \t"), (903, "One"), (903, "One"), (None, "one"), (904, "ONE"), (905, "É é"), (906, "é é")]


def prose(seed: int, count: int, vocabulary: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def test_text_groups(documents):
    long = prose(1, 9000)
    rows = [*ODD, (1, long), (2, long.upper()), (3, long + "x"), (4, "y" + long), (5, "z" * 8192), (6, "z" * 8193)]
    texts = {}
    for i, text in rows:
        texts.setdefault((text or "").encode().lower(), []).append(i)
    want = []
    for text, ids in texts.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), hashlib.sha256(text).hexdigest()) for i in ids]
    found = exact_dedup.text_groups(documents(*rows)).collect()
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    assert sum(r.kept for r in found) == len(texts)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents):
    base = [prose(k, 300) for k in range(15)]
    rows = [*ODD, *enumerate(base), *((100 + 20 * j + k, f"{t} " + "new " * j) for k, t in enumerate(base) for j in (1, 2, 3))]
    prints = [plain_simhash(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None) for g in set(group)}
    want = Counter((i, p, smallest[g]) for (i, _), p, g in zip(rows, prints, group, strict=True))
    docs = documents(*rows)
    found = simhash.near_duplicates(docs)
    assert Counter((r.doc_id, r.print % (1 << 64), r.component_id) for r in found.collect()) == want
    assert simhash.drop_near_duplicates(docs).count() == len(smallest)


def test_close_values_meet_at_an_anchor(spark):
    rng = np.random.default_rng(5)
    some = rng.integers(-(1 << 62), 1 << 62, 300)
    near = some ^ np.bitwise_or.reduce(1 << rng.integers(0, 63, (3, 300)), 0)
    prints = spark.createDataFrame([(int(p),) for p in np.concatenate([some, near])], "print long")
    links = {frozenset((r.a, r.b)) for r in simhash.link_fingerprints(prints).collect()}
    assert links == {frozenset(pair) for pair in zip(some.tolist(), near.tolist(), strict=True)}


@pytest.mark.parametrize("crowd", [simhash.CROWD, 100])
def test_crowded_anchors_lose_no_link(spark, crowd):
    """All values share one half, so that they meet at the same anchors."""
    rng = np.random.default_rng(6)
    some = rng.integers(0, 1 << 32, 500)
    near = some ^ np.bitwise_or.reduce(1 << rng.integers(0, 32, (3, 500)), 0)
    for values in (np.concatenate([some, near]), np.concatenate([some, near]) << 31):
        prints = spark.createDataFrame([(int(p),) for p in values], "print long")
        links = {frozenset((r.a, r.b)) for r in simhash.link_fingerprints(prints, crowd=crowd).collect()}
        close = {frozenset((a, b)) for a in values.tolist() for b in values.tolist() if a < b and (a ^ b).bit_count() <= 3}
        assert links == close


def test_benchmark_passages(spark, documents):
    item, short = prose(7, 25, 10**6), "Just three words"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "..."), (None, "null id item")], "item_id long, text string")
    cut = " ".join(item.split()[4:16])
    rows = [*ODD, (1, f"before {cut} after"), (2, " ".join(item.split()[:9])), (3, f"just, three; WORDS {'x ' * 20}"), (4, item), (5, "null id item")]
    docs = documents(*rows)
    found = {r.doc_id: r.passages for r in D.mark_passages(docs, bench).collect()}
    assert (found[1].edges, found[1].items) == ([1, 13], [1])
    assert (found[2].edges, found[3].edges, found[3].items) == ([], [0, 3], [2])
    assert (found[4].edges, found[5].edges, found[5].items, found[900].n_words) == ([0, 25], [0, 3], [], 0)
    clean = {r.doc_id: r.text for r in D.decontaminate(docs, bench, max_share=0.9).collect()}
    assert clean[1].split() == ["before", "after"]
    assert {r.passages for r in D.decontaminate(docs.withColumn("passages", F.lit("own")), bench).collect()} == {"own"}
    assert 4 not in clean and clean[2] == rows[len(ODD) + 1][1] and clean[905] == "É é"


def test_mix_meets_targets(documents):
    docs = documents(*ODD, *((k, prose(k, 5 + k % 90)) for k in range(800)))
    rows, again = (sorted(mixing.plan_mix(docs).collect(), key=lambda r: r.row) for _ in range(2))
    assert rows == again
    assert len(rows) == 800 + len(ODD) and all(0 <= r.copies <= 2 for r in rows)
    for target in {r.target for r in rows}:
        assert sum(r.copies * r.size for r in rows if r.target == target) == pytest.approx(target, abs=100)
    assert mixing.mix(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix(documents(*ODD).filter("false")).count() == 0


def test_rows_stay_the_same_when_scans_are_split_anew(spark, documents):
    texts = [prose(k, 50) for k in range(60)]
    docs = documents(*enumerate(texts * 2))
    unique, mixed = simhash.drop_near_duplicates(docs), mixing.mix(docs)
    plan = {r.doc_id: r.copies for r in mixing.plan_mix(docs).collect() if r.copies}
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # from now on one split holds all files
    try:
        assert sorted(r.doc_id for r in unique.collect()) == list(range(60))
        assert Counter(r.doc_id for r in mixed.collect()) == plan
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shards_are_even(documents):
    docs = documents(*ODD, *((k, prose(k, 30)) for k in range(600)), *((k, "copy " * 40) for k in range(1000, 1500)))
    rows = shards.shard_by_bytes(docs, 7).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        assert r.size == 16 + len((r.text or "").encode())
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 1100 + len(ODD) and set(sizes) == set(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 7 + 500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard_by_bytes(docs.filter("false"), 7).count() == 0


def test_many_shards_are_even(documents):
    docs = documents(*((k, f"text {k}") for k in range(40_000)), *((k, "copy") for k in range(40_000, 50_000)))
    rows = shards.shard_by_bytes(docs, 2000).select("size", "shard", "slot", "doc_id").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    mean = sum(sizes.values()) / 2000
    assert sorted(r.doc_id for r in rows) == list(range(50_000)) and set(sizes) == set(range(2000))
    assert max(abs(size - mean) for size in sizes.values()) < 0.02 * mean + 2 * 26


def test_checksums_are_of_the_texts_in_the_shards(spark, documents, monkeypatch):
    deal = shards.shard_by_bytes
    monkeypatch.setattr(shards, "table", lambda *_: documents((1, "whole text"), (2, "whole text")))
    monkeypatch.setattr(shards, "shard_by_bytes", lambda *given: deal(*given).withColumn("text", F.substring("text", 1, 5)))
    assert {r.text_crc32 for r in shards.document_shards(spark, "").collect()} == {zlib.crc32(b"whole")}
