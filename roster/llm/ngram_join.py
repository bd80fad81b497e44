"""Documents that share most of their word n-grams, found by a join of vertical partitions.

Each text is the set of its n-grams, as 64-bit hashes. The order of the hashes
is cut into fragments. How many n-grams two sets share is counted in each
fragment apart from the others, and the sum decides whether they are linked; so
a very long text is never held whole beside another one.

Only sets that can have a link come that far. Two linked sets share some of the
first n-grams of each, and among those one of the rarest. The sets that meet
another one there are cut into more pieces than two linked sets can have
differences, so some pieces are the same in both, and among those one of the
rarest. Sets that meet in such a piece form a group; a passage that stands in
many texts does not bring them together, as its pieces are frequent. A group of
near copies may be large, so not all of its pairs are counted: first all sets are held against a central one, then those not linked
to it against the next centre. What is left are pairs of sets with different
centres. How much two bit maps of the n-grams differ rules most of them out. Of
the others, only as many are counted at first as would connect all. If each of
them is a link, nothing is left to count. Otherwise this is done again, as long
as it joins many, and then all pairs that are still apart are counted. So no
link between two centres is lost.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import table, text_bytes
from roster.operators.graph import linked_components
from roster.session import stored

GRAM_WORDS = 4
PERCENT = 85
FRAGMENTS = 8
_SPARE = 20  # one n-gram in so many is looked at beyond those needed to meet once
_MAP_BITS = 4096
_BLOCK_SETS = 4096
_MEMO_WORDS = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SIZES = [1]  # where classes of sizes begin
while _SIZES[-1] < 2**40:
    _SIZES.append(max(_SIZES[-1] + 1, _SIZES[-1] * 3 // 2))


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def gram_set(text: bytes, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The sorted hashes of the distinct n-grams; a shorter text is one n-gram, and one without words has none."""
    words = text.lower().split()  # of bytes: A-Z only
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = (found ^ one[k : k + len(found)]) * _FACTOR
        found ^= found >> np.uint64(32)
    if len(hashes) > _MEMO_WORDS:
        hashes.clear()
    return np.unique(found)


def _least_shared(n, percent: int):
    """The fewest n-grams that a set of ``n`` shares with a set it is linked to."""
    return -(-percent * n // 100)


def _pieces(grams: np.ndarray, percent: int) -> list[dict]:
    """Hashes of the pieces of a set, cut in one way for each class of sizes that the larger set of a link may have.

    Two linked sets have more than ``spare`` pieces in common.
    """
    ways = []
    for way in range(bisect_right(_SIZES, len(grams)), bisect_right(_SIZES, 100 * len(grams) // percent) + 1):
        spare = 2 * (100 - percent) * (_SIZES[way] - 1) // (100 + percent) + 1  # one more than linked sets can differ in
        piece = ((grams >> np.uint64(32)) * np.uint64(2 * spare) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(piece, np.arange(2 * spare + 1))
        sums = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams)])[ends])
        found = (sums + np.arange(2 * spare, dtype=np.uint64)) * _FACTOR
        found = (found ^ (found >> np.uint64(32)) ^ np.uint64(way)) * _FACTOR
        ways.append({"spare": spare, "items": found.view(np.int64)})
    return ways


def _heads(size: int, percent: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            sets = [gram_set(text, size, hashes) for text in batch["text"].to_pylist()]
            heads = [s[: len(s) - _least_shared(len(s), percent) + len(s) // _SPARE + 1].view(np.int64) for s in sets]
            digests = [xxhash.xxh128_digest(s.tobytes()) for s in sets]
            yield pa.record_batch({
                "row": batch["row"], "key": batch["key"], "n": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()), "head": pa.array(heads, pa.list_(pa.int64())),
            })

    return cut


def _fragments(size: int, percent: int):
    """The n-grams of each text by fragment, a map of bits with one set for each n-gram, and the pieces by which texts meet."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            parts, maps, pieces = [], [], []
            for text in batch["text"].to_pylist():
                grams = gram_set(text, size, hashes)
                bounds = np.searchsorted(grams >> np.uint64(61), np.arange(1, FRAGMENTS))
                parts.append([part.view(np.int64) for part in np.split(grams, bounds)])
                bits = np.zeros(_MAP_BITS, bool)
                bits[grams % np.uint64(_MAP_BITS)] = True
                maps.append(np.packbits(bits).tobytes())
                pieces.append(_pieces(grams, percent))
            yield pa.record_batch({
                "about": batch["about"], "parts": pa.array(parts, pa.list_(pa.list_(pa.int64()))), "map": pa.array(maps, pa.binary()),
                "pieces": pa.array(pieces, pa.list_(pa.struct({"spare": pa.int64(), "items": pa.list_(pa.int64())}))),
            })

    return cut


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _linked(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` (of sizes ``n_a, n_b``) that share enough, by the sum of what they share in each fragment."""
    for side in "ab":
        keys = [side] if side == "a" else [side, "fragment"]
        pairs = pairs.join(parts.select(F.col("set").alias(side), "fragment", F.col("grams").alias(f"grams_{side}")), keys)
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    sums = pairs.groupBy("a", "b", "n_a", "n_b").agg(F.sum(shared).alias("shared"))
    return sums.filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def _close_pairs(percent: int, spanning: bool):
    """Pairs with different centres whose bit maps don't rule a link out; if ``spanning``, only so many that they connect what all would.

    Rows to be searched come before those that search.
    """
    names = ("set", "centre", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, joined = None, None, {}

        def centre_of(centre: int) -> int:
            while centre in joined:
                centre = joined[centre]
            return centre

        for batch in batches:
            rows = {name: batch[name].to_numpy(zero_copy_only=False) for name in ("group", "block", "searches", *names)}
            rows["map"] = np.frombuffer(b"".join(batch["map"].to_pylist()), np.uint64).reshape(len(batch), -1)
            changes = np.any([np.diff(rows[name]) != 0 for name in ("group", "block", "searches")], axis=0)
            for part in np.split(np.arange(len(batch)), np.flatnonzero(changes) + 1):
                if not len(part):
                    continue
                some, here = {name: rows[name][part] for name in (*names, "map")}, (rows["group"][part[0]], rows["block"][part[0]])
                if not rows["searches"][part[0]]:
                    held = {name: np.concatenate([held[name], some[name]]) for name in some} if here == cell else some
                    cell, joined = here, {}
                    continue
                if here != cell:
                    continue  # a block without sets
                for k in range(len(part)):
                    n, total, own = some["n"][k], some["n"][k] + held["n"], centre_of(some["centre"][k])
                    fits = (held["centre"] != own) & (100 * np.minimum(n, held["n"]) >= percent * np.maximum(n, held["n"]))
                    at = np.flatnonzero(fits)
                    apart = np.bitwise_count(held["map"][at] ^ some["map"][k]).sum(axis=1, dtype=np.int64)
                    at = at[close := (100 + percent) * apart <= (100 - percent) * total[at]]
                    if spanning and len(at):
                        # the nearest set of each centre; from now on these centres count as one
                        at = at[np.argsort(apart[close], kind="stable")]
                        others, first = np.unique(held["centre"][at], return_index=True)
                        at = at[first]
                        held["centre"] = np.where(np.isin(held["centre"], others), own, held["centre"])
                        joined.update(dict.fromkeys(others.tolist(), own))
                    one, other = np.full(len(at), some["set"][k]), held["set"][at]
                    n_one, swap = np.full(len(at), n), one > other
                    yield pa.record_batch({
                        "a": np.where(swap, other, one), "b": np.where(swap, one, other),
                        "n_a": np.where(swap, held["n"][at], n_one), "n_b": np.where(swap, n_one, held["n"][at]),
                    })

    return search


def _rarest(items: DataFrame) -> DataFrame:
    """``set, common, items``: how many items (``set, spare, item``) a set has in common with others, and those that are not its ``spare`` most frequent.

    Sets with more than ``spare`` items in common meet in one of these.
    """
    common = items.groupBy("item").agg(F.count("*").alias("sets")).filter("sets > 1")
    found = items.join(common, "item").groupBy("set", "spare").agg(F.array_sort(F.collect_list(F.struct("sets", "item"))).alias("items"))
    length = (F.size("items") - F.col("spare")).cast("int")
    return found.filter(length > 0).select("set", F.size("items").alias("common"), F.slice("items.item", 1, length).alias("items"))


def _groups(cut: DataFrame) -> DataFrame:
    """``set, group`` of sets that meet others in one of their rarest pieces."""
    ways = cut.select("set", F.explode("pieces").alias("way")).select("set", "way.spare", F.explode("way.items").alias("item"))
    met = stored(_rarest(ways).select("set", F.explode("items").alias("item")), "rare-pieces")
    first = met.groupBy("item").agg(F.min("set").alias("first"), F.count("*").alias("sets")).filter("sets > 1")
    groups = linked_components(met.join(first, "item").select("set", "first"), "set", "first")
    return groups.select(F.col("node").alias("set"), F.col("component").alias("group"))


def _links(members: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect whatever linked pairs connect, among ``members`` (``set, group, central, n, map``)."""
    open_sets = members.select("set", "group", "central", "n")
    centred, found = None, 1
    while found:
        best = F.max_by(F.struct("set", "n"), F.struct("central", "n", "set"))
        centres = open_sets.groupBy("group").agg(best.alias("centre"), F.count("*").alias("sets")).filter("sets > 1").drop("sets")
        pairs = open_sets.join(centres, "group").filter((F.col("set") != F.col("centre.set")) & _similar_sizes(F.col("n"), F.col("centre.n"), percent))
        pairs = pairs.select(F.col("centre.set").alias("a"), F.col("set").alias("b"), F.col("centre.n").alias("n_a"), F.col("n").alias("n_b"))
        links = stored(_linked(pairs, parts, percent), "centre-links")
        centred = links if centred is None else centred.union(links)
        done = links.select(F.col("b").alias("set")).union(centres.select("centre.set"))
        open_sets = stored(open_sets.join(done, "set", "left_anti"), "open-sets")
        # go on while a centre still gathers a good part of what is open
        found = links.count() * 10 > open_sets.count()
    centres, spanning = centred.select(F.col("b").alias("set"), F.col("a").alias("centre")), True
    while True:
        pairs, searching = _apart(members.join(centres, "set", "left").withColumn("centre", F.coalesce("centre", "set")), percent, spanning)
        pairs = stored(pairs, "near-pairs")
        links = stored(_linked(pairs, parts, percent), "near-links")
        centred, found = centred.union(links), links.count()
        if not spanning or found == pairs.count():
            return centred
        spanning = found * 2 > searching
        centres = linked_components(centred, "a", "b").select(F.col("node").alias("set"), F.col("component").alias("centre"))


def _apart(members: DataFrame, percent: int, spanning: bool) -> tuple[DataFrame, int]:
    """Pairs of a group that have different centres and may be linked, and how many sets searched for them.

    Sets of a group's largest centre are searched by all others of the group,
    in blocks of a bounded number of sets.
    """
    members = stored(members, "centred-sets")
    sizes = members.groupBy("group", "centre").agg(F.count("*").alias("sets")).groupBy("group").agg(
        F.max_by("centre", "sets").alias("largest"), F.max("sets").alias("most"), F.sum("sets").alias("all")
    )
    several = stored(sizes.filter(F.col("all") > F.col("most")), "several-centres")
    rows = members.join(several.select("group", "largest", F.ceil(F.col("all") / _BLOCK_SETS).alias("blocks")), "group")
    about = ["group", "set", "centre", "n", "map"]
    searched = rows.select(F.expr("pmod(xxhash64(set), blocks)").alias("block"), F.lit(0).alias("searches"), *about)
    searching = rows.filter(F.col("centre") != F.col("largest")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("searches"), *about
    )
    cells = searched.union(searching).repartition("group", "block").sortWithinPartitions("group", "block", "searches")
    pairs = cells.mapInArrow(_close_pairs(percent, spanning), "a long, b long, n_a long, n_b long").distinct()
    return pairs, several.agg(F.sum(F.col("all") - F.col("most"))).first()[0] or 0


def ngram_components(docs: DataFrame, size: int = GRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Two texts are linked if the n-grams they share are at least ``percent`` of
    those in either. ``component_id`` is the smallest id that links lead to,
    the own one included. Copies count as one text with several ids. Texts
    without words (NULL, empty) have no n-grams and no links. A row without an
    id takes part like others.
    """
    texts = docs.select(F.col("doc_id").alias("row"), F.xxhash64("doc_id", "text").alias("key"), text_bytes().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(_heads(size, percent), f"row {kind}, key long, n long, digest binary, head array<long>"), "gram-heads")
    sets = rows.filter("n > 0").groupBy("digest").agg(
        F.min("row").alias("first"), F.min("key").alias("key"), F.any_value("n").alias("n"), F.any_value("head").alias("head")
    )
    sets = stored(sets.withColumn("set", F.monotonically_increasing_id()), "gram-sets")
    # linked sets share more than so many of their first n-grams
    spare = F.floor(F.ceil(percent * F.col("n") / 100) / _SPARE)
    met = _rarest(sets.select("set", spare.alias("spare"), F.explode("head").alias("item"))).select("set", "common")
    # the most central set has the fewest n-grams of its own
    met = stored(met.join(sets.select("set", "key", "n"), "set").withColumn("central", F.col("common") / F.col("n")), "met-sets")

    # only texts that met others are cut up whole, each from one of its copies
    whole = texts.select("key", "text").dropDuplicates(["key"]).join(met, "key")
    cut = whole.select(F.struct("set", "central", "n").alias("about"), "text").mapInArrow(
        _fragments(size, percent),
        "about struct<set:long,central:double,n:long>, parts array<array<long>>, map binary, pieces array<struct<spare:long,items:array<long>>>",
    )
    cut = stored(cut.select("about.*", "parts", "map", "pieces"), "gram-fragments")
    members = stored(cut.select("set", "central", "n", "map").join(_groups(cut), "set"), "gram-groups")
    parts = cut.select("set", F.posexplode("parts").alias("fragment", "grams"))
    links = linked_components(_links(members, parts, percent), "a", "b").withColumnRenamed("node", "set")
    joined = stored(sets.select("digest", "first", "set").join(links, "set", "left").withColumn("component", F.coalesce("component", "set")), "gram-links")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored(joined.join(smallest, "component").select("digest", "component_id"), "gram-components")
    own = F.when(F.col("n") == 0, F.col("row")).otherwise(F.col("component_id"))
    return rows.select("row", "n", "digest").join(found, "digest", "left").select(
        F.col("row").alias("doc_id"), F.col("n").alias("n_shingles"), own.alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The number of n-grams of every document and the smallest id among those it is linked to."""
    return ngram_components(table(spark, folder, "documents"))
