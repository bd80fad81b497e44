"""Phrases whose words stand together more often than apart, from a weighted de Bruijn graph.

Nodes are sequences of three words, and an edge leads from each to the one that
starts a word later: an edge stands for four words in a row, and its weight is
how often they occur. Near the end of a piece of text, where no four words are
left, an edge leads to an end mark instead. So what flows out of a node is the
count of its three words, and summing on gives the counts of two words and one.

A node that passes nearly all of its flow to one neighbour is part of a longer
phrase, and is merged into it. A phrase within another one is also within one
that is a single word longer and at least as frequent, so neighbours suffice.

Only phrases from a least count on are looked for, and these have no rarer
words; so rare words end a piece. The others are numbered, by arrays that tasks
map into memory from the shared folder.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.llm.common import table, text_bytes
from roster.session import new_work_dir, stored

LEAST_COUNT = 30
LONGEST = 4
MERGED_PERCENT = 80
LISTED = 2000
_PIECE_END = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
_TOKENS = 1 << 19
_WAITING = 4
_PLACE_BITS = 24
_LOW = (1 << 32) - 1


def _tokens(text: bytes) -> list[bytes]:
    """The words, A-Z lower-cased, with a full stop where a piece ends."""
    return _PIECE_END.sub(b" . ", text.lower()).split()


class _Numbers(dict):
    """Numbers words as they first come; 0 stands for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The distinct tokens of several texts of one language, the end first, and the place there of each token.

    A portion has a bounded number of tokens (or one longer text), and so have all that wait together.
    """
    held, sizes = {}, Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            places, parts = held.setdefault(lang, (_Numbers({b".": 0}), []))
            tokens = [*_tokens(text), b"."]
            parts.append(np.fromiter(map(places.__getitem__, tokens), np.uint32, len(tokens)))
            sizes[lang] += len(tokens)
            if sizes[lang] >= _TOKENS or sizes.total() >= _WAITING * _TOKENS:
                longest = max(sizes, key=sizes.get)
                del sizes[longest]
                places, parts = held.pop(longest)
                yield longest, [*places], np.concatenate(parts)
    for lang, (places, parts) in held.items():
        yield lang, [*places], np.concatenate(parts)


def _keys(lang: str, words: list[bytes]) -> np.ndarray:
    start = lang.encode() + b" "
    return np.fromiter((xxhash.xxh64_intdigest(start + word) for word in words), np.uint64, len(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, places in _portions(batches):
        words, counts = words[1:], np.bincount(places, minlength=len(words))[1:]
        yield pa.record_batch({
            "lang": pa.array([lang] * len(words), pa.string()), "word": pa.array(words, pa.binary()),
            "key": _keys(lang, words).view(np.int64), "n": pa.array(counts, pa.int64()),
        })


class Vocabulary:
    """Numbers of the words that are frequent enough, in sorted arrays by the first byte of the words' keys."""

    def __init__(self, folder: str):
        self.folder, self.buckets = folder, frozenset()

    def _path(self, bucket: int) -> str:
        return f"{self.folder}/{bucket}.npy"

    def save(self, words: pa.Table) -> pa.Table:
        """Number the words of one bucket. A file appears whole or not at all, so a task may be repeated."""
        words = words.take(np.argsort(words["key"].to_numpy().view(np.uint64)))
        keys = words["key"].to_numpy().view(np.uint64)
        if len(keys) >= 1 << _PLACE_BITS or (keys[1:] == keys[:-1]).any():
            raise ValueError("the words of a bucket can't be told apart by their numbers")
        draft = f"{self.folder}/{uuid.uuid4().hex}.draft"
        with open(draft, "wb") as file:
            np.save(file, keys)
        bucket = int(keys[0] >> np.uint64(56))
        os.replace(draft, self._path(bucket))
        numbers = (bucket << _PLACE_BITS) + 1 + np.arange(len(keys))
        return pa.table({"number": numbers, "lang": words["lang"], "word": words["word"]})

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; 0 for a rare word. A bucket's missing file is an error."""
        found, buckets = np.zeros(len(keys), np.uint64), keys >> np.uint64(56)
        for bucket in self.buckets.intersection(np.unique(buckets).tolist()):
            held, here = np.load(self._path(bucket), mmap_mode="r"), np.flatnonzero(buckets == bucket)
            places = np.searchsorted(held, keys[here])
            real = held[np.minimum(places, len(held) - 1)] == keys[here]
            found[here[real]] = (bucket << _PLACE_BITS) + 1 + places[real]
        return found


def _edges(vocabulary: Vocabulary):
    """The edges of each text as two words in ``a`` and two in ``b``, 0 standing for an end; counted within portions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, places in _portions(batches):
            known = vocabulary.numbers(_keys(lang, words))
            known[0] = 0
            one = known[places]
            parts = [np.append(one, np.zeros(LONGEST - 1, np.uint64))]
            for _ in range(LONGEST - 1):
                parts.append(np.where(parts[-1][:-1] > 0, parts[0][len(parts) :], 0).astype(np.uint64))
            parts = [part[: len(one)][one > 0] for part in parts]
            a, b = parts[0] << np.uint64(32) | parts[1], parts[2] << np.uint64(32) | parts[3]
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)])
            columns = {"a": a[first].view(np.int64), "b": b[first].view(np.int64), "n": np.diff(first, append=len(a))}
            yield from pa.table(columns).to_batches(max_chunksize=100_000)

    return count


def _first(pair: Column) -> Column:
    return pair.bitwiseAND(~_LOW)


def _second(pair: Column) -> Column:
    return F.shiftleft(pair, 32)


def _phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """``a, b, f, longer`` of all phrases of one to four words with ``f`` of at least ``least``.

    ``longer`` is the greatest count, of at least ``least`` too, among phrases with one more word at the end.
    """
    a, b, none = F.col("a"), F.col("b"), F.lit(0).cast("long")
    level = edges.select("a", "b", "f", none.alias("longer"), (_second(b) != 0).alias("whole"))
    levels = [level]
    # what is left without the last word, and whether it still has as many words as the level stands for
    for left_a, left_b, whole in ((a, _first(b), b != 0), (a, none, _second(a) != 0), (_first(a), none, a != 0)):
        longer = F.max(F.when(F.col("whole") & (F.col("f") >= least), F.col("f")).otherwise(none))
        level = level.groupBy(left_a.alias("a"), left_b.alias("b")).agg(F.sum("f").alias("f"), longer.alias("longer"))
        level = stored(level.withColumn("whole", whole), "shorter-phrases")
        levels.append(level)
    return reduce(DataFrame.unionByName, (one.filter(F.col("whole") & (F.col("f") >= least)).drop("whole") for one in levels))


def _cuts() -> Column:
    """Both parts of a phrase ``a, b`` cut after its first one, two and three words."""
    a, b = F.col("a"), F.col("b")
    none, after_a = F.lit(0).cast("long"), F.shiftrightunsigned(b, 32)
    cuts = [
        (1, _first(a), none, _second(a).bitwiseOR(after_a), _second(b), _second(a) != 0),
        (2, a, none, b, none, b != 0),
        (3, a, _first(b), _second(b), none, _second(b) != 0),
    ]
    names = ("k", "a1", "b1", "a2", "b2")
    every = [F.when(real, F.struct(*[F.lit(v).alias(n) if n == "k" else v.alias(n) for n, v in zip(names, cut, strict=True)])) for *cut, real in cuts]
    return F.filter(F.array(*every), lambda cut: cut.isNotNull())


def collocations(docs: DataFrame, least: int = LEAST_COUNT, merged_percent: int = MERGED_PERCENT) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of all phrases of two to four words that occur ``least`` times.

    Pieces end at punctuation and line breaks; case of A-Z does not matter, and
    each language is counted for itself (NULL: ``und``). ``a`` is the phrase's
    count, ``l`` and ``r`` are those of its parts at the cut with the lowest
    ``score``, 2,000,000 a / (l + r), and ``n`` is the number of all words. A
    phrase is left out if a longer one has ``merged_percent`` of its count.
    NULL and empty texts have no phrases.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word binary, key long, n long")
    words = stored(words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    folder = urlsplit(new_work_dir(spark, "vocabulary")).path
    os.makedirs(folder)
    vocabulary = Vocabulary(folder)
    frequent = words.filter(F.col("n") >= least).groupBy(F.shiftrightunsigned("key", 56).alias("bucket"))
    numbers = stored(frequent.applyInArrow(lambda words: vocabulary.save(words), "number long, lang string, word binary"), "word-numbers")
    vocabulary.buckets = frozenset(r[0] for r in numbers.select(F.shiftright("number", _PLACE_BITS)).distinct().collect())  # up to 256

    edges = texts.mapInArrow(_edges(vocabulary), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("f"))
    counts = stored(_phrase_counts(stored(edges, "phrase-edges"), least), "phrase-counts")
    cut = F.get(_cuts(), F.lit(0))  # what is left without the first word; NULL for a single word
    before = counts.filter(_second(F.col("a")) != 0).select(cut["a2"].alias("a"), cut["b2"].alias("b"), "f")
    before = before.groupBy("a", "b").agg(F.max("f").alias("before"))
    apart = 100 * F.greatest("longer", F.coalesce("before", F.lit(0))) < merged_percent * F.col("f")
    phrases = counts.filter(_second(F.col("a")) != 0).join(before, ["a", "b"], "left").filter(apart)

    parts = phrases.select("a", "b", "f", F.inline(_cuts()))
    for side, part in (("l", "1"), ("r", "2")):
        parts = parts.join(counts.select(F.col("a").alias(f"a{part}"), F.col("b").alias(f"b{part}"), F.col("f").alias(side)), [f"a{part}", f"b{part}"])
    score = F.expr("(CAST(f AS DECIMAL(38, 0)) * 2000000) DIV (l + r)")
    best = parts.groupBy("a", "b", "f").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    places = F.array(*[F.struct(F.lit(k).alias("place"), number.alias("number")) for k, number in enumerate(
        [F.shiftrightunsigned("a", 32), F.col("a").bitwiseAND(_LOW), F.shiftrightunsigned("b", 32), F.col("b").bitwiseAND(_LOW)])])
    spelled = best.select("a", "b", "f", "cut", F.inline(places)).filter("number <> 0").join(numbers, "number")
    spelled = spelled.groupBy("a", "b").agg(
        F.any_value("lang").alias("lang"), F.any_value("f").alias("f"), F.any_value("cut").alias("cut"),
        F.array_sort(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))).alias("words"),
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.join(totals, "lang").select(
        "lang", F.array_join("words.word", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(docs: DataFrame, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of each language with their ``rank``, by score, count, then phrase."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= listed)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return top_collocations(table(spark, folder, "documents"))
