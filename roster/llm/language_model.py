"""An interpolated modified Kneser-Ney model of word pairs, counted in Spark.

The model is a folder of sorted arrays that tasks map into memory, so that it
may be larger than a worker's memory. Words are found by their hash; a word's
number is its place in hash order. Pairs of numbers stand in buckets by their
first word, and those of very frequent first words in several.

    words-BUCKET.keys     sorted hashes, 64 bits
    words-BUCKET.counts   how often each word occurs
    words-BUCKET.rest     what a word leaves to words not seen after it
    words-BUCKET.chance   chance of the word after such a word
    pairs-BUCKET.keys     sorted pairs of numbers
    pairs-BUCKET.counts   how often each pair occurs

A text is its words and one end, which also stands before the first word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import table, text_bytes
from roster.session import new_work_dir, stored

WORD_BITS = 8
PLACE_BITS = 24
PAIRS_IN_BUCKET = 1 << 20
END = b" "  # no word has a space
_SHARED = "shared"  # a file by which a task knows that it sees the same folder as the others
_TOKENS_COUNTED = 1 << 22
_TOKENS_SCORED = 1 << 19
_MEMO_WORDS = 500_000


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]  # of bytes: A-Z only, and white space of ASCII


class Arrays:
    """Sorted keys in buckets, and values beside them, mapped into memory as they are needed."""

    def __init__(self, folder: str, name: str):
        self.folder, self.name, self.open = folder, name, {}

    def __call__(self, bucket: int, part: str) -> np.ndarray:
        if (bucket, part) not in self.open:
            path = f"{self.folder}/{self.name}-{bucket}.{part}.npy"
            self.open[bucket, part] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self.open[bucket, part]

    def save(self, bucket: int, **parts: np.ndarray) -> None:
        """Whole or not at all, so that a repeated task may write again."""
        for part, values in parts.items():
            draft = f"{self.folder}/{uuid.uuid4().hex}.draft"
            with open(draft, "wb") as file:
                np.save(file, values)
            os.replace(draft, f"{self.folder}/{self.name}-{bucket}.{part}.npy")

    def find(self, buckets: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By bucket: which of the keys are there, and at which places."""
        order = np.lexsort((keys, buckets))
        for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            if len(rows) and len(held := self(bucket := int(buckets[rows[0]]), "keys")):
                places = np.searchsorted(held, keys[rows])
                real = held[np.minimum(places, len(held) - 1)] == keys[rows]
                yield bucket, rows[real], places[real]


class Model:
    """What a task needs to look up words and pairs."""

    def __init__(self, folder: str, distinct: int, total: int, discounts: tuple = (), unseen: float = 1.0):
        self.folder, self.distinct, self.total = folder, distinct, total
        self.discounts, self.unseen = np.array(discounts), unseen
        self.pair_bits = max(WORD_BITS, (total // PAIRS_IN_BUCKET).bit_length())

    @cached_property
    def words(self) -> Arrays:
        if not os.path.exists(f"{self.folder}/{_SHARED}"):
            raise FileNotFoundError(f"the language model's folder {self.folder} is not shared with this machine")
        return Arrays(self.folder, "words")

    @cached_property
    def pairs(self) -> Arrays:
        return Arrays(self.folder, "pairs")

    def buckets(self, before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The bucket of each pair. ``counts``: of the first word; each PAIRS_IN_BUCKET / 4 take one more bucket."""
        spread = (counts // (PAIRS_IN_BUCKET // 4) + 1).astype(np.uint64)
        return (_mixed(before) + _mixed(after) % spread) & np.uint64((1 << self.pair_bits) - 1)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


class Lookup(dict):
    """Gives each word that comes up a place, and keeps there what the model has of the word."""

    def __init__(self, model: Model | None = None, parts: tuple[str, ...] = ()):
        self.model, self.parts = model, parts
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new, self.columns = [], {name: np.zeros(0) for name in ("number", *self.parts)}

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def portions(self, batches: Iterable[list[bytes]], most: int = _TOKENS_COUNTED) -> Iterator[list[np.ndarray]]:
        """The places of the tokens of each text, by a bounded number of tokens (or one longer text)."""
        held, size = [], 0
        for batch in batches:
            for text in batch:
                held.append(np.fromiter(map(self.__getitem__, tokens(text)), np.int32))
                size += len(held[-1])
                if size >= most:
                    yield held
                    held, size = [], 0
                    if len(self) > _MEMO_WORDS:
                        self.forget()
        if held:
            yield held

    def held(self) -> dict[str, np.ndarray]:
        """By part of the model the values at each place. ``number`` is -1 for unknown words, other parts are 0."""
        if self.new:
            keys = np.fromiter(map(xxhash.xxh64_intdigest, self.new), np.uint64, len(self.new))
            more = {"number": np.full(len(keys), -1)} | {part: np.zeros(len(keys)) for part in self.parts}
            for bucket, rows, places in self.model.words.find(keys >> np.uint64(64 - WORD_BITS), keys):
                more["number"][rows] = (bucket << PLACE_BITS) + places
                for part in self.parts:
                    more[part][rows] = self.model.words(bucket, part)[places]
            self.columns = {name: np.concatenate([column, more[name]]) for name, column in self.columns.items()}
            self.columns["number"] = self.columns["number"].astype(np.int64)
            self.new = []
        return self.columns


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    return (batch["text"].to_pylist() for batch in batches)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lookup = Lookup()
    for portion in lookup.portions(_texts(batches)):
        keys = np.fromiter(map(xxhash.xxh64_intdigest, lookup), np.uint64, len(lookup))
        buckets = (keys >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        yield from _rows(bucket=buckets, key=keys.view(np.int64), n=np.bincount(np.concatenate(portion)))
        lookup.forget()


def _rows(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield from pa.table(columns).to_batches(max_chunksize=100_000)


def _pair_counts(model: Model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model, ("counts",))
        for portion in lookup.portions(_texts(batches)):
            places = np.concatenate([[lookup[END]], *portion])
            held = lookup.held()
            numbers = held["number"][places].astype(np.uint64)
            keys, first, n = np.unique(numbers[:-1] << np.uint64(32) | numbers[1:], return_index=True, return_counts=True)
            buckets = model.buckets(numbers[first], numbers[first + 1], held["counts"][places[first]])
            yield from _rows(bucket=buckets.astype(np.int32), key=keys.view(np.int64), n=n)

    return count


def _saved(counted: DataFrame, arrays: Arrays, about: Callable, schema: str) -> DataFrame:
    """Save the summed counts of rows ``bucket, key, n``; what ``about`` says of each bucket."""

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in chain(batches, [None]):
            rows = np.full((1, 3), -1) if batch is None else np.stack([c.to_numpy() for c in batch.columns], 1)
            for part in np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1):
                if part[0, 0] != bucket:
                    if held:
                        _, keys, counts = np.concatenate(held).T.copy()
                        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                        keys, counts = keys[starts].view(np.uint64), np.add.reduceat(counts, starts)
                        order = np.argsort(keys, kind="stable")  # keys came in the order of signed numbers
                        keys, counts = keys[order], counts[order]
                        arrays.save(bucket, keys=keys, counts=counts.astype(np.min_scalar_type(counts.max())))
                        yield from _rows(**about(bucket, keys, counts))
                    bucket, held = int(part[0, 0]), []
                held.append(part)

    narrow = counted.select(F.col("bucket").cast("long"), "key", "n")
    return narrow.repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(save, schema)


def _about_words(bucket: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    return {"bucket": np.array([bucket]), "words": np.array([len(keys)]), "total": np.array([counts.sum()])}


_PAIR_STATS = [f"after_{k}" for k in (1, 2, 3, 4, 5)]


def _about_pairs(bucket: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Per word: with how many words it stands before 1, 2, 3, 4 and more times; after how many it stands."""
    before, row = np.unique(keys >> np.uint64(32), return_inverse=True)
    after, many = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
    nothing = np.zeros(len(after), np.int64)
    stats = {"number": np.concatenate([before, after]).astype(np.int64)}
    for k, name in enumerate(_PAIR_STATS, 1):
        stats[name] = np.concatenate([np.bincount(row[np.minimum(counts, 5) == k], minlength=len(before)), nothing])
    return stats | {"contexts": np.concatenate([np.zeros(len(before), np.int64), many])}


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and more, by how many things were counted once to four times."""
    if not (ones and twos and threes and fours):
        return 0.5, 1.0, 1.5  # too few to estimate
    y = ones / (ones + 2 * twos)
    found = (1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes)
    return tuple(min(max(value, 0.0), float(k)) for k, value in enumerate(found, 1))


def _mounted(path: str) -> str:
    parts = urlsplit(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"arrays are mapped into memory, so spark.checkpoint.dir must be a mounted folder, not {path}")
    return parts.path


def train(docs: DataFrame) -> Model:
    """Count all words and pairs of ``docs`` and store the model below the shared folder.

    NULL and empty texts count as one end. Without documents the model knows
    no word.
    """
    spark = docs.sparkSession
    folder = _mounted(new_work_dir(spark, "language-model"))
    os.makedirs(folder)
    texts = docs.select(text_bytes().alias("text"))
    counts = "bucket int, key long, n long"
    saved = _saved(texts.mapInArrow(_word_counts, counts), Arrays(folder, "words"), _about_words, "bucket long, words long, total long")
    rows = saved.collect()  # one for each bucket
    if rows and max(row["words"] for row in rows) >= 1 << PLACE_BITS:
        raise ValueError("more distinct words than numbers of 32 bits have room for")
    if not all(os.path.exists(f"{folder}/words-{row['bucket']}.keys.npy") for row in rows):
        raise FileNotFoundError(f"what tasks write to {folder} does not arrive; spark.checkpoint.dir must be mounted on all machines")
    with open(f"{folder}/{_SHARED}", "wb"):
        pass
    distinct, total = (sum(row[c] for row in rows) for c in ("words", "total"))
    model = Model(folder, distinct, total)

    stats = ", ".join(f"{name} long" for name in ("number", *_PAIR_STATS, "contexts"))
    pairs = _saved(texts.mapInArrow(_pair_counts(model), counts), Arrays(folder, "pairs"), _about_pairs, stats)
    known = stored(pairs.groupBy("number").agg(*(F.sum(c).alias(c) for c in (*_PAIR_STATS, "contexts"))), "word-contexts")
    of_pairs = known.agg(*(F.sum(c) for c in (*_PAIR_STATS, "contexts")), *(F.count_if(F.col("contexts") == k) for k in (1, 2, 3, 4))).first()
    once, twice, thrice, four, _, distinct_pairs, *words_after = (value or 0 for value in of_pairs)
    d, e = discounts(once, twice, thrice, four), discounts(*words_after)
    more = distinct - words_after[0] - words_after[1]
    unseen = (e[0] * words_after[0] + e[1] * words_after[1] + e[2] * more) / max(distinct_pairs, 1) / (distinct + 1) if distinct else 1.0
    _save_chances(known, model, d, e, distinct_pairs, unseen)
    return Model(folder, distinct, total, d, unseen)


def _save_chances(known: DataFrame, model: Model, d: tuple, e: tuple, pairs: int, unseen: float) -> None:
    """Save ``rest`` and ``chance`` of each word beside its key."""

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"bucket": []}), *batches])
        for bucket, part in rows.groupby("bucket"):
            part, counts = part.sort_values("number"), model.words(int(bucket), "counts")
            rest, chance = (part["left"] / counts).to_numpy(np.float32), part["chance"].to_numpy(np.float32)
            model.words.save(int(bucket), rest=rest, chance=chance)
        yield pd.DataFrame({"words": [len(rows)]})

    left = d[0] * F.col("after_1") + d[1] * F.col("after_2") + d[2] * (F.col("after_3") + F.col("after_4") + F.col("after_5"))
    taken = F.element_at(F.array(*map(F.lit, e)), F.least("contexts", F.lit(3)).cast("int"))
    chance = (F.col("contexts") - taken) / F.lit(max(pairs, 1)) + F.lit(unseen)
    bucket = F.shiftright("number", PLACE_BITS)
    rows = known.select(bucket.alias("bucket"), "number", left.alias("left"), chance.alias("chance"))
    rows.repartition("bucket").mapInPandas(save, "words long").agg(F.sum("words")).collect()


def score(model: Model) -> Callable[[Column], Column]:
    """A function of the text in UTF-8: ``n_tokens``, ``n_known``, ``score`` and ``base_score``.

    ``score`` is the model's log10 probability of the text, ``base_score``
    that of single tokens with one added to each count.
    """
    parts = ("counts", "rest", "chance")

    def of(lookup: Lookup, texts: list[np.ndarray]) -> pd.DataFrame:
        places = np.concatenate([[lookup[END]], *texts])
        held = lookup.held()
        number, counts, rest, chance = (held[name] for name in ("number", *parts))
        known, before, after = number >= 0, places[:-1], places[1:]
        found = np.where(known, rest, 1)[before] * np.where(known, chance, model.unseen)[after]
        both = np.flatnonzero(known[before] & known[after])
        a, b = number[before[both]].astype(np.uint64), number[after[both]].astype(np.uint64)
        buckets = model.buckets(a, b, counts[before[both]])
        for bucket, rows, at in model.pairs.find(buckets, a << np.uint64(32) | b):
            n = model.pairs(bucket, "counts")[at].astype(np.int64)
            found[both[rows]] += (n - model.discounts[np.minimum(n, 3) - 1]) / counts[before[both[rows]]]
        base = np.log10((counts + 1) / (model.total + model.distinct + 1))
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        return pd.DataFrame(
            {
                "n_tokens": [len(text) for text in texts],
                "n_known": np.add.reduceat(known[after].astype(np.int64), starts),
                "score": np.add.reduceat(np.log10(found), starts),
                "base_score": np.add.reduceat(base[after], starts),
            }
        )

    @F.pandas_udf("n_tokens long, n_known long, score double, base_score double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lookup = Lookup(model, parts)
        for batch in batches:
            yield pd.concat([of(lookup, portion) for portion in lookup.portions([batch], _TOKENS_SCORED)])
            if len(lookup) > _MEMO_WORDS:
                lookup.forget()

    return scores


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is under a model of six sevenths of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(model)(text_bytes()).alias("found"))
    columns = ("n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
    return scored.select("doc_id", "held_out", *(F.col(f"found.{c}") if isinstance(c, str) else c for c in columns))
