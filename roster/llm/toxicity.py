"""Toxicity scores by a bidirectional gated recurrent network with attention.

A text is read in overlapping windows, one from each of its words on. Each word comes in as two
vectors, one of the word and one of its character groups, so that unseen forms
of a known stem are recognised. Two gated recurrent layers read a window
forwards and backwards, and attention pools their states into one number. A
document is as toxic as its windows with the highest numbers.

The network is small and trained with numpy on a bounded sample of labelled
documents. Scoring runs in tasks over every window of every text. As inputs
depend on the word alone, their share of the gates is worked out once for each
distinct word and looked up from then on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import table

WINDOW_WORDS = 32
LEARNT_STRIDE = 24
"""Training looks at windows that begin so many words apart; scoring at all."""
THRESHOLD = 0.7
SAMPLE_ROWS = 1_500
"""Labelled documents of each class to learn from, at most."""
SAMPLE_BYTES = 16_000
"""Longer texts are not learnt from (but scored like all others)."""

_HIDDEN = 8
_SLOTS = 1 << 15  # rows of each table of word and character vectors
_VECTOR = 8
_GROUPS = range(3, 8)  # bytes in a character group
_MEMO_WORDS = 100_000
_FEATURES_AT_ONCE = 20_000
_WINDOWS_AT_ONCE = 2048
_SCORED_AT_ONCE = 4096
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_SPACES).split()


def word_features(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of each word; the slots of all its character groups; where each word's groups start."""
    letters = np.frombuffer(b"".join(b"<%b>\0\0\0\0\0\0" % w for w in found), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 2
    starts = np.concatenate([[0], np.cumsum(sizes + 6)[:-1]])
    place = np.arange(len(letters) - 6) - np.repeat(starts, sizes + 6)[: len(letters) - 6]
    room = np.repeat(sizes, sizes + 6)[: len(letters) - 6] - place
    hashes, slots, owners = np.zeros(len(place), np.uint64), [], []
    owner = np.repeat(np.arange(len(found)), sizes + 6)[: len(place)]
    for size in range(1, max(_GROUPS) + 1):
        hashes = hashes * np.uint64(0x100000001B3) + letters[size - 1 : size - 1 + len(hashes)] + np.uint64(1)
        if size in _GROUPS:
            real = room >= size
            slots.append((hashes[real] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49))
            owners.append(owner[real])
    order = np.argsort(np.concatenate(owners), kind="stable")
    counts = np.bincount(np.concatenate(owners), minlength=len(found))
    whole = np.fromiter((hash_word(w) for w in found), np.int64, len(found))
    return whole, np.concatenate(slots)[order].astype(np.int32), np.concatenate([[0], np.cumsum(counts)[:-1]])


def hash_word(word: bytes) -> int:
    return int.from_bytes(word[:64], "little") * 0x9E3779B97F4A7C15 % (1 << 61) % (_SLOTS - 1)


def word_inputs(net: dict, whole: np.ndarray, groups: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per word its vector and the sum of its character groups' vectors, by the root of their number."""
    counts = np.diff(np.append(starts, len(groups)))
    letters = np.add.reduceat(net["groups"][groups], starts) / np.sqrt(counts)[:, None]
    return np.hstack([net["words"][whole], letters]).astype(np.float32)


def word_gates(net: dict, inputs: np.ndarray) -> np.ndarray:
    """What the gates of both directions take from each word."""
    return np.hstack([inputs @ net[f"w{k}"] + net[f"b{k}"] for k in (0, 1)])


class Lexicon(dict):
    """Numbers words as they come; what the gates take from word ``n`` stands in row ``n``."""

    def __init__(self, net: dict):
        self.net, self.new = net, []
        self.rows = word_gates(net, np.zeros((1, 2 * _VECTOR), np.float32))  # row 0 is padding

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        self.new.append(word)
        return number

    def numbers(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))

    def gates(self) -> np.ndarray:
        if self.new:
            more = word_gates(self.net, word_inputs(self.net, *word_features(self.new)))
            self.rows, self.new = np.vstack([self.rows, more]), []
        return self.rows


def window_starts(count: int) -> np.ndarray:
    """Windows to learn from begin every LEARNT_STRIDE words; the last one ends with the text."""
    return np.append(np.arange(0, count - WINDOW_WORDS, LEARNT_STRIDE), max(count - WINDOW_WORDS, 0))


def windows_of(numbers: np.ndarray) -> np.ndarray:
    if len(numbers) < WINDOW_WORDS:
        return np.pad(numbers, (0, WINDOW_WORDS - len(numbers)))[None]
    return numbers[window_starts(len(numbers))[:, None] + np.arange(WINDOW_WORDS)]


def _squash(x: np.ndarray) -> np.ndarray:
    """To -1..1, like tanh at a fifth of its cost; changes ``x``."""
    x /= 1 + np.abs(x)
    return x


def _slope(y: np.ndarray) -> np.ndarray:
    """The slope of ``_squash`` where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


def window_logits(net: dict, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """One number for each window of word numbers; ``gates`` has a row for each word."""
    out = [np.zeros(0, np.float32)]
    for first in range(0, len(windows), _WINDOWS_AT_ONCE):
        part = np.ascontiguousarray(windows[first : first + _WINDOWS_AT_ONCE].T)
        seen = np.zeros((WINDOW_WORDS, 2, part.shape[1]), np.float32)
        for k, order in enumerate((range(WINDOW_WORDS), reversed(range(WINDOW_WORDS)))):
            own = np.ascontiguousarray(gates[:, 3 * _HIDDEN * k : 3 * _HIDDEN * (k + 1)])
            state = np.zeros((_HIDDEN, part.shape[1]), np.float32)
            for t in order:
                state = _step(np.ascontiguousarray(own[part[t]].T), state, net[f"u{k}"])[0]
                seen[t] += net[f"pool{k}"] @ state
        out.append(_pooled(part, seen)[1] + net["bias"][0])
    return np.concatenate(out)


def _pooled(words_in: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much attention each word of a window gets, and the mean value under that attention."""
    attention = np.exp(np.clip(seen[:, 0], -30, 30)) * (words_in > 0) + 1e-20
    attention /= attention.sum(0)
    return attention, (attention * seen[:, 1]).sum(0)


def _step(taken: np.ndarray, state: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    """A gated recurrent unit: the next state, then what its gradient needs. Changes ``taken``."""
    own = u @ state
    taken[: 2 * _HIDDEN] += own[: 2 * _HIDDEN]
    gates = _squash(taken[: 2 * _HIDDEN])
    gates *= 0.5
    gates += 0.5
    reset, keep = gates[:_HIDDEN], gates[_HIDDEN:]
    taken[2 * _HIDDEN :] += reset * own[2 * _HIDDEN :]
    new = _squash(taken[2 * _HIDDEN :])
    return new + keep * (state - new), state, reset, keep, new, own[2 * _HIDDEN :]


def _gradients(net: dict, inputs: np.ndarray, windows: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the logistic loss: by parameter, and by row of ``inputs``."""
    part, many = windows.T, len(windows)
    steps, seen = ([], []), np.zeros((WINDOW_WORDS, 2, many), np.float32)
    for k in (0, 1):
        taken, state = inputs @ net[f"w{k}"] + net[f"b{k}"], np.zeros((_HIDDEN, many), np.float32)
        for t in range(WINDOW_WORDS) if k == 0 else reversed(range(WINDOW_WORDS)):
            steps[k].append((t, *_step(taken[part[t]].T.copy(), state, net[f"u{k}"])))
            state = steps[k][-1][1]
            seen[t] += net[f"pool{k}"] @ state
    attention, pooled = _pooled(part, seen)
    error = (1 / (1 + np.exp(-np.clip(pooled + net["bias"][0], -30, 30))) - toxic) * weight / many
    by_seen = np.stack([attention * (seen[:, 1] - pooled), attention], 1) * error
    out, by_input = {"bias": np.array([error.sum()])}, np.zeros_like(inputs)
    for k in (0, 1):
        u, pool = net[f"u{k}"], net[f"pool{k}"]
        back, by_u, by_pool = np.zeros((_HIDDEN, many), np.float32), np.zeros_like(u), np.zeros_like(pool)
        by_gates = np.zeros((WINDOW_WORDS, 3 * _HIDDEN, many), np.float32)
        for t, state, before, reset, keep, new, own in reversed(steps[k]):
            by_pool += by_seen[t] @ state.T
            back = back + pool.T @ by_seen[t]
            by_new = back * (1 - keep) * _slope(new)
            by_keep = back * (before - new) * _slope(2 * keep - 1) / 2
            by_reset = by_new * own * _slope(2 * reset - 1) / 2
            by_gates[t] = np.vstack([by_reset, by_keep, by_new])
            by_own = np.vstack([by_reset, by_keep, by_new * reset])
            by_u += by_own @ before.T
            back = back * keep + u.T @ by_own
        flat, rows = by_gates.transpose(0, 2, 1).reshape(-1, 3 * _HIDDEN), part.ravel()
        out |= {f"u{k}": by_u, f"pool{k}": by_pool, f"b{k}": flat.sum(0), f"w{k}": inputs[rows].T @ flat}
        by_input += _sum_rows(rows, flat @ net[f"w{k}"].T, len(inputs))
    return out, by_input


def _sum_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(rows, column, count) for column in values.T], 1).astype(np.float32)


def new_network(rng: np.random.Generator) -> dict:
    def random(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    net = {"words": np.zeros((_SLOTS, _VECTOR), np.float32), "groups": random(_SLOTS, _VECTOR, scale=0.1)}
    net |= {f"w{k}": random(2 * _VECTOR, 3 * _HIDDEN, scale=0.5) for k in (0, 1)}
    net |= {f"u{k}": random(3 * _HIDDEN, _HIDDEN, scale=0.3) for k in (0, 1)}
    net |= {f"b{k}": np.zeros(3 * _HIDDEN, np.float32) for k in (0, 1)}
    net |= {f"pool{k}": random(2, _HIDDEN, scale=0.5) for k in (0, 1)}
    return net | {"bias": np.zeros(1, np.float32)}


def _running_logits(net: dict, gates: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The number of the window at each place of a row of words.

    Neighbouring windows share all but one word, so what the gates take from
    the words is laid out once, and step ``t`` of all windows is a slice of it.
    """
    windows = np.lib.stride_tricks.sliding_window_view(numbers, WINDOW_WORDS).T
    many = windows.shape[1]
    seen, taken = np.zeros((WINDOW_WORDS, 2, many), np.float32), np.empty((3 * _HIDDEN, many), np.float32)
    own, size = np.empty((3 * _HIDDEN + 2, many), np.float32), np.empty_like(taken)
    gate, new = slice(2 * _HIDDEN), slice(2 * _HIDDEN, 3 * _HIDDEN)
    for k in (0, 1):
        rows = np.ascontiguousarray(gates[:, 3 * _HIDDEN * k : 3 * _HIDDEN * (k + 1)][numbers].T)
        # one product gives what a step takes from the state and what attention sees of it
        both = np.vstack([net[f"u{k}"], net[f"pool{k}"]])
        both[new] *= 0.5  # the gates stay doubled, 0 to 2
        state = np.zeros((_HIDDEN, many), np.float32)
        own[:] = 0
        for t in range(WINDOW_WORDS) if k == 0 else reversed(range(WINDOW_WORDS)):
            # as in _step, but in place
            np.add(rows[gate, t : t + many], own[gate], out=taken[gate])
            np.abs(taken[gate], out=size[gate])
            size[gate] += 1
            taken[gate] /= size[gate]
            taken[gate] += 1
            own[new] *= taken[:_HIDDEN]
            np.add(rows[new, t : t + many], own[new], out=taken[new])
            np.abs(taken[new], out=size[new])
            size[new] += 1
            taken[new] /= size[new]
            state -= taken[new]
            state *= 0.5
            state *= taken[_HIDDEN : 2 * _HIDDEN]
            state += taken[new]
            np.matmul(both, state, out=own)
            seen[t] += own[3 * _HIDDEN :]
    return _pooled(windows, seen)[1] + net["bias"][0]


def _all_logits(net: dict, gates: np.ndarray, texts: list[np.ndarray], many: np.ndarray) -> np.ndarray:
    """The numbers of all windows of all texts, of which each has ``many``."""
    numbers, more = np.concatenate(texts), WINDOW_WORDS - 1
    parts = (numbers[k : k + _SCORED_AT_ONCE + more] for k in range(0, len(numbers) - more, _SCORED_AT_ONCE))
    found = np.concatenate([_running_logits(net, gates, part) for part in parts])
    # windows that lead from one text into the next don't count
    return found[np.arange(many.sum()) + np.repeat(np.arange(len(many)) * more, many)]


def text_logits(net: dict, batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
    """Per text the highest number of its windows; minus infinity without words."""
    lexicon = Lexicon(net)
    for texts in batches:
        copies, texts = pd.factorize(texts.fillna(""))  # a repeated text is scored once
        out, ends, waiting = [], [], []
        for k, text in enumerate(texts, 1):
            found = lexicon.numbers(words(text))
            if len(found):
                waiting.append(np.pad(found, (0, max(WINDOW_WORDS - len(found), 0))))
            ends.append(len(waiting[-1]) - WINDOW_WORDS + 1 if len(found) else 0)
            if sum(ends) >= _SCORED_AT_ONCE or k == len(texts):
                best, many = np.full(len(ends), -np.inf), np.array(ends)
                if waiting:
                    logits = _all_logits(net, lexicon.gates(), waiting, many[many > 0])
                    best[many > 0] = np.maximum.reduceat(logits, (np.cumsum(many) - many)[many > 0])
                out.append(best)
                ends, waiting = [], []
                if len(lexicon) > _MEMO_WORDS:
                    lexicon = Lexicon(net)
        yield np.concatenate(out)[copies] if out else np.zeros(0)


def train(texts: list[str], toxic: list[int], rounds: int = 10, seed: int = 7) -> dict | None:
    """A network for texts of both classes; None if one class is missing.

    Only documents are labelled, so each round learns from the window of each
    document that now looks the most toxic, and from another one of each clean
    document. Tables of vectors and layers follow Adam's rule.
    """
    labels = np.array(toxic, np.float32)
    if len(set(toxic)) < 2:
        return None
    rng = np.random.default_rng(seed)
    net = new_network(rng)
    lexicon = Lexicon(net)
    windows = [windows_of(lexicon.numbers(words(text))) for text in texts]
    starts = np.concatenate([[0], np.cumsum([len(w) for w in windows])[:-1]])
    windows, many = np.vstack(windows), np.array([len(w) for w in windows])
    known = list(lexicon)
    parts = [word_features(known[k : k + _FEATURES_AT_ONCE]) for k in range(0, len(known), _FEATURES_AT_ONCE)]
    whole, groups = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    counts = np.concatenate([np.diff(np.append(part[2], len(part[1]))) for part in parts])
    first = np.cumsum(counts) - counts
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in net.items()}
    balance = np.where(labels == 1, len(labels) / labels.sum(), len(labels) / (1 - labels).sum()) / 2
    step, nothing = 0, np.zeros((1, 2 * _VECTOR), np.float32)
    owner = np.repeat(np.arange(len(many)), many)
    for turn in range(rounds):
        gates = np.vstack([word_gates(net, rows) for rows in chain([nothing], (word_inputs(net, *part) for part in parts))])
        logits = window_logits(net, gates, windows)
        top = np.lexsort((logits, owner))[np.cumsum(many) - 1]
        other = starts + rng.integers(0, many)
        chosen = rng.permutation(np.concatenate([top, other[labels == 0]]))
        batch = min(max(len(chosen) // 32, 16), 128)
        for k in range(0, len(chosen), batch):
            pick = chosen[k : k + batch]
            numbers, local = np.unique(np.append(windows[pick], 0), return_inverse=True)
            real = numbers[1:] - 1
            ends = np.cumsum(counts[real])
            own = groups[np.repeat(first[real] - ends + counts[real], counts[real]) + np.arange(ends[-1])]
            seen = rng.random((len(real), 1)) < 0.5  # leave out some words' own vectors, so that their characters count
            inputs = word_inputs(net, whole[real], own, ends - counts[real])
            inputs[:, :_VECTOR] *= seen
            labelled = labels[owner[pick]], balance[owner[pick]]
            grads, by_input = _gradients(net, np.vstack([nothing, inputs]), local[:-1].reshape(-1, WINDOW_WORDS), *labelled)
            grads["words"] = _sum_rows(whole[real], by_input[1:, :_VECTOR] * seen, _SLOTS)
            spread = np.repeat(by_input[1:, _VECTOR:] / np.sqrt(counts[real])[:, None], counts[real], 0)
            grads["groups"] = _sum_rows(own, spread, _SLOTS)
            step += 1
            rate = 0.01 * (1 - turn / rounds) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                net[name] = (net[name] - rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return net


def fit(docs: DataFrame, labels: DataFrame) -> dict | None:
    """A network trained on labelled ``docs``; None unless both classes are there.

    ``labels`` has ``doc_id`` and ``toxic``. An id labelled twice counts as
    toxic if one label says so. Of each class, up to SAMPLE_ROWS labels are
    taken by a hash of their ids, and of their documents those with texts of
    up to SAMPLE_BYTES. Labels of NULL ids or NULL classes are not used.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    by_hash = F.xxhash64("doc_id")
    held = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = [held.filter(F.col("_toxic") == k).orderBy(by_hash, "doc_id").limit(SAMPLE_ROWS) for k in (0, 1)]
    texts = docs.select("doc_id", "text").filter(F.octet_length("text").between(1, SAMPLE_BYTES))
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = sample.orderBy(by_hash, "doc_id", F.xxhash64("text")).limit(2 * SAMPLE_ROWS).collect()
    return train([row["text"] for row in rows], [row["_toxic"] for row in rows])


def toxicity(docs: DataFrame, net: dict | None) -> Column:
    """The score of ``text``, 0 to 1. NULL, empty and wordless texts score 0, and so do all texts without a network."""
    if net is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for logits in text_logits(shared.value, batches):
            yield pd.Series(1 / (1 + np.exp(-logits)))

    return score("text")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` that score below ``threshold``, all columns as they are."""
    return docs.filter(toxicity(docs, fit(docs, labels)) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    net = fit(docs.filter(~held_out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
