"""Mixing sources to target weights by pivotal dependent rounding.

Each source is to contribute a target number of words, so each of its
documents is wanted ``target / size of the source`` times, a fractional number
of copies. Fractions are rounded in pairs: words move from one document to the
other, in a random direction, until one of the two is taken fully or not at
all; the other carries the rest on. Every document keeps its expected number
of copies, and the words taken from the source stay the same.

Pairs are formed within blocks of a source's documents. What each block leaves
over meets the rest of other blocks, then of the whole source: a reduction
tree of fixed depth, which ends with at most one fraction for each source.
Random choices come from hashes of the ids, so that reruns agree.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roster.llm.common import numbered, table
from roster.session import stored

BLOCK_ROWS = 10_000
BLOCKS_MERGED = 1_000
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
_EPSILON = 1e-9
_UNITS = "row long, source string, doc_id long, size long, block long, whole long, rest double, chance double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` for each source.

    Sources in code point order, NULL last, take the weights in turn. Targets
    add up to ``share`` of all sizes; those above ``most`` times the source's
    size stop there and the others share the excess by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    # By how soon they reach their limit: with all before it at their limits, what a unit of weight gets.
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = limited.withColumn("level", left / F.sum("weight").over(after))
    free = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    level = free.over(Window.partitionBy())["level"]
    target = F.least(level * F.col("weight"), F.col("limit").cast("double"))  # the limit if no source is free
    return levels.select(*sizes.columns, target.alias("target"))


def round_pairs(sizes: np.ndarray, rests: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round all fractions but at most one to 0 or 1, keeping the sum of ``sizes * rests``.

    ``chances`` are uniform random numbers, one for each document. Documents
    of size 0 are rounded alone, as they move no words.
    """
    out = rests.copy()
    carried = None
    for k in np.argsort(-sizes, kind="stable").tolist():
        if sizes[k] == 0:
            out[k] = chances[k] < rests[k]
        elif carried is None:
            carried = k
        else:
            p, q, s, t = out[carried], out[k], sizes[carried], sizes[k]
            up, down = min((1 - p) * s, q * t), min(p * s, (1 - q) * t)
            moved = up if chances[k] * (up + down) < down else -down
            out[carried], out[k] = p + moved / s, q - moved / t
            for one in (carried, k):
                if min(out[one], 1 - out[one]) <= _EPSILON:
                    out[one] = round(out[one])
            carried = next((one for one in (carried, k) if 0 < out[one] < 1), None)
    return out


def _round(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["doc_id", "size", "row"], ignore_index=True)
    return group.assign(rest=round_pairs(*(group[c].to_numpy(float) for c in ("size", "rest", "chance"))))


def round_copies(wanted: DataFrame, seed: int = 0) -> DataFrame:
    """``row, copies``: whole numbers for the fractional ``wanted``.

    Takes rows ``row, source, doc_id, size, wanted, source_rows``.
    """

    def chance(step: int):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(step), "source", "doc_id", "size"), 11) / F.lit(2.0**53)

    def is_open():
        return F.col("rest").between(_EPSILON, 1 - _EPSILON)

    block = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("source_rows") / BLOCK_ROWS))
    whole = F.floor("wanted")
    level = wanted.select("row", "source", "doc_id", "size", block.alias("block"), whole.alias("whole"), (F.col("wanted") - whole).alias("rest"))
    done = []
    for step in range(3):
        done.append(level.filter(~is_open()))
        group = level.filter(is_open()).withColumn("chance", chance(step)).groupBy("source", "block")
        merged = F.floor(F.col("block") / BLOCKS_MERGED) if step == 0 else F.lit(0)
        level = stored(group.applyInPandas(_round, _UNITS), "rounded").withColumn("block", merged.cast("long")).drop("chance")
    last = level.withColumn("rest", F.when(is_open(), (chance(3) < F.col("rest")).cast("double")).otherwise(F.col("rest")))
    return reduce(DataFrame.unionByName, [*done, last]).select("row", (F.col("whole") + F.round("rest")).cast("long").alias("copies"))


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 0, row: str | None = None
) -> DataFrame:
    """How often a mix takes each row of ``docs``, by the number of words in its ``text``.

    Returns ``row, doc_id, size, source_size, target, copies``. The mix has
    ``share`` times all words, and no document more than ``most`` times. NULL
    and empty texts have no words and are taken once or not at all, as chance
    has it; a NULL source is a source; repeated rows are taken independently.
    ``row`` is the column of that name given, or else any number of the row.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    number = F.col(row) if row else F.monotonically_increasing_id()
    sized = stored(docs.select(number.alias("row"), "doc_id", "source", words.alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")), weights, share, most)
    joined = sized.alias("d").join(stored(targets, "targets").alias("t"), F.expr("d.source <=> t.source")).drop(F.col("t.source"))
    wanted = joined.withColumn("wanted", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    copies = round_copies(wanted.select("row", "source", "doc_id", "size", "wanted", "source_rows"), seed)
    return joined.join(copies, "row").select("row", "doc_id", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``plan_mix`` takes them."""
    rows = numbered(docs)
    copies = plan_mix(rows, row="_row", **options).filter("copies > 0").select(F.col("row").alias("_row"), F.col("copies").cast("int").alias("_copies"))
    taken = rows.join(copies, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    plan = plan_mix(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
