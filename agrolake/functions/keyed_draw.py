"""Repeatable pseudo-random draws derived from a row's key.

``rand()`` changes with partitioning and retries, so a split or placeholder built
on it is not repeatable.  Here a draw is a pure function of a text key: the first
32 bits of ``md5(key)`` divided by 2^32, a value in [0, 1).  Any engine with md5
can recompute it, so the split of an image or the placeholder pH of a sensor hour
is the same in every run, partitioning and tool.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# Default split: train below 0.70, validation below 0.85, test above.
SPLIT_CUTS = (0.7, 0.85)
SPLIT_LABELS = ("train", "validation", "test")
DEFAULT_SEED = 42


def draw_key(prefix: str, seed: int, *parts: Column) -> Column:
    """Key text ``prefix|seed|part1|part2...``; a null part fails the row."""
    key = F.concat_ws("|", F.lit(prefix), F.lit(str(seed)), *parts)
    any_null = None
    for p in parts:
        any_null = p.isNull() if any_null is None else (any_null | p.isNull())
    if any_null is None:
        return key
    return F.when(any_null, F.raise_error(F.lit(f"null key part in a {prefix} draw"))).otherwise(key)


def unit_draw(key: Column) -> Column:
    """Value in [0, 1) from the first eight hex digits of md5(key)."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def split_label(u: Column, cuts: tuple[float, float] = SPLIT_CUTS) -> Column:
    """train / validation / test with probabilities cuts[0], cuts[1]-cuts[0], rest."""
    return (F.when(u < cuts[0], SPLIT_LABELS[0])
            .when(u < cuts[1], SPLIT_LABELS[1])
            .otherwise(SPLIT_LABELS[2]))


def uniform_2dp(u: Column, low: float = 6.0, high: float = 7.0) -> Column:
    """Uniform value in [low, high] rounded half-up to two decimals.

    ``floor(x + 0.5)`` instead of ``round`` keeps the result identical across
    engines whose rounding of ties differs.
    """
    lo = int(round(low * 100))
    span = int(round((high - low) * 100))
    return F.floor(F.lit(lo) + F.lit(span) * u + F.lit(0.5)) / F.lit(100.0)
