"""Fingerprints of texts: the smallest hashes of their runs of words.

A text is the set of its runs of five words, in lower case.  Its fingerprint is
the sorted list of the ``SIZE`` smallest 64-bit hashes of that set, a uniform
sample that needs no randomness.  Fingerprints of parts merge into the one of
the whole, and two of them estimate how much their texts have in common.
Everything is a column expression, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 5
# Estimates are off by about 1 / sqrt(SIZE); texts with fewer runs are compared exactly.
SIZE = 128

# Everything but digits, letters and characters beyond ASCII.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, size: int = SIZE, run: int = RUN) -> Column:
    """The smallest hashes of a whole text, ascending.

    A text of fewer words than a run is one run; a text without words, empty
    or null, has an empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")

    def hashes(own: Column) -> Column:
        runs = F.greatest(F.size(own) - (run - 1), F.least(F.size(own), F.lit(1)))
        starts = F.slice(own, F.lit(1), runs)
        return F.transform(starts, lambda word, at: F.xxhash64(word, *(F.get(own, at + k) for k in range(1, run))))

    codes = _bound(F.transform(words, lambda word: F.xxhash64(word)), hashes)
    return F.slice(F.sort_array(F.array_distinct(codes)), 1, size)


def merged(left: Column, right: Column, size: int = SIZE) -> Column:
    """The fingerprint of both texts together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def merge_fingerprints(parts: DataFrame, by: str, fingerprint: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint per value of ``by``, from the fingerprints of its parts.

    Equal hashes are dropped and each task keeps ``size`` hashes of a group
    before anything is gathered, so a group may have any number of parts.
    """
    hashes = parts.select(parts[by].alias("by"), F.explode_outer(parts[fingerprint]).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy("by").orderBy(F.asc_nulls_last("hash")))
    least = hashes.withColumn("place", place).where(F.col("place") <= size)
    return least.groupBy("by").agg(F.sort_array(F.collect_list("hash")).alias(fingerprint)).withColumnRenamed("by", by)


def distinct_runs(own: Column, size: int = SIZE) -> Column:
    """Estimated number of different runs of words in a text."""
    # Hashes are spread evenly over 2**64 values from -2**63 on.
    share = (F.element_at(own, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise((size - 1) / share)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of the runs in either text that are in both, from 0 to 1; 1 for two texts without words."""
    both = lambda sample: F.size(F.array_intersect(F.array_intersect(sample, left), right)) / F.size(sample)
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(_bound(merged(left, right, size), both))


def containment(inner: Column, outer: Column, size: int = SIZE) -> Column:
    """Estimated share of the runs of ``inner`` that are also in ``outer``; 1 for an empty ``inner``."""
    together = distinct_runs(merged(inner, outer, size), size)
    share = resemblance(inner, outer, size) * together / distinct_runs(inner, size)
    return F.when(F.size(inner) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def as_text(own: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(own, lambda code: F.lpad(F.lower(F.hex(code)), 16, "0")), "")
