"""Document fingerprints by winnowing, in Spark's own functions.

A text is cut into words, every run of ``K`` words is hashed, and of each ``WINDOW`` neighbouring hashes
the smallest is kept, the rightmost on ties.  Two texts that share ``K + WINDOW - 1`` words in a row
therefore always share a kept hash.  In runs of more than ``WORD_CHARS`` characters without a space, as in
Chinese or Japanese, every character counts as a word, so it doesn't matter where a shared part begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 5
WINDOW = 8
WORD_CHARS = 32
#: The most ranges that ``with_next`` sorts separately.
MAX_RANGES = 10_000
RANGE_ROWS = 2_000


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: an ``array<bigint>`` of kept hashes with their word positions, in text order.

    Each value holds 31 bits of the hash above 32 bits that fall with the position, so the smallest
    value is the smallest hash and, among equals, the rightmost.  A text of fewer than ``K`` words is
    hashed as a whole; a text without words has no fingerprint values.
    """
    words, hashes = f"__{name}_words", f"__{name}_hashes"
    last = (1 << 32) - 1
    parts = docs.withColumn(words, F.regexp_extract_all(F.col(text), F.lit(rf"((?<!\S)\S{{1,{WORD_CHARS}}}(?!\S)|\S)"), F.lit(1)))
    of_words = F.when(F.size(words) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - K, F.lit(0))),
        lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*(F.get(F.col(words), i + n) for n in range(K))), 33), 32)
        .bitwiseOR(F.lit(last) - i)))
    smallest = parts.withColumn(hashes, F.coalesce(of_words, F.array().cast("array<bigint>"))).drop(words)
    span = 1
    while span < WINDOW:  # each pass doubles the number of neighbours that a minimum covers
        shifted = F.slice(hashes, F.lit(span + 1), F.greatest(F.size(hashes), F.lit(1)))
        smallest = smallest.withColumn(hashes, F.zip_with(F.col(hashes), shifted, lambda a, b: F.least(a, b)))
        span *= 2
    full = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(1)))
    return smallest.withColumn(name, F.array_distinct(full)).drop(hashes)


def kept_hashes(fingerprint: Column | str) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32)))


def kept_positions(fingerprint: Column | str) -> Column:
    """The word position of each kept hash."""
    return F.transform(fingerprint, lambda x: (F.lit((1 << 32) - 1) - x.bitwiseAND(F.lit((1 << 32) - 1))))


def likeness(a: str, b: str) -> Column:
    """Shared part (0 to 1) of two columns of kept hashes; 1 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared)).cast("double")


def with_next(docs: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row by ``key``; the first row follows the last.

    Rows are sorted in ranges of about ``RANGE_ROWS`` keys, at most ``MAX_RANGES`` of them, so no task
    sees the whole table.  The first row of each range is also sent to the range before it.  Rows
    without a key follow each other in a range of their own.
    """
    count, low = docs.agg(F.count(key), F.min(key)).first()
    ranges = min(MAX_RANGES, 1 + count // RANGE_ROWS)
    cuts = sorted({low, *docs.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 10 * ranges)).first()[0]}
                  if count else [0])
    bounds = F.lit(cuts)
    # binary search for the last bound that is not above the key
    strides = F.lit([1 << bit for bit in reversed(range(len(cuts).bit_length()))])
    found = F.aggregate(strides, F.lit(0), lambda at, stride: F.when(
        F.get(bounds, at + stride) <= F.col(key), at + stride).otherwise(at))
    home = F.when(F.col(key).isNull(), -1).otherwise(found)
    before = F.when(F.col("__range") == 0, len(cuts) - 1).otherwise(F.col("__range") - 1)
    is_first = (F.get(bounds, F.col("__range")) == F.col(key)) & (F.col("__range") >= 0)
    placed = (docs.withColumn("__range", home)
              .withColumn("__place", F.explode(F.when(is_first, F.array(
                  F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest")),
                  F.struct(before.alias("range"), F.lit(True).alias("guest"))))
                  .otherwise(F.array(F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest"))))))
              .withColumn("__range", F.col("__place.range")).withColumn("__guest", F.col("__place.guest")).drop("__place"))
    order = Window.partitionBy("__range").orderBy("__guest", key, *columns.values())
    return (placed.withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
            .where(~F.col("__guest")).drop("__range", "__guest"))
