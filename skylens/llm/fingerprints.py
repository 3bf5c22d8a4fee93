"""SimHash fingerprints of whole texts and the search for near ones, all in Spark expressions.

Every run of three words is a term. Its 128-bit hash votes on each bit with the
term's weight, and a bit of the fingerprint is 1 if more than half of the weight
says so. Texts that share a part s of their terms agree on about
1 - acos(s) / pi of all bits.

Votes are counted four to a number, 16 bits each, so that 32 sums serve 128 bits.
A sum covers at most ``RUN`` terms, which can't overflow; longer texts have several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, LANES = 128, 16
_LANE, _WIDE = 0x0001000100010001, 0x0000FFFF0000FFFF
#: Terms weigh at most 15, and the upper lane holds 32767.
RUN, HEAVIEST = 2048, 15


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` with ``fingerprint``, 32 hexadecimal digits; rows that share their keys count as one text.

    Equal texts have equal fingerprints whatever their keys. Longer words are rarer,
    so a term weighs as much as its first word has letters, up to 15. White space
    and capitals don't matter. A text of one or two words is one term; without
    words, or null, it has the fingerprint of zeros.
    """
    words = texts.select(*keys, F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "").alias("w"))
    after = lambda n: F.slice("w", n, F.greatest(F.size("w"), F.lit(1)))
    zipped = F.arrays_zip(F.col("w").alias("a"), after(2).alias("b"), after(3).alias("c"), F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0))).alias("at"))
    terms = words.withColumn("w", F.when(F.size("w") > 0, zipped)).select(*keys, F.inline_outer("w").alias("a", "b", "c", "at"))
    # What reaches over the end of a text of three words or more isn't a term.
    terms = terms.where("c is not null or coalesce(at, 0) = 0").select(
        *keys, F.expr(f"coalesce(at, 0) div {RUN}").alias("run"), F.coalesce(F.least(F.length("a"), F.when(F.col("a").isNotNull(), HEAVIEST)), F.lit(0)).cast("long").alias("weight"),
        F.xxhash64("a", "b", "c").alias("h0"), F.xxhash64("c", "b", "a", F.lit(1)).alias("h1"))
    lane = lambda h, i: F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_LANE)) * F.col("weight"))
    votes = terms.groupBy(*keys, "run").agg(F.sum("weight").alias("weight"), *(lane(f"h{h}", i).alias(f"v{h}_{i}") for h in (0, 1) for i in range(LANES)))
    # Wider lanes add up the runs of a long text: two of 32 bits in a number.
    halves = [F.sum(F.shiftrightunsigned(f"v{h}_{i}", 16 * odd).bitwiseAND(F.lit(_WIDE))).alias(f"s{h}_{i}_{odd}") for h in (0, 1) for i in range(LANES) for odd in (0, 1)]
    total = votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *halves)
    one = lambda x, shift: F.when(F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("weight"), "1").otherwise("0")
    counts = lambda h, odd: F.array(*(F.col(f"s{h}_{i}_{odd}") for i in range(LANES)))
    part = lambda h, odd: F.array_join(F.transform(counts(h, odd), lambda x: F.concat(one(x, 0), one(x, 32))), "")
    code = F.concat(*(F.lpad(F.conv(part(h, odd), 2, 16), 8, "0") for h in (0, 1) for odd in (0, 1)))
    return total.select(*keys, F.lower(code).alias("fingerprint"))


def distance(a: str | Column, b: str | Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    part = lambda x, i: F.conv(F.substring(x, 1 + 8 * i, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(1, 4)), F.bit_count(part(a, 0).bitwiseXOR(part(b, 0))))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of terms that two texts have in common, as their fingerprints tell: 1 if equal, about 0 if unrelated."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * distance(a, b) / BITS))


def within(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """(query, fingerprint, distance) for all pairs that differ in ``radius`` bits at most.

    ``queries`` has a column ``query``, ``fingerprints`` a column ``fingerprint``;
    both are taken distinct. The digits are cut into more than ``radius`` / 2 blocks,
    so near pairs have a block in which they differ in one bit at most. Each block is
    a table with that block as its key, in which a query looks up its own block and
    all that are one bit away. The first such block of a pair gives its row.
    """
    digits, n = BITS // 4, max(3, radius // 2 + 1)  # a third of the digits fits a long
    edges = [round(digits * i / n) for i in range(n + 1)]
    block = lambda c, i: F.conv(F.substring(c, edges[i] + 1, edges[i + 1] - edges[i]), 16, 10).cast("long")
    near = lambda i: F.array(F.lit(0).cast("long"), *(F.lit(1 << b).cast("long") for b in range(4 * (edges[i + 1] - edges[i]))))
    keys = lambda i: F.transform(near(i), lambda bit: block("query", i).bitwiseXOR(bit) * n + i)
    left = queries.select("query").distinct().select("query", F.explode(F.concat(*map(keys, range(n)))).alias("key"))
    right = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*(block("fingerprint", i) * n + i for i in range(n)))).alias("key"))
    first = F.coalesce(*(F.when(F.bit_count(block("query", i).bitwiseXOR(block("fingerprint", i))) <= 1, i) for i in range(n)))
    # Both sides grow with the input, one much faster than Spark estimates: neither may be broadcast.
    found = left.join(right.hint("merge"), "key").where((distance("query", "fingerprint") <= radius) & (F.col("key") % n == first))
    return found.select("query", "fingerprint", distance("query", "fingerprint").alias("distance"))
