"""SimHash fingerprints of texts, and all pairs of them within a Hamming radius.

A text's terms are its pairs of neighbouring words, each word cut into pieces of
at most eight characters, so that texts without blanks have terms too. Every
occurrence of a term votes on every bit by the term's hash: the weight of a term
is how often it occurs. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fingerprints have this many bits, in 64-bit words.
BITS = 256
_WORDS = BITS // 64
#: Two counters share a sum, one for bit i and one for bit i + 32.
_LANES = 0x0000000100000001


def text_pieces(text: Column) -> Column:
    """The words of a text in lower case, cut into pieces of at most eight characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S{1,8}"), F.lit(0))


def term_hashes(pieces: Column) -> Column:
    """Hashes of all pairs of neighbours, with an empty piece at either end; one for no pieces."""
    edge = F.array(F.lit(""))
    return F.zip_with(F.concat(edge, pieces), F.concat(pieces, edge), lambda a, b: F.xxhash64(a, b))


def fingerprints(texts: DataFrame, *keys: str, text: str = "text") -> DataFrame:
    """One row per distinct ``keys``, with the fingerprint of its text as hexadecimal digits.

    The keys name a text: rows with equal keys vote together, which changes
    nothing when their texts are equal. Equal texts have equal fingerprints.
    """
    # One group per 64-bit word keeps the number of sums per row small enough to be compiled.
    votes = (texts.select(*keys, text_pieces(F.col(text)).alias("pieces"))
             .select(*keys, F.explode(term_hashes(F.col("pieces"))).alias("term"))
             .select("*", F.explode(F.array(*map(F.lit, range(_WORDS)))).alias("word"))
             .select(*keys, "word", F.xxhash64("term", "word").alias("term")))
    sums = [F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(_LANES))).alias(f"s{i}") for i in range(32)]
    counted = votes.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"), *sums)

    def bit(votes_for: Column, i: int) -> Column:
        value = 1 << i if i < 63 else -(1 << 63)
        return F.when(2 * votes_for > F.col("n"), F.lit(value)).otherwise(F.lit(0))

    value = F.lit(0).cast("long")
    for i in range(32):
        value = value + bit(F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i) + bit(F.shiftrightunsigned(f"s{i}", 32), i + 32)
    words = counted.select(*keys, "word", F.lower(F.lpad(F.hex(value), 16, "0")).alias("digits"))
    return words.groupBy(*keys).agg(F.concat(*[F.max(F.when(F.col("word") == w, F.col("digits"))) for w in range(_WORDS)])
                                    .alias("fingerprint"))


def hamming(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    def word(fingerprint: Column, i: int) -> Column:
        return F.conv(F.substring(fingerprint, 16 * i + 1, 16), 16, -10).cast("long")

    return sum((F.bit_count(word(a, i).bitwiseXOR(word(b, i))) for i in range(1, _WORDS)),
               F.bit_count(word(a, 0).bitwiseXOR(word(b, 0))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the angle between the texts' term counts, 0 to 1; 1 for equal fingerprints."""
    return F.greatest(F.lit(0.0), F.cos(hamming(a, b) * F.lit(3.141592653589793 / BITS)))


def pairs_within(prints: DataFrame, radius: int = 3, key_blocks: int = 4) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: a, b (a < b) and distance.

    ``prints`` has a column fingerprint; repeated and null ones count once and
    not at all, so a large group of copies makes no pairs. Fingerprints are cut
    into radius + ``key_blocks`` blocks. Two within the radius agree on some
    choice of ``key_blocks`` of them, so there is one table per choice, keyed by
    the chosen blocks, and no pair is missed.
    """
    distinct = prints.where("fingerprint is not null").select("fingerprint").distinct()
    digits, parts = BITS // 4, radius + key_blocks
    cuts = [digits * i // parts for i in range(parts + 1)]
    blocks = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts[:-1], cuts[1:])]
    tables = F.array(*[F.xxhash64(F.lit(n), *(blocks[i] for i in chosen))
                       for n, chosen in enumerate(combinations(range(parts), key_blocks))])
    keyed = distinct.select("fingerprint", F.explode(tables).alias("key"))
    a, b = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    return (a.join(b, "key").where("a < b").withColumn("distance", hamming(F.col("a"), F.col("b")))
            .where(F.col("distance") <= radius).select("a", "b", "distance").distinct())
