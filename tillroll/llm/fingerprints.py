"""Document fingerprints that add up: the sum of wide vectors hashed from a text's paragraphs.

Each paragraph, cut further after sentence ends, hashes to a vector of random bits.  A text's fingerprint is
the sum of its parts' vectors, several counters packed into each 60-bit number and added modulo 2**60.
Hence the order of parts doesn't matter, and adding or removing a part is one addition or subtraction.  Two
fingerprints tell how many parts their texts share, because vectors of different parts are uncorrelated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Independent 64-bit hashes of each part.
HASHES = 3
#: Bits of each counter; a number holds three.
COUNTER_BITS = 20
COUNTERS = 3
_MODULUS_MASK = (1 << (COUNTER_BITS * COUNTERS)) - 1
_ONES = sum(1 << (COUNTER_BITS * c) for c in range(COUNTERS))


def text_parts(text: Column) -> Column:
    """Paragraphs of a text, cut after sentence ends.  A null counts as an empty text, which has one empty part."""
    return F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?] )")


def part_hashes(parts: Column) -> Column:
    """64-bit hashes of each part, one array per hash function."""
    def hashed(seed: int) -> Column:
        return F.transform(parts, lambda part: F.xxhash64(F.lit(seed), part))

    return F.array(*map(hashed, range(HASHES)))


def fingerprint(hashes: Column) -> Column:
    """Fingerprint (array of longs) of the parts whose ``part_hashes`` are given; its first number counts the parts."""
    def total(of_one_function: Column, shift: Column) -> Column:
        return F.aggregate(of_one_function, F.lit(0).cast("long"), lambda so_far, value: (
            so_far + F.call_function("shiftrightunsigned", value, shift).bitwiseAND(F.lit(_ONES))
        ).bitwiseAND(F.lit(_MODULUS_MASK)))

    shifts = F.sequence(F.lit(0), F.lit(COUNTER_BITS - 1))
    sums = F.transform(hashes, lambda own: F.transform(shifts, lambda shift: total(own, shift)))
    return F.concat(F.array(F.size(hashes[0]).cast("long")), F.flatten(sums))


def inserted(whole: Column, part: Column) -> Column:
    """Fingerprint of a text after adding the parts of another."""
    return F.zip_with(whole, part, lambda a, b: (a + b).bitwiseAND(F.lit(_MODULUS_MASK)))


def deleted(whole: Column, part: Column) -> Column:
    """Fingerprint of a text after removing parts that it holds."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(_MODULUS_MASK)))


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as hexadecimal text, 15 digits for each number."""
    return F.array_join(F.transform(value, lambda number: F.lpad(F.lower(F.hex(number)), COUNTER_BITS * COUNTERS // 4, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of parts that two texts have in common, from their fingerprints: 1 for equal ones, near 0 for unrelated.

    The cosine of the two sums, each counter taken as its surplus of ones over zeros; values below 0 count as 0.
    """
    def surpluses(value: Column) -> Column:
        counter = lambda number, c: F.call_function("shiftrightunsigned", number, F.lit(COUNTER_BITS * c)).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1))
        sums = F.slice(value, 2, HASHES * COUNTER_BITS)
        return F.flatten(F.transform(sums, lambda number: F.array(*((2 * counter(number, c) - value[0]).cast("double") for c in range(COUNTERS)))))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda so_far, x: so_far + x)

    def cosine(products: Column) -> Column:
        lengths = F.sqrt(products["one"]) * F.sqrt(products["other"])
        return F.when(lengths > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), products["both"] / lengths))).otherwise(0.0)

    # An array of one element binds what several terms use, so that it is computed once.
    pair = F.array(F.struct(surpluses(one).alias("a"), surpluses(other).alias("b")))
    products = F.transform(pair, lambda p: F.struct(
        product(p["a"], p["a"]).alias("one"), product(p["b"], p["b"]).alias("other"), product(p["a"], p["b"]).alias("both"),
    ))
    return F.when(one == other, 1.0).otherwise(F.transform(products, cosine)[0])
