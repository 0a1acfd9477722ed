"""Name similarity: 200 x longest common subsequence / (sum of lengths).

This is the normalised insert/delete similarity (0..100), not Levenshtein:
a substitution costs two edits. The LCS is computed JVM-side with Spark
higher-order functions:

* bit-parallel LCS (Crochemore et al. 2001; Hyyro 2004) when the shorter
  text has at most 62 characters, one 64-bit word per text;
* plain row-by-row dynamic programming otherwise.

Characters are Unicode code points, as Spark's ``length`` counts them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BITS = 62
#: Characters whose presence :func:`letters` notes, one bit each.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 "


def _pow2(n: Column) -> Column:
    """2 ** n as a long, exact for 0 <= n <= 62 (powers of two are exact doubles)."""
    return F.pow(F.lit(2.0), n).cast("long")


def _bit_parallel_lcs(s: Column, t: Column, ls: Column) -> Column:
    """LCS length for a non-empty ``s`` of at most 62 characters."""
    s_chars = F.split(s, "")
    t_chars = F.split(t, "")
    full = _pow2(ls) - F.lit(1).cast("long")
    positions = F.sequence(F.lit(0), ls - 1)

    def char_mask(ch: Column) -> Column:
        return F.aggregate(
            positions,
            F.lit(0).cast("long"),
            lambda acc, i: acc.bitwiseOR(
                F.when(F.element_at(s_chars, i + 1) == ch, _pow2(i)).otherwise(F.lit(0).cast("long"))
            ),
        )

    def step(v: Column, ch: Column) -> Column:
        m = char_mask(ch)
        u = v.bitwiseAND(m)
        return ((v + u).bitwiseOR(v.bitwiseAND(F.bitwise_not(m)))).bitwiseAND(full)

    v = F.aggregate(t_chars, full, step)
    return ls - F.bit_count(v)


def _dp_lcs(s: Column, t: Column, ls: Column) -> Column:
    """LCS length by dynamic programming over rows of ``t``; any lengths."""
    s_chars = F.split(s, "")
    t_chars = F.split(t, "")
    first = F.array_repeat(F.lit(0), ls + 1)

    def row(prev: Column, ch: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), ls),
            F.array(F.lit(0)),
            lambda cur, i: F.concat(cur, F.array(
                F.when(F.element_at(s_chars, i) == ch, F.element_at(prev, i) + 1)
                .otherwise(F.greatest(F.element_at(prev, i + 1), F.element_at(cur, i)))
            )),
        )

    last = F.aggregate(t_chars, first, row)
    return F.element_at(last, ls + 1)


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two texts (null if either is null)."""
    la, lb = F.length(a), F.length(b)
    a_short = la <= lb
    s = F.when(a_short, a).otherwise(b)
    t = F.when(a_short, b).otherwise(a)
    ls = F.least(la, lb)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("int"))
        .when(ls == 0, F.lit(0))
        .when(ls <= _WORD_BITS, _bit_parallel_lcs(s, t, ls))
        .otherwise(_dp_lcs(s, t, ls))
    )


def similarity(a: Column, b: Column) -> Column:
    """200 x LCS / (len(a) + len(b)) as a double; 100 when both are empty."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(100.0)).otherwise(
        F.lit(200.0) * lcs_length(a, b) / total
    )


def similar_at_least(a: Column, b: Column, threshold: float) -> Column:
    """similarity(a, b) >= threshold, decided in exact arithmetic.

    With ``n = len(a) + len(b)`` the test is ``indel(a, b) <= n (100 - t) / 100``
    where ``indel = n - 2 LCS`` is the insert/delete distance. Levenshtein
    distance (compiled, no lambdas) brackets it: ``lev <= indel <= 2 lev``.
    So pairs with ``lev`` above the bound fail, pairs with ``2 lev`` within
    it pass, and only the narrow band in between computes the exact LCS. A
    length test runs first, since the LCS is at most the shorter length.
    """
    la, lb = F.length(a), F.length(b)
    n = (la + lb).cast("double")
    slack = F.lit(100.0 - float(threshold)) * n
    bound_ok = F.lit(200.0) * F.least(la, lb) >= F.lit(float(threshold)) * n
    lev = F.levenshtein(a, b).cast("double")
    return (F.when(a.isNull() | b.isNull(), F.lit(False))
            .when(~bound_ok, F.lit(False))
            .when(F.lit(100.0) * lev > slack, F.lit(False))
            .when(F.lit(200.0) * lev <= slack, F.lit(True))
            .otherwise(F.lit(200.0) * lcs_length(a, b) >= F.lit(float(threshold)) * n))


def letters(text: Column) -> Column:
    """Which letters, digits and spaces an upper-case text has, as bits of a long, for :func:`may_be_similar`."""
    bits = [F.when(text.contains(c), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, c in enumerate(_LETTERS)]
    return reduce(lambda a, b: a + b, bits)


def may_be_similar(letters_a: Column, length_a: Column, letters_b: Column, length_b: Column, threshold: float) -> Column:
    """False only for texts less than ``threshold`` similar; a few machine steps a pair, for joins with many candidates.

    An insertion or deletion makes at most one character appear in a text or vanish from it, so
    two texts are at least as many of these edits apart as there are characters that only one has.
    The difference of their lengths is such a bound too.
    """
    apart = F.greatest(F.bit_count(letters_a.bitwiseXOR(letters_b)), F.abs(length_a - length_b))
    return F.lit(100.0) * apart <= F.lit(100.0 - float(threshold)) * (length_a + length_b)
