"""Column expressions over 1024-bit fingerprints.

A fingerprint is stored as 128 bytes (16 big-endian 64-bit words) and handled
in Spark as ``array<long>`` of 16 words.  Everything here is a built-in
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from chemsift.settings import FP_BYTES, N_BITS, N_WORDS


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_fp(col) -> Column:
    """True for a non-null value of exactly 128 bytes."""
    c = _c(col)
    return c.isNotNull() & (F.octet_length(c) == FP_BYTES)


def fp_status(col) -> Column:
    """'valid', 'missing' (null) or 'wrong_length'."""
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(F.octet_length(c) == FP_BYTES, F.lit("valid"))
        .otherwise(F.lit("wrong_length"))
    )


def _half_word(hex_col: Column, start: int) -> Column:
    return F.conv(F.substring(hex_col, start, 8), 16, 10).cast("bigint")


def decode_words(col) -> Column:
    """128 bytes to ``array<long>`` of 16 words; null for any other length.

    Each word is read as two unsigned 32-bit halves so that words with the top
    bit set come out as negative longs (two's complement), exactly as stored.
    """
    c = _c(col)
    h = F.hex(c)
    words = [
        F.shiftleft(_half_word(h, 16 * w + 1), 32).bitwiseOR(_half_word(h, 16 * w + 9))
        for w in range(N_WORDS)
    ]
    return F.when(is_valid_fp(c), F.array(*words))


def encode_words(col) -> Column:
    """``array<long>`` of 16 words to 128 bytes (big-endian words, in order)."""
    c = _c(col)
    return F.unhex(F.concat(*[F.lpad(F.hex(c[w]), 16, "0") for w in range(N_WORDS)]))


def popcount(col) -> Column:
    """Number of set bits over the 16 words (null if the array is null)."""
    c = _c(col)
    return reduce(add, [F.bit_count(c[w]) for w in range(N_WORDS)]).cast("int")


def common_bits(a, b) -> Column:
    """Bits set in both fingerprints (unrolled, no lambda)."""
    x, y = _c(a), _c(b)
    return reduce(add, [F.bit_count(x[w].bitwiseAND(y[w])) for w in range(N_WORDS)]).cast("int")


def differing_bits(a, b) -> Column:
    """Hamming distance between two 16-word codes."""
    x, y = _c(a), _c(b)
    return reduce(add, [F.bit_count(x[w].bitwiseXOR(y[w])) for w in range(N_WORDS)]).cast("int")


def tanimoto_ratio(common, either) -> Column:
    """common / either as a double, 0.0 when ``either`` is 0."""
    c, e = _c(common), _c(either)
    return F.when(e == 0, F.lit(0.0)).otherwise(c.cast("double") / e.cast("double"))


def _name(col) -> str:
    if not isinstance(col, str):
        raise TypeError("pass the column name")
    return f"`{col}`"


def bit_is_set(words: str, bit) -> Column:
    """1 when bit ``bit`` (a column or int in 0..1023) is set, else 0."""
    b = bit if isinstance(bit, Column) else F.lit(bit)
    word = F.element_at(F.col(words), (b / 64).cast("int") + 1)
    return F.getbit(word, (b % 64).cast("int")).cast("int")


def to_dense(col: str) -> Column:
    """``array<float>`` of 1024 values, element b is 1.0 when bit b is set."""
    return F.expr(
        f"transform(sequence(0, {N_BITS - 1}), b -> cast(getbit({_name(col)}[b div 64], b % 64) AS FLOAT))"
    )


def set_bits(col: str) -> Column:
    """Positions (0..1023) of the set bits, ascending."""
    return F.expr(f"filter(sequence(0, {N_BITS - 1}), b -> getbit({_name(col)}[b div 64], b % 64) = 1)")


def pack_positions(col: str) -> Column:
    """``array<int>`` of bit positions (0..1023, repeats allowed) to 16 words.

    Null stays null.  Positions are folded in with bitwise OR, so repeats
    count once.
    """
    c = _name(col)
    words = ", ".join(
        f"aggregate(filter({c}, x -> x div 64 = {w}), 0L, (acc, x) -> acc | shiftleft(1L, x % 64))"
        for w in range(N_WORDS)
    )
    return F.expr(f"CASE WHEN {c} IS NULL THEN NULL ELSE array({words}) END")


def round4(col) -> Column:
    """Round a ratio in [0, 1] to 4 decimals like Python's ``round(x, 4)``.

    The result is the multiple of 0.0001 nearest to the *exact binary value* of
    the double, ties to even.  Spark's ``round``/``bround`` first turn the
    double into its shortest decimal text and so disagree on values such as
    1/32 or 3/160.  Here ``x * 2**62`` is an exact integer ``m`` (all ratios
    c/u with u <= 1024 are at least 2**-10), and ``m * 10000 / 2**62`` is
    split into quotient and remainder with 64-bit integer arithmetic.
    """
    x = _c(col)
    m = (x * F.lit(float(2**62))).cast("bigint")
    a = F.shiftright(m, 31)  # m = a * 2**31 + b
    b = m.bitwiseAND(F.lit((1 << 31) - 1))
    t = b * F.lit(10000)
    s = a * F.lit(10000) + F.shiftright(t, 31)  # m*10000 = s * 2**31 + t_lo
    t_lo = t.bitwiseAND(F.lit((1 << 31) - 1))
    q = F.shiftright(s, 31)  # floor(m*10000 / 2**62)
    r_hi = s.bitwiseAND(F.lit((1 << 31) - 1))  # remainder = r_hi * 2**31 + t_lo
    half = F.lit(1 << 30)
    round_up = (r_hi > half) | ((r_hi == half) & ((t_lo > 0) | (q.bitwiseAND(F.lit(1)) == 1)))
    rounded = q + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded.cast("double") / F.lit(10000.0))
