"""Hash expressions for bucketing, lookup keys and row fingerprints. All run in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from tarnworks.schemas import LOOKUP_COLUMNS

# Spark's hash() is 32-bit Murmur3 with seed 42, and each argument's hash seeds the next one.
# This int hashes to 0, so the next argument is hashed with seed 0.
ZERO_SEED = -1693959553

# 32-bit Murmur3 constants for block mixing (c1, c2) and finalization (fmix32).
BLOCK_MULTIPLIERS = (0xCC9E2D51, 0x1B873593)
FINAL_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)

UINT32_MODULUS = 1 << 32


def murmur3_long(value: Column) -> Column:
    """Return the unsigned Murmur3 x86_32 hash (seed 0) of an integer's 8 little-endian bytes."""
    return _to_uint32(F.hash(F.lit(ZERO_SEED), value.cast("long")))


def murmur3_text(value: Column) -> Column:
    """Return the unsigned Murmur3 x86_32 hash (seed 0) of a string's UTF-8 bytes.

    Spark's hash() matches standard Murmur3 only for complete 4-byte blocks. Hash those with Spark,
    invert the finalization, mix in the 1-3 tail bytes, then finalize again.
    """
    data = value.cast("binary")
    length = F.octet_length(value)
    aligned_length = length.bitwiseAND(-4)
    padded_tail = F.rpad(F.hex(F.substring(data, aligned_length + 1, 3)), 6, "0")
    tail = _apply_steps(
        F.conv(padded_tail, 16, 10).cast("long"),
        lambda k: F.shiftright(k, 16)
        + k.bitwiseAND(0xFF00)
        + F.shiftleft(k.bitwiseAND(0xFF), 16),
        lambda k: _multiply_uint32(k, BLOCK_MULTIPLIERS[0]),
        lambda k: _multiply_uint32(
            _to_uint32(F.shiftleft(k, 15)) + F.shiftright(k, 17), BLOCK_MULTIPLIERS[1]
        ),
    )
    fmix_c1, fmix_c2 = FINAL_MULTIPLIERS
    return _apply_steps(
        _to_uint32(F.hash(F.lit(ZERO_SEED), F.substring(data, 1, aligned_length))),
        lambda h: _multiply_uint32(_xor_shift(h, 16), pow(fmix_c2, -1, UINT32_MODULUS)),
        lambda h: _multiply_uint32(
            _xor_shift(_xor_shift(h, 13), 26), pow(fmix_c1, -1, UINT32_MODULUS)
        ),
        lambda h: _xor_shift(h, 16)
        .bitwiseXOR(aligned_length)
        .bitwiseXOR(tail)
        .bitwiseXOR(length),
        lambda h: _multiply_uint32(_xor_shift(h, 16), fmix_c1),
        lambda h: _multiply_uint32(_xor_shift(h, 13), fmix_c2),
        lambda h: _xor_shift(h, 16),
    )


def bucket(value: Column, data_type: DataType, num_buckets: int) -> Column:
    """Return the zero-based hash bucket of a string or integer, or null for null input."""
    if isinstance(data_type, StringType):
        hashed = murmur3_text(value)
    elif isinstance(data_type, IntegralType):
        hashed = murmur3_long(value)
    else:
        raise TypeError(f"cannot bucket values of type {data_type.simpleString()}")
    return F.when(
        value.isNotNull(), (hashed.bitwiseAND(0x7FFFFFFF) % num_buckets).cast("int")
    )


def key_hash(columns: Sequence[str | Column] = LOOKUP_COLUMNS) -> Column:
    """Return the XXH64 hash of the non-null key values concatenated with '|'.

    Different keys can produce the same string, so a lookup by this hash must also compare the keys.
    """
    return F.xxhash64(F.concat_ws("|", *columns))


def row_fingerprint(schema: StructType) -> Column:
    """Return a SHA-256 digest for comparing rows on all the columns in ``schema``."""

    def normalize_zeros(value: Column, data_type: DataType) -> Column:
        # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
        if data_type == ArrayType(DoubleType()):
            return F.transform(value, lambda element: element + 0.0)
        return value + 0.0 if data_type == DoubleType() else value

    row = F.struct(
        *[normalize_zeros(F.col(f.name), f.dataType).alias(f.name) for f in schema]
    )
    row_json = F.to_json(row, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return F.unhex(F.sha2(row_json, 256))


def _apply_steps(value: Column, *steps) -> Column:
    """Apply steps in order, using lambda variables to avoid exponential expression growth."""
    wrapped = F.array(value)
    for step in steps:
        wrapped = F.transform(wrapped, step)
    return wrapped[0]


def _to_uint32(value: Column) -> Column:
    return value.cast("long").bitwiseAND(UINT32_MODULUS - 1)


def _multiply_uint32(value: Column, multiplier: int) -> Column:
    """Multiply modulo 2^32, using a signed multiplier to avoid 64-bit overflow."""
    return _to_uint32(
        value
        * (
            multiplier - UINT32_MODULUS
            if multiplier >= UINT32_MODULUS // 2
            else multiplier
        )
    )


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))
