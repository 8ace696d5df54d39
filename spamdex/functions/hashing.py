"""Token hashes for feature buckets.

The classifier's buckets follow Java's ``String.hashCode``: over the UTF-16
code units ``u`` of a string, ``h = 31 * h + u`` with 32-bit wrap-around,
and the bucket is ``h`` taken non-negative modulo the feature width. It is
evaluated here on the JVM with built-in expressions: the string is split
into code points, and a code point above U+FFFF contributes its two
surrogate units. A 64-bit accumulator reduced modulo 2^32 at every step
keeps ANSI overflow checks quiet.

Whole texts are hashed many at a time with numpy (:func:`java_token_hashes`):
31 has an inverse modulo 2^32, so the hash of any token follows from the running sum
of ``u_i / 31^i`` at its two ends.

The newer hash scheme (MurmurHash3 x86 32-bit, seed 42, over UTF-8 bytes)
is the one of ``pyspark.ml.feature.HashingTF``; see
:mod:`spamdex.operators.features`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _fold_code_point(h: Column, cp: Column) -> Column:
    high = 55296 + F.shiftright(cp - 65536, 10)
    low = 56320 + (cp - 65536).bitwiseAND(1023)
    pair = (((h * 31 + high) % _TWO_32) * 31 + low) % _TWO_32
    return F.when(cp > 65535, pair).otherwise((h * 31 + cp) % _TWO_32)


def _signed(h: Column) -> Column:
    return F.when(h >= _TWO_31, h - _TWO_32).otherwise(h).cast("int")


def java_string_hash(s: Column) -> Column:
    """Java ``String.hashCode`` of ``s`` as a signed 32-bit ``int``."""
    code_points = F.transform(F.split(s, ""), lambda c: F.ascii(c).cast("bigint"))
    # The sign is set in the last step, so that the hash is folded only once.
    return F.aggregate(code_points, F.lit(0).cast("bigint"), _fold_code_point, _signed)


def java_bucket(s: Column, num_buckets: int | Column = 200) -> Column:
    """Bucket of ``s``: its Java hash, non-negative modulo ``num_buckets``."""
    n = num_buckets if isinstance(num_buckets, Column) else F.lit(int(num_buckets))
    return F.pmod(java_string_hash(s), n).cast("int")


_INVERSE_OF_31 = pow(31, -1, _TWO_32)
_UNITS_AT_ONCE = 1 << 20  # longer texts are hashed alone


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^32."""
    factors = np.full(n, base, np.uint32)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint32)


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token of some UTF-16LE texts, and the number of tokens of each text."""
    sizes = np.array([len(t) // 2 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    units = np.frombuffer(b"".join(texts), "<u2").astype(np.uint32)
    spaces = np.flatnonzero(units == ord(" "))
    # In order, the k-th start and the k-th end belong to the same token.
    token_starts = np.sort(np.concatenate([ends - sizes, spaces + 1]), kind="stable")
    token_ends = np.sort(np.concatenate([ends, spaces]), kind="stable")
    n = 1 << max(len(units), _UNITS_AT_ONCE).bit_length()
    sums = np.zeros(len(units) + 1, np.uint32)
    np.cumsum(units * _powers(_INVERSE_OF_31, n)[1 : len(units) + 1], dtype=np.uint32, out=sums[1:])
    hashes = (sums[token_ends] - sums[token_starts]) * _powers(31, n)[token_ends]
    return hashes.view(np.int32), np.searchsorted(spaces, ends) - np.searchsorted(spaces, ends - sizes) + 1


def _portions(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`_hashes` of all texts, a bounded number of code units at a time; null has no tokens."""
    part, units = [], 0
    for text in texts:
        part.append(text.as_py())
        units += len(part[-1] or b"") // 2
        if units >= _UNITS_AT_ONCE:
            yield _present(part)
            part, units = [], 0
    if part:
        yield _present(part)


def _present(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    there = np.array([t is not None for t in texts])
    counts = np.zeros(len(texts), np.int64)
    hashes = np.empty(0, np.int32)
    if there.any():
        hashes, counts[there] = _hashes([t for t in texts if t is not None])
    return hashes, counts


def _encoded(text: Column) -> Column:
    """UTF-16LE bytes of ``text`` without spaces at its end; null if it has no tokens."""
    trimmed = F.rtrim(text)
    return F.when((text == "") | (trimmed != ""), F.encode(trimmed, "UTF-16LE"))


def _lists(sizes: list[np.ndarray], values: pa.Array) -> pa.Array:
    ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(ends, values)


def java_token_hashes(text: Column) -> Column:
    """``array<int>``: :func:`java_string_hash` of each classifier token of ``text``; null for null."""

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = list(_portions(texts))
        return _lists([n for _, n in parts], pa.array(np.concatenate([np.empty(0, np.int32), *[h for h, _ in parts]])))

    return F.when(text.isNotNull(), hashed(_encoded(text)))


def java_bucket_counts(text: Column, num_buckets: int = 200) -> Column:
    """``array<struct<bucket, tf>>``: how many classifier tokens of ``text`` fall into each bucket, by bucket.

    Empty for null.
    """

    @F.arrow_udf("array<struct<bucket: int, tf: double>>")
    def counted(texts: pa.Array) -> pa.Array:
        sizes, buckets, counts = [], [np.empty(0, np.int32)], [np.empty(0)]
        for hashes, n in _portions(texts):
            rows = np.repeat(np.arange(len(n)), n)
            cells, tf = np.unique(rows * num_buckets + hashes % num_buckets, return_counts=True)
            sizes.append(np.bincount(cells // num_buckets, minlength=len(n)))
            buckets.append((cells % num_buckets).astype(np.int32))
            counts.append(tf.astype(np.float64))
        pairs = [pa.array(np.concatenate(buckets)), pa.array(np.concatenate(counts))]
        return _lists(sizes, pa.StructArray.from_arrays(pairs, ["bucket", "tf"]))

    return counted(_encoded(text))
