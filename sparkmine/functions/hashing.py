"""Seeded hashes that Spark and other SQL engines compute identically.

``md5_u32`` takes the first eight hex digits of an MD5 digest as an unsigned
32-bit number.  Unlike ``rand()``, it depends only on the value hashed, never on
partitioning or row order, so seeded draws are repeatable on any cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

MERSENNE_31 = 2 ** 31 - 1


def md5_u32(s: Column) -> Column:
    """Unsigned value of the first 8 hex digits of MD5 of the string's UTF-8 bytes."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def seeded_key(seed: int | str, *parts: Column | str) -> Column:
    """The string ``seed|part1|part2...`` with integer parts in decimal digits."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def uniform(seed: int | str, *parts: Column | str) -> Column:
    """A draw in (0, 1): ``(md5_u32(seed|parts) + 0.5) / 2^32``."""
    return (md5_u32(seeded_key(seed, *parts)) + F.lit(0.5)) / F.lit(2.0 ** 32)


def uniform_sql(seed: int | str, *parts: str) -> str:
    """The same draw as ``uniform`` in DuckDB SQL; ``parts`` are SQL expressions."""
    key = " || '|' || ".join([f"'{seed}'"] + [f"CAST({p} AS VARCHAR)" for p in parts])
    return f"(((('0x' || substr(md5({key}), 1, 8))::UBIGINT) + 0.5) / 4294967296.0)"


def py_u64(*parts) -> int:
    """Driver-side 60-bit hash of ``parts`` joined by ``|``, for coefficients."""
    key = "|".join(str(p) for p in parts)
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:15], 16)


def minhash_coefficients(t: int, seed: int | str, modulus: int = MERSENNE_31,
                         salt: str = "") -> list[tuple[int, int]]:
    """``t`` seeded pairs ``(a, b)`` with ``1 <= a < m`` and ``0 <= b < m``."""
    out = []
    for i in range(t):
        a = 1 + py_u64(seed, salt, i, "a") % (modulus - 1)
        b = py_u64(seed, salt, i, "b") % modulus
        out.append((a, b))
    return out
