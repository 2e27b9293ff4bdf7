"""Deterministic random draws from a seed and row key, independent of row order, partitioning and task retries."""

from __future__ import annotations


def uniform_draw(seed: int, *keys: str) -> str:
    """Draw from [0, 1) using the first 32 bits of an MD5 digest, so an auditor can reproduce it in any database."""
    return f"(CAST(conv(left(md5(concat_ws('|', '{int(seed)}', {', '.join(keys)})), 8), 16, 10) AS BIGINT) / {2**32}D)"
