"""Deterministic hash bucketing for splitting rows by key."""

from collections.abc import Sequence

from holdfast.functions.sql import array, quote


def hash_bucket(key: str | Sequence[str], seed: int, n_buckets: int) -> str:
    """Return the first eight hex digits of MD5('<seed>:<key>'), modulo `n_buckets`.

    A null key hashes as an empty string, and a composite key is serialised as a JSON array of strings. MD5 is used
    instead of Spark's own hash functions so that other tools can reproduce the bucket assignment.
    """
    if isinstance(key, str):
        key_expr = f"coalesce(string({quote(key)}), '')"
    else:
        key_expr = f"to_json({array(f'string({quote(column)})' for column in key)})"
    return f"int(bigint(conv(substr(md5(concat('{seed:d}:', {key_expr})), 1, 8), 16, 10)) % {n_buckets:d})"
