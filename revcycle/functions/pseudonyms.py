"""Keyed pseudonyms for ids, computed by built-in functions inside the JVM.

An id becomes HMAC-SHA256 of its text, keyed with the SHA-256 of a secret.  The
secret is read from a file as part of the query, never as a literal, so neither
plans nor logs hold it.  Whoever lacks it can't work out the pseudonym of an id.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.sources.store import create_file, path_exists

BLOCK_BYTES = 64


def make_secret(spark: SparkSession, path: str) -> None:
    """Write a new random secret to a file, unless there is one already."""
    if not path_exists(spark, path):
        create_file(spark, path, secrets.token_hex(32).encode())


def secret_pads(spark: SparkSession, secret_file: str) -> DataFrame:
    """One row with the inner and outer pad (binary) that HMAC derives from the secret."""
    key = F.sha2("content", 256)

    def pad(byte: int) -> Column:
        masked = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BYTES - 1)), lambda i: F.lpad(F.hex(
            F.when(i < 32, F.conv(key.substr(2 * i + 1, F.lit(2)), 16, 10).cast("int")).otherwise(0)
            .bitwiseXOR(F.lit(byte))), 2, "0"))
        return F.unhex(F.array_join(masked, ""))
    return (spark.read.format("binaryFile").load(secret_file)
            .select(pad(0x36).alias("inner_pad"), pad(0x5C).alias("outer_pad")))


def pseudonym(value: Column) -> Column:
    """The pseudonym of a text, for rows that carry the pads; NULL stays NULL."""
    inner = F.unhex(F.sha2(F.concat("inner_pad", F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat("outer_pad", inner), 256)
