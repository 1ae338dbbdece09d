"""Deterministic pseudorandom values hashed from a row's key, so that task retries produce the same values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

NUM_SALTS = 1024
DRAW_BITS = 48


def hash_salt(*columns: Column | str, salts: int = NUM_SALTS) -> Column:
    """Hash the columns to an evenly distributed salt in ``[0, salts)``."""
    return pmod(xxhash64(*columns), lit(salts))


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 64 - DRAW_BITS) + 0.5) / 2**DRAW_BITS
