"""Key salting for skewed lookup joins, where a single hot key may account for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import shuffle_partitions

_SALTS_PER_PARTITION = 4


def salt(spark: SparkSession, *columns: str) -> Column:
    """Hash `columns` into a salt with a few values per shuffle partition. It is deterministic across task retries."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(_SALTS_PER_PARTITION * shuffle_partitions(spark))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting on the column `by` to distribute hot keys across tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys are not fanned out. `df` is
    read twice and should be narrow. `how` must be 'inner' or 'left'.
    """
    salted = df.withColumn("_salt", salt(df.sparkSession, by))
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")
