"""Deterministic train/test splits and folds based on a hash of a key.

Unlike `randomSplit`, the result does not depend on partitioning, row order, retries or rows added later. All rows
with the same key go to the same split, which prevents entity leakage between training and test data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import hash_bucket
from holdfast.functions.sql import literal

_N_BUCKETS = 10_000


@dataclass(frozen=True)
class HashSplit:
    """Assigns about `share` of the keys to the first of two splits. A nested split needs a different seed.

    A table without an id can use a tuple of its columns as a composite key. Duplicate rows then go to the same split.
    """

    key: str | tuple[str, ...]
    share: float
    seed: int
    names: tuple[str, str] = ("train", "test")

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError(f"A share lies between 0 and 1, not {self.share}")

    @property
    def is_first(self) -> str:
        """SQL predicate that matches rows in the first split."""
        return f"({hash_bucket(self.key, self.seed, _N_BUCKETS)} < {round(self.share * _N_BUCKETS)})"

    @property
    def side(self) -> str:
        """SQL expression for a row's split name."""
        return (
            f"IF({self.is_first}, {literal(self.names[0])}, {literal(self.names[1])})"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `split_name` column."""
        return df.withColumn("split_name", F.expr(self.side))

    def train(self, df: DataFrame) -> DataFrame:
        """Return the rows in the first split."""
        return df.filter(self.is_first)

    def test(self, df: DataFrame) -> DataFrame:
        """Return the rows in the second split."""
        return df.filter(f"NOT {self.is_first}")


def assign_folds(df: DataFrame, key: str, n_folds: int, seed: int) -> DataFrame:
    """Add a `fold` column with values from 0 to `n_folds - 1`."""
    return df.withColumn("fold", F.expr(hash_bucket(key, seed, n_folds)))
