"""Encode long identifiers as 64-bit hashes to reduce shuffle size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.sources.parquet import materialize


def _hash(name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), name)


@dataclass(frozen=True)
class HashEncoder:
    """Maps each non-null value of a column to a unique integer code. Order is not preserved.

    Codes are hashes, so encoding needs no join. All values are checked for hash collisions, and
    the seed is incremented until there are none.
    """

    _values: DataFrame
    _column: str
    _seed: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> HashEncoder:
        """Build an encoder for the distinct non-null values of ``column`` in ``df``."""
        values = df.select(column).where(F.isnotnull(column)).distinct()
        values = materialize(values, "coded-values")
        seed = 0
        while (
            not values.groupBy(_hash(column, seed)).count().where("count > 1").isEmpty()
        ):
            seed += 1
        return cls(values, column, seed)

    def code(self) -> Column:
        """Return the encoding expression, valid for the values the encoder was built from."""
        return _hash(self._column, self._seed)

    def table(self, code_col: str, value_col: str) -> DataFrame:
        """Return the code-to-value lookup table with the given column names."""
        return self._values.select(self.code(), self._column).toDF(code_col, value_col)
