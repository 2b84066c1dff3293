"""Running aggregates (prefix scans) over groups too large for a single window partition.

Each group is split into blocks of consecutive rows. Rows are scanned within their block, then
combined with the aggregate of all preceding blocks, computed from a summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright, zeroifnull

from logcellar.schemas import PARTITION_KEY_COLUMNS

BLOCK_BITS = 16
"""A scan over a topic partition has at most 2**BLOCK_BITS rows per block window."""


def block_index(column: Column, n_bits: int) -> Column:
    """Return the block index of a non-null column, for blocks of 2**n_bits consecutive values.

    Making the result non-nullable stops a join on it from adding a null filter to only one
    side, which would prevent Spark from reusing the input that both sides share.
    """
    return zeroifnull(shiftright(column, n_bits))


@dataclass(frozen=True)
class PrefixScan:
    """An exclusive prefix scan within each `group`. `block` must be non-decreasing in `order`."""

    group: Sequence[str]
    order: Sequence[str]
    block: Column

    @classmethod
    def along_partitions(cls, order_column: str) -> PrefixScan:
        """Create a scan over each topic partition, ordered by an integer column unique within it."""
        return cls(
            PARTITION_KEY_COLUMNS,
            [order_column],
            block_index(col(order_column), BLOCK_BITS),
        )

    def sum_before(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add a column with the sum of `value` over the group's preceding rows, or 0 if none."""
        return self._before(df, value, output_column, F.sum, _null_safe_add)

    def max_before(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add a column with the maximum `value` over the group's preceding rows, or null if none."""
        return self._before(df, value, output_column, F.max, greatest)

    def _before(
        self,
        df: DataFrame,
        value: Column,
        output_column: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        block_keys = [*self.group, "_block"]
        df = df.withColumn("_block", self.block)
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_rows = preceding.partitionBy(*block_keys).orderBy(*self.order)
        preceding_blocks = preceding.partitionBy(*self.group).orderBy("_block")
        block_prefixes = (
            df.groupBy(*block_keys)
            .agg(aggregate(value).alias("_total"))
            .select(
                *block_keys,
                aggregate(col("_total")).over(preceding_blocks).alias("_carried"),
            )
        )
        return (
            df.withColumn(output_column, aggregate(value).over(preceding_rows))
            .join(block_prefixes, block_keys)
            .withColumn(output_column, combine(col(output_column), col("_carried")))
            .drop("_block", "_carried")
        )


def _null_safe_add(first: Column, second: Column) -> Column:
    return zeroifnull(first) + zeroifnull(second)
