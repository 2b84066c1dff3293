"""Serving offset ranges from the archive: a range join made of equality joins.

Joining on the partition and filtering would pair every request with every row of its partition,
and cutting requests into fixed blocks would explode for a range far wider than the log. So each
request is cut into a few cells of a size that suits its width, the cells are matched with the
blocks that really hold rows, and only then are rows fetched. The work follows the size of the
result, not the width of the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from logcellar.frames import broadcast_if_small, materialize, materialize_with_count
from logcellar.functions import bits
from logcellar.operators.records import deduplicate_records, filter_valid_offsets
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import join_lookup, repartition_for_fanout

BLOCK_BITS = 7
"""Rows are fetched in blocks of 2**BLOCK_BITS offsets."""

REQUESTS_PER_SALT = 512
"""About how many requests one task serves from one block."""

_LEVEL_BITS = 4
_STRIPE_BITS = 6
_BLOCK = [*PARTITION_KEY_COLUMNS, "block"]


def replay(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the best copy of each archived record from `from_offset` up to `until_offset`.

    The requests for a much-wanted block are split by salt, and its rows are sent to each salt.
    """
    wanted, n_wanted = materialize_with_count(
        _requested_blocks(requests, archive), "requested-blocks"
    )
    n_salts = ceil(count("*") / REQUESTS_PER_SALT).alias("n_salts")
    demand = materialize(wanted.groupBy(*_BLOCK).agg(n_salts), "block-demand")
    hot = broadcast_if_small(demand.filter(col("n_salts") > 1))

    block = shiftright("offset", BLOCK_BITS)
    salts = coalesce("n_salts", lit(1))
    copies = join_lookup(
        filter_valid_offsets(archive).withColumn("block", block),
        demand,
        _BLOCK,
        "left_semi",
    )
    rows = (
        deduplicate_records(copies)
        .withColumn("block", block)
        .join(hot, _BLOCK, "left")
        .withColumn("salt", explode(sequence(lit(0), salts - 1)))
    )
    takers = wanted.join(hot, _BLOCK, "left")
    takers = takers.withColumn("salt", pmod(xxhash64("request_id"), salts))
    salted = [*_BLOCK, "salt"]
    most_results = n_wanted << BLOCK_BITS
    return (
        repartition_for_fanout(rows, salted, most_results)
        .join(repartition_for_fanout(takers, salted, most_results), salted)
        .filter(col("offset").between(col("first"), col("last")))
        .select("request_id", *RECORD_KEY_COLUMNS, "value")
    )


def _requested_blocks(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Pair each request with the non-empty blocks that its range touches."""
    cells = _request_cells(requests)
    levels = broadcast_if_small(
        cells.select(*PARTITION_KEY_COLUMNS, "level").distinct()
    )
    block, level = col("block"), col("level")
    occupied = (
        filter_valid_offsets(archive)
        .select(*PARTITION_KEY_COLUMNS, shiftright("offset", BLOCK_BITS).alias("block"))
        .distinct()
        .join(levels, PARTITION_KEY_COLUMNS)
        .withColumns(
            {
                "cell": _shift_right(block, level),
                "stripe": block.bitwiseAND(_last_stripe(level)),
            }
        )
    )
    # The planner sizes the cells by the requests they come from, and might broadcast them.
    return (
        cells.hint("merge")
        .join(occupied, [*PARTITION_KEY_COLUMNS, "level", "cell", "stripe"])
        .filter(
            block.between(
                shiftright("first", BLOCK_BITS), shiftright("last", BLOCK_BITS)
            )
        )
        .select("request_id", *_BLOCK, "first", "last")
    )


def _request_cells(requests: DataFrame) -> DataFrame:
    """Cover each range with at most 17 cells of 2**level blocks.

    A coarse cell can hold a whole partition, so it is split into stripes that are joined apart.
    """
    first = greatest("from_offset", lit(0))
    ranges = requests.filter(col("until_offset") > first).select(
        "request_id",
        *PARTITION_KEY_COLUMNS,
        first.alias("first"),
        (col("until_offset") - 1).alias("last"),
    )
    first_block = shiftright("first", BLOCK_BITS)
    last_block = shiftright("last", BLOCK_BITS)
    width_bits = zeroifnull(bits.highest_bit(last_block - first_block))
    level = col("level")
    cells = sequence(_shift_right(first_block, level), _shift_right(last_block, level))
    return (
        ranges.withColumn("level", width_bits - pmod(width_bits, lit(_LEVEL_BITS)))
        .withColumn("cell", explode(cells))
        .withColumn("stripe", explode(sequence(lit(0), _last_stripe(level))))
    )


def _last_stripe(level: Column) -> Column:
    return bits.bits_below(lit(-1).cast("long"), least(level, lit(_STRIPE_BITS)))


def _shift_right(number: Column, by: Column) -> Column:
    return call_function("shiftright", number, by)
