"""Bottom-k sketches of word shingles, implemented in pure Spark SQL.

A sketch is the sorted array of the k smallest 64-bit hashes of a text's distinct shingles (Broder,
"On the resemblance and containment of documents", 1997). It is a uniform sample that is consistent
across texts, so sketches can be merged and compared. A sketch with fewer than k hashes contains
the full set, so its estimates are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from logcellar.llm.columns import WORD, evaluate_once, empty_if_null

_SHINGLES_PER_PART = 4096
_MAX_HASH = 2**63 - 1
_MERGE_SALTS = 256


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of `k` hashes over shingles of `width` lowercased words."""

    k: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.width < 1:
            raise ValueError("a sketch needs k of at least 2 and a width of at least 1")

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", prefix: str = ""
    ) -> DataFrame:
        """Add the `sketch`, hexadecimal `fingerprint` and estimated `n_shingles` columns.

        A text with fewer than `width` words forms a single shingle. Null, empty and blank texts
        get an empty sketch, and long texts are not truncated. Rows are processed independently, so
        duplicate rows get identical sketches and empty input gives empty output. Other columns are
        preserved unless an added column has the same name; `prefix` is prepended to the new names.
        """
        sketch = col(f"{prefix}sketch")
        return docs.withColumn(
            f"{prefix}sketch", self.sketch(col(text_col))
        ).withColumns(
            {
                f"{prefix}fingerprint": sketch_to_hex(sketch),
                f"{prefix}n_shingles": self.distinct_count(sketch),
            }
        )

    def sketch(self, text: Column) -> Column:
        """Compute a text's sketch in chunks, so only a few thousand hashes are sorted at once."""

        def build_sketch(hashes: Column) -> Column:
            n_shingles = greatest(size(hashes) - self.width + 1, lit(1))

            def hash_chunk(start: Column) -> Column:
                positions = sequence(
                    start, least(start + _SHINGLES_PER_PART - 1, n_shingles)
                )
                return transform(
                    positions, lambda i: xxhash64(F.slice(hashes, i, self.width))
                )

            chunk_starts = sequence(lit(1), n_shingles, lit(_SHINGLES_PER_PART))
            empty = array().cast("ARRAY<BIGINT>")
            merged = aggregate(
                chunk_starts, empty, lambda acc, i: self.merge(acc, hash_chunk(i))
            )
            return when(size(hashes) > 0, merged).otherwise(empty)

        words = regexp_extract_all(lower(empty_if_null(text)), lit(WORD), 0)
        return evaluate_once(
            transform(words, lambda word: xxhash64(word)), build_sketch
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_groups(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the `sketch` column per group of `keys`. Supports arbitrarily large groups."""
        hashes = sketches.select(
            struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
        )
        hashes = hashes.distinct()
        for partition_cols in (["key", pmod("hash", lit(_MERGE_SALTS))], ["key"]):
            window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_last("hash"))
            ranked = hashes.withColumn("place", row_number().over(window))
            hashes = ranked.filter(col("place") <= self.k).drop("place")
        merged = hashes.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("sketch")
        )
        return merged.select("key.*", "sketch")

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        sample_rate = self._complete_up_to(sketch).cast("double") / 2.0**64 + 0.5
        return when(size(sketch) < self.k, size(sketch)).otherwise(
            (self.k - 1) / sample_rate
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, defined as 1 for two empty texts."""
        return coalesce(
            self._shared_of(array_union(left, right), left, right), lit(1.0)
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in `query` that also occur in `reference`.

        Returns 1 if `query` is empty, and null if `reference` is so much larger that no `query`
        hash falls within the range its sketch covers.
        """
        return when(size(query) == 0, 1.0).otherwise(
            self._shared_of(query, query, reference)
        )

    def _complete_up_to(self, sketch: Column) -> Column:
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))

    def _shared_of(self, sample: Column, left: Column, right: Column) -> Column:
        """Return the fraction of `sample` hashes in both sketches, within the range both cover."""
        n_comparable = evaluate_once(
            least(self._complete_up_to(left), self._complete_up_to(right)),
            lambda threshold: size(F.filter(sample, lambda value: value <= threshold)),
        )
        return try_divide(size(array_intersect(left, right)), n_comparable)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
