"""Find near-duplicate embeddings with multiprobe cross-polytope LSH and cosine verification.

Exact duplicates are collapsed into one vector with a count. Vectors are only shuffled to buckets
with at least two distinct vectors. A pair may collide in several buckets but is counted only in the
first. Each task determines this from the two vectors' bucket ids, so pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    posexplode,
    size,
    struct,
    zeroifnull,
)

from logcellar.frames import materialize
from logcellar.llm.arrays import list_lengths, matrix_to_list_array
from logcellar.llm.columns import skew_safe_join
from logcellar.llm.cross_polytope import CrossPolytope
from logcellar.llm.tiles import assign_component_ids, verify_buckets
from logcellar.llm.workspace import Workspace, workspace
from logcellar.operators.components import local_connected_components
from logcellar.workers import map_batches

_LINKS_SCHEMA = "id BIGINT, n_links BIGINT, root BIGINT"
_MAX_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links same-label vectors whose double-precision cosine similarity is at least `min_cosine`.

    By default, `hashing` is sized for the largest label group and similarities of 0.98 or more.
    `tile_vectors` limits the number of vectors on each side of a comparison task.
    """

    min_cosine: float = 0.98
    hashing: CrossPolytope | None = None
    tile_vectors: int = 1024

    def components(self, embeddings_df: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` and `kept` for each id in `embeddings_df`.

        The input has `vec_id`, `embedding` and `label`. `n_links` counts directly linked vectors.
        `component_id` is the lowest id in the connected component, and that vector is kept.

        A vector has no links if it is null, empty or zero, has a null or non-finite element, or
        has a null label or id. Vectors of different dimensions are never linked. Rows with the same
        id, including null, are deduplicated to the maximum (label, vector). Empty input produces
        empty output. Other columns are ignored.
        """
        if self.hashing is None:
            (max_label_count,) = (
                embeddings_df.groupBy("label").count().agg(F.max("count")).first()
            )
            deduplicator = replace(
                self, hashing=CrossPolytope.for_size(max_label_count or 0)
            )
            return deduplicator.components(embeddings_df)
        content = struct(col("label").cast("string").alias("label"), "embedding")
        by_id = embeddings_df.groupBy(col("vec_id").cast("long").alias("id"))
        vectors_df = by_id.agg(F.max(content).alias("content")).select(
            "id", "content.*"
        )
        schema = f"{vectors_df.schema.toDDL()}, digest BINARY, buckets ARRAY<BIGINT>"
        with workspace(embeddings_df.sparkSession) as work:
            hashed_df = work.store(
                map_batches(vectors_df.dropna(), self._hash_batches, schema)
            )
            members_df = _group_exact_duplicates(work, hashed_df)
            canonical_df = members_df.filter("id = leader").select("id", "n_copies")
            links_df = self._links(
                work, hashed_df.drop("digest").join(canonical_df, "id")
            )
            components_df = assign_component_ids(
                work, links_df.selectExpr("id AS a", "root AS b")
            )
            link_counts_df = links_df.groupBy("id").agg(
                F.sum("n_links").alias("n_links")
            )
            lookup_df = work.store(
                link_counts_df.join(components_df, "id").withColumnRenamed(
                    "id", "leader"
                )
            )

            linked_df = skew_safe_join(members_df, lookup_df, ["leader"], "left")
            component_id = coalesce("component_id", "leader", "id")
            result_df = vectors_df.join(linked_df, "id", "left").select(
                col("id").alias("vec_id"),
                (zeroifnull("n_links") + zeroifnull(col("n_copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
            return materialize(result_df, "embedding-duplicates")

    def _hash_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Filter to finite, non-zero vectors and add their digests and LSH buckets."""
        for batch in _rebatch_by_dimension(batches):
            matrix = _as_matrix(batch["embedding"])
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            if is_valid.any():
                buckets = self.hashing.buckets(_l2_normalize(matrix[is_valid]))
                digests = pa.array(
                    map(xxhash.xxh3_128_digest, matrix[is_valid]), pa.binary()
                )
                valid_rows = batch.filter(is_valid).append_column("digest", digests)
                yield valid_rows.append_column(
                    "buckets",
                    matrix_to_list_array(buckets.reshape(len(valid_rows), -1)),
                )

    def _links(self, work: Workspace, canonical_df: DataFrame) -> DataFrame:
        n_probes = self.hashing.n_probes
        entries_df = canonical_df.select(
            "id",
            "label",
            size("embedding").alias("n_dimensions"),
            posexplode("buckets").alias("place", "bucket"),
        ).selectExpr(
            "* EXCEPT (place)",
            f"place div {n_probes} AS table",
            f"place % {n_probes} = 0 AS is_probe",
            "1 AS size",
        )
        bucket_keys = ["label", "n_dimensions", "table", "bucket"]
        return verify_buckets(
            work,
            entries_df,
            bucket_keys,
            canonical_df.drop("label"),
            self.tile_vectors,
            self._verify,
            _LINKS_SCHEMA,
        )

    def _verify(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Compare vectors in their primary bucket against all vectors that query that bucket.

        For each linked vector, return the number of links attributed to this tile and the `root`
        of its local connected component.
        """
        unit_vectors = _l2_normalize(_as_matrix(tile["embedding"]))
        primary_idx = np.flatnonzero(tile["as_probe"].to_numpy(False))
        query_idx = np.flatnonzero(tile["as_member"].to_numpy(False))
        rows, columns = np.nonzero(
            unit_vectors[primary_idx] @ unit_vectors[query_idx].T >= self.min_cosine
        )
        a, b = self._first_meetings(tile, primary_idx[rows], query_idx[columns])

        n_copies = tile["n_copies"].to_numpy()
        n_links = np.zeros(len(unit_vectors), np.int64)
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        roots = tile["id"].take(local_connected_components(len(unit_vectors), a, b))
        links = pa.record_batch({"id": tile["id"], "n_links": n_links, "root": roots})
        return links.filter(n_links > 0)

    def _first_meetings(
        self, tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pairs by keeping only their first collision across the hash tables.

        If a pair collides in both primary buckets of a table, keep the one where `a` has the lower id.
        """
        ids = tile["id"].to_numpy()
        table_idx = tile["table"][0].as_py()
        buckets = (
            tile["buckets"]
            .flatten()
            .to_numpy()
            .reshape(len(ids), self.hashing.n_tables, -1)
        )

        def has_collision(
            query_idx: np.ndarray, primary_idx: np.ndarray, table_idx: int
        ) -> np.ndarray:
            return (
                buckets[query_idx, table_idx] == buckets[primary_idx, table_idx, :1]
            ).any(axis=1)

        is_first = (ids[a] < ids[b]) | ~has_collision(a, b, table_idx)
        for prev_table_idx in range(table_idx):
            a, b = a[is_first], b[is_first]
            is_first = ~has_collision(a, b, prev_table_idx) & ~has_collision(
                b, a, prev_table_idx
            )
        return a[is_first], b[is_first]


def _group_exact_duplicates(work: Workspace, hashed_df: DataFrame) -> DataFrame:
    """Map each `id` to its exact-duplicate group's canonical id (`leader`) and size (`n_copies`)."""
    dedup_keys = ["label", "digest"]
    groups_df = hashed_df.groupBy(*dedup_keys).agg(
        F.min("id").alias("leader"), count("*").alias("n_copies")
    )
    duplicates_df = work.store(groups_df.filter("n_copies > 1"))
    return work.store(
        skew_safe_join(
            hashed_df.select("id", *dedup_keys), duplicates_df, dedup_keys, "left"
        ).selectExpr(
            "id", "coalesce(leader, id) AS leader", "coalesce(n_copies, 1) AS n_copies"
        )
    )


def _rebatch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = list_lengths(batch["embedding"])
        for length in np.unique(lengths[lengths > 0]):
            rows, batch_size = (
                batch.filter(lengths == length),
                _MAX_VALUES_PER_BATCH // length + 1,
            )
            yield from (
                rows.slice(start, batch_size)
                for start in range(0, len(rows), batch_size)
            )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, converting null elements to NaN."""
    return (
        vectors.flatten().cast(pa.float64()).to_numpy(False).reshape(len(vectors), -1)
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Avoid overflow in the norm.
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
