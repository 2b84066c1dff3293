"""Near-duplicate detection using MinHash LSH buckets and star graphs of candidate edges.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. The lowest id in a bucket is its centre, and the other members are paired only with it, so a
   bucket of n documents gives n - 1 candidate edges. Buckets that share a centre form a star.
3. Candidate edges are verified on the full shingle sets, then merged into connected components.
4. A document outside its centre's component may still match another member of the star. These
   unmatched documents become centres themselves, so no match within a bucket is missed. Documents
   that only share boilerplate are pruned first, in time linear in their number of shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    min_by,
    to_json,
)

from logcellar.frames import materialize
from logcellar.llm.arrays import lengths_to_offsets, concat_ranges, matrix_to_list_array
from logcellar.llm.columns import skew_safe_join, unwrap_rows, wrap_rows
from logcellar.llm.minhash import band_buckets, build_shingle_sets, compute_signatures
from logcellar.llm.tasks import map_slices
from logcellar.llm.tiles import assign_component_ids, verify_buckets
from logcellar.llm.workspace import Workspace, workspace
from logcellar.skew import find_hot_keys

_SKETCHES = (
    "id BIGINT, n_shingles BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
)
_SETS = "id BIGINT, component_id BIGINT, n_shingles BIGINT, set ARRAY<BIGINT>"
_EDGES = "a BIGINT, b BIGINT"


@dataclass(frozen=True)
class MinHashDeduplicator:
    """Clusters documents with at least `percent` Jaccard similarity on `width`-word shingles.

    With the default bands, the LSH false negative rate is 1 in 12,000 at 80% similarity and 1 in
    5 million at 85%. `tile_bytes` limits the text size on each side of a comparison task.
    """

    width: int = 5
    percent: int = 80
    n_bands: int = 40
    bins_per_band: int = 7
    tile_bytes: int = 2 * 1024 * 1024

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

        Each connected component is identified by its lowest document id, and that document is kept.

        Null, empty and blank texts have no shingles and never match; long texts are not truncated.
        A row with a null id has no component and is kept. Rows that share an id are treated as one
        document, which can match on any of its texts. Empty input gives empty output. Columns
        other than `doc_id` and `text` are ignored.
        """
        texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
        with workspace(docs.sparkSession) as ws:
            sketches = ws.store(map_slices(texts, self._sketch, _SKETCHES))
            representatives, duplicate_edges = _collapse_exact_duplicates(ws, sketches)
            stars = _build_candidate_stars(ws, representatives)
            candidate_ids = ws.store(stars.select("id").distinct())
            candidate_texts = ws.store(
                skew_safe_join(texts, candidate_ids, ["id"]).distinct()
            )

            def verify_edges(entries: DataFrame) -> DataFrame:
                return verify_buckets(
                    ws,
                    entries,
                    ["centre"],
                    candidate_texts,
                    self.tile_bytes,
                    self._confirm,
                    _EDGES,
                )

            star_members = stars.selectExpr(
                "*", "id AS component_id", "id = centre AS is_probe"
            )
            edges = duplicate_edges.union(verify_edges(star_members))
            assignments = assign_component_ids(ws, edges)
            unresolved = _stars_with_unmatched_members(ws, stars, assignments)
            extra_edges = verify_edges(
                self._without_hopeless(ws, unresolved, candidate_texts)
            )
            if not extra_edges.isEmpty():
                assignments = assign_component_ids(ws, edges.union(extra_edges))

            component_id = coalesce("component_id", "id")
            result = skew_safe_join(sketches, assignments, ["id"], "left").select(
                col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
            return materialize(result, "near-duplicates")

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, returning the rows that `components` keeps with all their columns.

        Kept rows with the same non-null id and text are reduced to a single row.
        """
        id_counts = (
            self.components(docs)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicate_ids = materialize(
            id_counts.filter("NOT kept OR count > 1"), "near-duplicates"
        )
        rows = wrap_rows(docs, doc_id=col("doc_id").cast("long"))
        deduplicated = skew_safe_join(
            rows, duplicate_ids, ["doc_id"], "left_anti"
        ).select("row")
        repeated_ids = duplicate_ids.filter("kept")
        if not repeated_ids.isEmpty():
            groups = skew_safe_join(rows, repeated_ids, ["doc_id"]).groupBy(
                "doc_id", "row.text"
            )
            canonical_row = min_by("row", to_json("row")).alias("row")
            deduplicated = deduplicated.union(groups.agg(canonical_row).select("row"))
        return unwrap_rows(deduplicated)

    def _sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], self.width)
        buckets = band_buckets(
            compute_signatures(sets, self.n_bands * self.bins_per_band), self.n_bands
        )
        return pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": sets.sizes,
                "size": pc.binary_length(batch["text"]).cast(pa.int64()),
                "digest": pa.array(sets.digests(), pa.binary()),
                "buckets": matrix_to_list_array(buckets),
            }
        )

    def _without_hopeless(
        self, ws: Workspace, members: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        """Prune members that share too few shingles with all other components combined to match."""

        def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            hashes, sizes = build_shingle_sets(batch["text"], self.width)
            hash_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), hashes.view(np.int64)
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            return with_counts.append_column("set", hash_lists)

        texts = candidate_texts.join(
            members.select("id", "component_id").distinct(), "id"
        )
        sets = ws.store(map_slices(texts, shingle_batch, _SETS))
        shingles = sets.select(
            "id", "component_id", "n_shingles", explode("set").alias("shingle")
        )
        spans_components = (F.min("component_id") < F.max("component_id")).alias(
            "crosses"
        )
        shared = ws.store(
            shingles.groupBy("shingle").agg(spans_components).filter("crosses")
        )
        can_match = 100 * count("*") >= self.percent * F.min("n_shingles")
        candidates = (
            skew_safe_join(shingles, shared, ["shingle"])
            .groupBy("id")
            .agg(can_match.alias("enough"))
        )
        return ws.store(members.join(candidates.filter("enough"), "id", "left_semi"))

    def _confirm(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Compare each probe with members of other components and return one edge per merge."""
        hashes, sizes = build_shingle_sets(tile["text"], self.width)
        offsets = lengths_to_offsets(sizes)
        _, shingle_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        # Upper bound on intersection size: the shingles a set shares with any other in the tile.
        n_shared = np.add.reduceat(
            doc_freqs[shingle_ids] > 1, offsets[:-1], dtype=np.int64
        )
        ids = tile["id"].to_numpy()
        component_ids = tile["component_id"].to_numpy().copy()
        is_member = tile["as_member"].to_numpy(False)
        in_probe = np.zeros(len(doc_freqs), bool)

        def meets_threshold(
            overlap: np.ndarray, sum_of_sizes: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (sum_of_sizes - overlap)

        edges = []
        for probe in np.flatnonzero(tile["as_probe"].to_numpy(False)):
            can_match = meets_threshold(
                np.minimum(n_shared, n_shared[probe]), sizes + sizes[probe]
            )
            candidates = np.flatnonzero(
                is_member & can_match & (component_ids != component_ids[probe])
            )
            if not len(candidates):
                continue
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            hits = in_probe[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_probe[probe_shingles] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                meets_threshold(overlap, sizes[candidates] + sizes[probe])
            ]
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                probe
            ]
            edges += [
                (ids[probe], match_id) for match_id in ids[matches[first_indices]]
            ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.record_batch({"a": a, "b": b})


def _collapse_exact_duplicates(
    ws: Workspace, sketches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one representative sketch per shingle set, and edges linking it to its duplicates."""
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    duplicate_digests = ws.store(
        valid_sketches.groupBy("digest")
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .filter("leader < last")
    )
    joined = skew_safe_join(valid_sketches, duplicate_digests, ["digest"], "left")
    duplicate_edges = joined.filter("id > leader").selectExpr("leader AS a", "id AS b")
    return joined.filter("leader IS NULL OR id = leader"), ws.store(duplicate_edges)


def _build_candidate_stars(ws: Workspace, representatives: DataFrame) -> DataFrame:
    """Return the members (`id`, `size`) of the star around each `centre`, including the centre.

    Centres of regular buckets are computed in a single shuffle. To avoid skew, the few hot buckets
    bypass the window; their centres are aggregated separately and broadcast to their members.
    """
    entries = representatives.select("id", "size", explode("buckets").alias("bucket"))
    is_hot = find_hot_keys(entries, ["bucket"])
    window = Window.partitionBy("bucket")
    members = (
        (entries if is_hot is None else entries.filter(~is_hot))
        .withColumns(
            {"centre": F.min("id").over(window), "last": F.max("id").over(window)}
        )
        .filter("centre < last")
        .drop("last")
    )
    if is_hot is not None:
        centres = (
            entries.filter(is_hot).groupBy("bucket").agg(F.min("id").alias("centre"))
        )
        members = members.unionByName(entries.join(broadcast(centres), "bucket"))
    return ws.store(members.drop("bucket").distinct())


def _stars_with_unmatched_members(
    ws: Workspace, stars: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return non-centre members of stars with an unmatched member and others to compare it to."""
    centre_components = assignments.toDF("centre", "centre_component")
    leaves = skew_safe_join(
        stars.filter("id <> centre"), centre_components, ["centre"], "left"
    )
    component_id = coalesce("component_id", "id")
    members = ws.store(
        leaves.join(assignments, "id", "left").select(
            *stars.columns,
            component_id.alias("component_id"),
            (component_id != coalesce("centre_component", "centre")).alias("is_probe"),
        )
    )
    is_unresolved = (bool_or("is_probe") & (count("*") > 1)).alias("is_open")
    unresolved_stars = ws.store(
        members.groupBy("centre").agg(is_unresolved).filter("is_open")
    )
    return skew_safe_join(members, unresolved_stars, ["centre"], "left_semi")
