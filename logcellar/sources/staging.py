"""Crash-safe, all-or-nothing appends of files to a folder.

Spark's built-in append mode is not safe for an archive. All writers to a folder share its
`_temporary` subfolder, so the next job to commit publishes any output left by a crashed job and
deletes the output of running ones. Here, each append is written to its own hidden staging folder
and is committed once its manifest exists. If the process crashes before that, readers never see
the files; if it crashes afterwards, `recover_committed_appends` moves the rest into place.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from logcellar.storage import Folder, ManagedFolder, StoredFile

_STAGING_PREFIX = "_staging"
_MANIFEST = "_MANIFEST"
_FINISHED_MANIFEST = "_FINISHED"
_MOVES_PER_THREAD = 16
_MAX_THREADS = 32


class StagedAppend:
    """Files that are staged but not yet committed to the target folder."""

    def __init__(self, folder: Folder, writer: DataFrameWriter, *levels: str) -> None:
        """Save `writer` to a hidden staging subfolder, partitioned by the columns in `levels`."""
        self._folder = folder
        self._pattern = "*/" * len(levels) + "part-*"
        self._staging = ManagedFolder(folder.spark, f"{folder.path}/{_STAGING_PREFIX}")
        if levels:
            writer = writer.partitionBy(*levels)
        try:
            writer.save(self._staging.path)
        except Exception:
            self._staging.remove()
            raise

    def commit(self, rename: Callable[[str], str] = str) -> list[StoredFile]:
        """Publish the staged files and return them. `rename` maps staged paths to final paths."""
        staged_files = [file for file in self._staging.glob(self._pattern) if file.size]
        moves = {
            f"{self._staging.name}/{file.name}": rename(file.name)
            for file in staged_files
        }
        self._staging.write_text(_MANIFEST, json.dumps(moves))
        _publish(self._folder, moves)
        self._staging.remove()
        return [
            StoredFile(name, file.size)
            for name, file in zip(moves.values(), staged_files)
        ]


def recover_committed_appends(folder: Folder) -> None:
    """Complete any committed appends that were interrupted while moving their files."""
    for manifest in folder.glob(f"{_STAGING_PREFIX}-*/{_MANIFEST}"):
        _publish(folder, json.loads(folder.read_text(manifest.name)))
        folder.move(
            manifest.name, f"{posixpath.dirname(manifest.name)}/{_FINISHED_MANIFEST}"
        )


def _publish(folder: Folder, moves: Mapping[str, str]) -> None:
    def move(source: str, target: str) -> None:
        try:
            folder.move(source, target)
        except (OSError, Py4JJavaError):
            if not folder.has(target):
                raise

    with ThreadPoolExecutor(
        min(len(moves) // _MOVES_PER_THREAD + 1, _MAX_THREADS)
    ) as pool:
        list(
            pool.map(
                folder.make, {posixpath.dirname(target) for target in moves.values()}
            )
        )
        list(pool.map(move, moves.keys(), moves.values()))
