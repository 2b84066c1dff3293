"""Executor-side helpers that expand runs of duplicate chunks into full passages.

The words at either end of a passage share a chunk with the surrounding text, so digest matching
misses them. They are recovered by comparing the text around the run with the text around its first
and last chunks in the documents where those chunks first occur.
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class RepeatedRun(NamedTuple):
    """A duplicated byte range, with the context `before` and `after` it in an earlier document."""

    start: int
    end: int
    before: bytes
    after: bytes


def expand_runs_to_passages(
    content: bytes, runs: Iterable[RepeatedRun], min_words: int, min_bytes: int
) -> list[tuple[int, int]]:
    """Expand one text's runs and merge overlapping or adjacent spans.

    Returns the spans that have at least `min_words` words or at least `min_bytes` bytes.
    """
    expanded = [
        (_extend_left(content, run), _extend_right(content, run)) for run in runs
    ]
    merged: list[list[int]] = []
    for start, end in sorted(expanded):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [
        (start, end)
        for start, end in merged
        if end - start >= min_bytes or len(content[start:end].split()) >= min_words
    ]


def _extend_left(content: bytes, run: RepeatedRun) -> int:
    """Return the start offset of the first fully matching word, excluding the preceding space."""
    preceding = content[max(run.start - len(run.before), 0) : run.start]
    start = run.start - len(commonprefix([preceding[::-1], run.before[::-1]]))
    if start == 0:
        return start
    space_index = (
        content[start - 1 : run.start].translate(_WHITESPACE_TO_SPACE).find(b" ")
    )
    return run.start if space_index < 0 else start + space_index


def _extend_right(content: bytes, run: RepeatedRun) -> int:
    """Return the end offset of the last fully matching word, including the trailing space."""
    following = content[run.end : run.end + len(run.after)]
    end = run.end + len(commonprefix([following, run.after]))
    if end == len(content):
        return end
    return (
        run.end
        + content[run.end : end + 1].translate(_WHITESPACE_TO_SPACE).rfind(b" ")
        + 1
    )
