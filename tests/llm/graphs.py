"""Brute-force reference implementation of connected components."""

from __future__ import annotations

from collections.abc import Iterable


def find_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
