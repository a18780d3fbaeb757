"""Brute-force reference implementations of steps shared by several operators."""

from collections.abc import Hashable, Iterable, Sequence


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_shingles(words: Sequence[str], width: int = 5) -> list[tuple[str, ...]]:
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    return [tuple(words[start : start + width]) for start in range(n_shingles)]
