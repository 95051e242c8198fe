"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections.abc import Iterable


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current = [i]
        for j, target_char in enumerate(target):
            current.append(
                min(
                    current[-1] + 1,
                    previous[j + 1] + 1,
                    previous[j] + (source_char != target_char),
                )
            )
        previous = current
    return previous[-1]


def find_nearest_match(name: str, candidates: Iterable[tuple]) -> tuple:
    """Return the key and distance of the closest (key, name) pair within two edits, breaking ties by smallest key."""
    distances = (
        (edit_distance(name, text), key)
        for key, text in candidates
        if abs(len(text) - len(name)) <= 2
    )
    return min((match for match in distances if match[0] <= 2), default=(None, None))[
        ::-1
    ]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
