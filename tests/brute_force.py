"""Brute-force reference implementations of the graph and string operations."""


def components(nodes, edges) -> list[list]:
    """Return the sorted members of each connected component."""
    component_by_node = {
        node: {node}
        for node in [*nodes, *(endpoint for edge in edges for endpoint in edge)]
    }
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(members)
        for node, members in component_by_node.items()
        if node == min(members)
    )


def is_one_insertion_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
