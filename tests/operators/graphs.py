"""Reference implementations used to verify the distributed graph algorithms."""


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def power_iteration(links: dict[int, list[int]], iterations: int) -> dict[int, float]:
    num_nodes = len(links)
    scores = dict.fromkeys(links, 1 / num_nodes)
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in links if not links[node])
        contributions = dict.fromkeys(links, dangling_mass / num_nodes)
        for node, targets in links.items():
            for target in targets:
                contributions[target] += scores[node] / len(targets)
        scores = {node: 0.15 / num_nodes + 0.85 * contributions[node] for node in links}
    return scores
