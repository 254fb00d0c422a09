"""Set-based reference computations on small in-memory hypergraphs."""

from __future__ import annotations

from itertools import combinations


def measures(links: set[tuple[str, str]], vertices: set[str]):
    """Degrees, pairs, triangles, clustering and components from (vertex, hyperedge) links."""
    members: dict[str, set[str]] = {}
    groups: dict[str, set[str]] = {v: set() for v in vertices}
    for v, h in links:
        members.setdefault(h, set()).add(v)
        groups.setdefault(v, set()).add(h)
    pairs = set()
    for ms in members.values():
        pairs |= {tuple(sorted(p)) for p in combinations(ms, 2)}
    nbr = {v: set() for v in groups}
    for a, b in pairs:
        nbr[a].add(b)
        nbr[b].add(a)
    tri = {v: sum(1 for x, y in combinations(sorted(nbr[v]), 2) if y in nbr[x]) for v in nbr}
    local = {
        v: 0.0 if len(nbr[v]) < 2 else 2 * tri[v] / (len(nbr[v]) * (len(nbr[v]) - 1)) for v in nbr
    }
    bip = {}
    for v in nbr:
        if not nbr[v]:
            bip[v] = 0.0
            continue
        vals = [len(groups[v] & groups[u]) / len(groups[v] | groups[u]) for u in nbr[v]]
        bip[v] = sum(vals) / len(vals)
    # components over the bipartite graph
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in groups:
        find(v)
    for h in members:
        find(h)
    for v, h in links:
        a, b = find(v), find(h)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {}
    for x in parent:
        comp.setdefault(find(x), []).append(x)
    label = {x: min(xs) for xs in comp.values() for x in xs}
    return {
        "degree": {v: len(groups[v]) for v in groups},
        "pairs": pairs,
        "proj_degree": {v: len(nbr[v]) for v in nbr},
        "triangles": tri,
        "local": local,
        "bipartite": bip,
        "label": label,
    }
