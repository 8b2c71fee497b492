"""Transfer-network jobs against brute-force graph searches on small graphs (made-up ids)."""

import collections

from uptake.operators import graph


def _components(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            n = stack.pop()
            for m in adj[n] - seen:
                seen.add(m)
                stack.append(m)
        root = min(seen)
        for n in seen:
            comp[n] = root
    return comp


def test_components_match_search(spark):
    # A long chain, a star around a hub, a cycle and a pair.
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 500 + i) for i in range(30)] + [(60, 61), (61, 62), (62, 60)] + [(900, 3)]
    df = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in edges], "src long, dst long")
    got = {r.actor_id: r.component_id for r in graph.connected_components(df).collect()}
    assert got == _components(edges)


def test_hops_match_breadth_first_search(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (2, 6), (10, 11), (1, 12), (12, 3)]
    df = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in edges], "src long, dst long")
    seeds = spark.createDataFrame([(1,), (10,), (99,)], "actor_id long")
    got = {r.actor_id: r.hops for r in graph.hops_from_seeds(df, seeds, 3).collect()}
    assert got == {2: 1, 12: 1, 3: 2, 6: 2, 4: 3, 11: 1}
