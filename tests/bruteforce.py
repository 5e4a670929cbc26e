"""Plain-Python versions of the graph algorithms, for checking small tables."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict, deque

import duckdb


def network(folder: str):
    """(nodes, legs as a list of (src, dst, dist), hub ids) of the route network."""
    con = duckdb.connect()
    v = con.execute(f"SELECT id, labelV, code FROM '{folder}/graph_vertex.parquet'").fetchall()
    e = con.execute(f"SELECT src, dst, labelE, dist FROM '{folder}/graph_edge.parquet'").fetchall()
    nodes = {i for i, label, _ in v if label == "airport"}
    hubs = {i for i, label, code in v if label == "airport" and code == "SEA"}
    legs = [(s, d, dist) for s, d, label, dist in e if label == "route" and s in nodes and d in nodes]
    return nodes, legs, hubs


def bfs(nodes, legs, seeds, backward):
    adj = defaultdict(Counter)
    for s, d, _ in legs:
        if backward:
            adj[d][s] += 1
        else:
            adj[s][d] += 1
    hops = {x: 0 for x in seeds}
    paths = {x: 1 for x in seeds}
    queue = deque(sorted(seeds))
    while queue:
        x = queue.popleft()
        for y, c in adj[x].items():
            if y not in hops:
                hops[y] = hops[x] + 1
                paths[y] = 0
                queue.append(y)
            if hops[y] == hops[x] + 1:
                paths[y] += paths[x] * c
    return hops, paths


def dijkstra_to(nodes, legs, seeds):
    radj = defaultdict(list)
    for s, d, dist in legs:
        if dist is not None and dist >= 0:
            radj[d].append((s, dist))
    best = {x: 0 for x in seeds}
    heap = [(0, x) for x in seeds]
    while heap:
        m, x = heapq.heappop(heap)
        if m > best.get(x, float("inf")):
            continue
        for y, w in radj[x]:
            if m + w < best.get(y, float("inf")):
                best[y] = m + w
                heapq.heappush(heap, (m + w, y))
    return best


def wcc(nodes, legs):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in legs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in nodes:
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() for x in g}


def scc(nodes, legs):
    adj = defaultdict(set)
    for s, d, _ in legs:
        adj[s].add(d)
    index, low, on, stack, out = {}, {}, set(), [], {}
    counter = [0]
    for root in sorted(nodes):
        if root in index:
            continue
        work = [(root, iter(sorted(adj[root])))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on.add(root)
        while work:
            x, it = work[-1]
            advanced = False
            for y in it:
                if y not in index:
                    index[y] = low[y] = counter[0]
                    counter[0] += 1
                    stack.append(y)
                    on.add(y)
                    work.append((y, iter(sorted(adj[y]))))
                    advanced = True
                    break
                if y in on:
                    low[x] = min(low[x], index[y])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[x])
            if low[x] == index[x]:
                comp = []
                while True:
                    y = stack.pop()
                    on.discard(y)
                    comp.append(y)
                    if y == x:
                        break
                for y in comp:
                    out[y] = min(comp)
    return out


def pagerank(nodes, legs, d=0.85, rounds=1000):
    order = sorted(nodes)
    n = len(order)
    out = Counter(s for s, _, _ in legs)
    rank = {x: 1.0 / n for x in order}
    for _ in range(rounds):
        dangling = sum(rank[x] for x in order if out[x] == 0)
        new = {x: (1 - d) / n + d * dangling / n for x in order}
        for s, t, _ in legs:
            new[t] += d * rank[s] / out[s]
        delta = max(abs(new[x] - rank[x]) for x in order)
        rank = new
        if delta < 1e-15:
            break
    return rank


def triangles(nodes, legs):
    nb = defaultdict(set)
    for s, d, _ in legs:
        if s != d:
            nb[s].add(d)
            nb[d].add(s)
    out = {x: 0 for x in nodes}
    for v in nodes:
        ns = sorted(nb[v])
        for i, u in enumerate(ns):
            out[v] += len(nb[u] & set(ns[i + 1:]))
    return out
