"""Graph runs against brute-force versions on small graphs and the test tables."""

from collections import Counter, deque

import numpy as np
import pytest

from warehouse_data import data_dir
from layerloom import catalog
from layerloom.operators.graph import bfs_hops, label_propagation, pagerank


def _pagerank_numpy(edges, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = np.zeros(n)
        for j in range(n):
            if out[j] > 0:
                nr += r[j] * m[:, j] / out[j]
            else:
                nr += r[j] / n
        nr = (1 - d) / n + d * nr
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0)]
    nodes = [1, 2, 3, 4]
    e = spark.createDataFrame(edges, "src int, dst int, weight double")
    nd = spark.createDataFrame([(n,) for n in nodes], "node int")
    got = {r.node: r.rank for r in pagerank(e, nd).collect()}
    want = _pagerank_numpy(edges, nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in nodes:
        assert abs(got[k] - want[k]) < 1e-9


def test_bfs_matches_python(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6)]
    e = spark.createDataFrame(edges, "src int, dst int")
    got = {r.node: r.hops for r in bfs_hops(e, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}


def test_zone_reachability_on_test_tables(spark):
    silver = catalog.lazy_silver_trips(spark, data_dir("sf0.01"))
    links = {}
    for r in silver.select("pu_location_id", "do_location_id").distinct().collect():
        links.setdefault(r[0], set()).add(r[1])
    hops, queue = {132: 0}, deque([132])
    while queue:
        a = queue.popleft()
        for b in links.get(a, ()):
            if b not in hops:
                hops[b] = hops[a] + 1
                queue.append(b)
    got = {r.location_id: r.hops for r in catalog.zone_reachability(spark, data_dir("sf0.01")).collect()}
    assert got == hops


def test_zone_flow_rank_on_test_tables(spark):
    silver = catalog.lazy_silver_trips(spark, data_dir("sf0.01"))
    edges = [(r[0], r[1], float(r[2])) for r in
             silver.groupBy("pu_location_id", "do_location_id").count().collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    want = _pagerank_numpy(edges, nodes)
    got = {r.location_id: r.rank for r in catalog.zone_flow_rank(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(nodes)
    for k in nodes:
        assert abs(got[k] - want[k]) < 1e-8


def test_label_propagation_separates_components(spark):
    edges = [(1, 2, 5.0), (2, 3, 5.0), (3, 1, 5.0), (10, 11, 5.0), (11, 12, 5.0), (12, 10, 5.0), (3, 10, 0.1)]
    e = spark.createDataFrame(edges, "src int, dst int, weight double")
    nd = spark.createDataFrame([(n,) for n in (1, 2, 3, 10, 11, 12)], "node int")
    got = {r.node: r.community for r in label_propagation(e, nd).collect()}
    assert got[1] == got[2] == got[3]
    assert got[10] == got[11] == got[12]
    assert got[1] != got[10]


def test_label_propagation_settles_where_neighbours_would_swap_labels(spark):
    edges = [(1, 2, 1.0), (5, 6, 1.0), (6, 7, 1.0), (7, 8, 1.0), (8, 5, 1.0)]
    e = spark.createDataFrame(edges, "src int, dst int, weight double")
    nd = spark.createDataFrame([(n,) for n in (1, 2, 5, 6, 7, 8, 9)], "node int")
    got = {r.node: r.community for r in label_propagation(e, nd).collect()}
    assert set(got) == {1, 2, 5, 6, 7, 8, 9} and got[1] == got[2] and got[9] == 9
    for node in got:
        votes = Counter()
        for a, b, w in edges:
            if node in (a, b):
                votes[got[b if node == a else a]] += w
        assert not votes or votes[got[node]] == max(votes.values())


def test_unsettled_graph_steps_raise(spark):
    e = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 1.0)], "src int, dst int, weight double")
    nd = spark.createDataFrame([(1,), (2,), (3,)], "node int")
    with pytest.raises(RuntimeError):
        pagerank(e, nd, max_steps=2)
    with pytest.raises(RuntimeError):
        label_propagation(e, nd, max_steps=1)


def test_graph_runs_read_the_trips_once(spark):
    plan = catalog.zone_flow_communities(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
