"""Graph, approximate and model jobs checked against brute-force versions computed in the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roster_analytics.operators import models
from roster_analytics.plans import approximate, learning, network
from roster_analytics.sources.tables import snapshots
from tests.compare import duck_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def moves(spark, small_dir):
    return [tuple(r) for r in network.club_moves(snapshots(spark, small_dir)).collect()]


def test_pagerank_matches_power_iteration(spark, small_dir, moves):
    nodes = sorted({m[0] for m in moves} | {m[1] for m in moves})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, c in moves:
        w[idx[s], idx[d]] += c
    out = w.sum(1)
    p = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = np.full(n, 0.15 / n) + 0.85 * (w[out > 0] / out[out > 0][:, None]).T @ p[out > 0]
        nxt += 0.85 * p[out == 0].sum() / n
        done = np.abs(nxt - p).max() <= 1e-12
        p = nxt
        if done:
            break
    got = {r.club: r.score for r in network.club_transfer_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - p[idx[v]]) for v in nodes) < 1e-10
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark, small_dir, moves):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in moves:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in groups.values() for v in members}
    got = {r.club: r.component for r in network.club_transfer_components(spark, small_dir).collect()}
    assert got == expected


def test_moves_ignore_surrounding_spaces(spark):
    rows = [(1, 2015, "A "), (1, 2016, "A"), (2, 2015, "A"), (2, 2016, "B"), (2, 2016, "B "),
            (3, 2015, "A"), (3, 2016, None), (4, 2015, "B"), (4, 2016, "A"), (4, 2016, "C")]
    df = spark.createDataFrame(rows, "sofifa_id long, year int, club string")
    assert sorted(tuple(r) for r in network.club_moves(df).collect()) == [("A", "B", 1)]


def test_approx_club_sizes_within_tolerance(spark, small_dir):
    exact = {(y, c): n for y, c, n in duck_rows(
        small_dir, "SELECT year, club, count(DISTINCT long_name) FROM player_snapshots GROUP BY ALL")}
    got = {(r.year, r.club): r.n_players for r in approximate.approx_club_sizes(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n < 20 else abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small_dir):
    values = {}
    for y, v in duck_rows(small_dir, "SELECT year, value_eur FROM player_snapshots WHERE value_eur IS NOT NULL"):
        values.setdefault(y, []).append(v)
    for r in approximate.approx_value_quantiles(spark, small_dir).collect():
        vs = sorted(values[r.year])
        n = len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters(spark, small_dir):
    totals = dict(duck_rows(small_dir, "SELECT year, count(*) FROM player_snapshots GROUP BY year"))
    counts = {(y, c): n for y, c, n in duck_rows(
        small_dir, "SELECT year, nationality, count(*) FROM player_snapshots WHERE nationality IS NOT NULL GROUP BY ALL")}
    got = {(r.year, r.nationality): r.approx_rows for r in approximate.approx_top_nationalities(spark, small_dir).collect()}
    for (y, c), n in counts.items():
        if n >= 0.01 * totals[y]:
            assert abs(got[(y, c)] - n) <= 0.001 * totals[y]
        if n < 0.005 * totals[y]:
            assert (y, c) not in got


def test_regression_matches_lstsq(spark, small_dir):
    cols = ["pace", "shooting", "passing", "dribbling", "defending", "physic"]
    rows = duck_rows(small_dir, f"SELECT overall, {', '.join(cols)} FROM player_snapshots WHERE overall IS NOT NULL AND "
                     + " AND ".join(f"{c} IS NOT NULL" for c in cols))
    a = np.array([[1.0, *r[1:]] for r in rows])
    b = np.array([float(r[0]) for r in rows])
    coef = np.linalg.lstsq(a, b, rcond=None)[0]
    got = {r.term: r.coefficient for r in learning.overall_from_summary_regression(spark, small_dir).collect()}
    assert got["intercept"] == pytest.approx(coef[0], abs=1e-6)
    for c, v in zip(cols, coef[1:]):
        assert got[c] == pytest.approx(v, abs=1e-8)


def test_position_classifier_fits_unseen_players(spark):
    folder = os.path.join(data_root(), "sf0.01")
    df = learning.position_classifier(spark, folder).cache()
    assert df.count() == snapshots(spark, folder).count()
    shares = [r["count"] / df.count() for r in df.groupBy("predicted_position").count().collect()]
    assert max(shares) < 0.5
    on_field = df.where(F.col("team_position").isNotNull() & ~F.col("team_position").isin(learning.SQUAD_ROLES))
    rows = learning.split_players(on_field)[1].collect()
    majority = max(Counter(r.team_position for r in rows).values()) / len(rows)
    accuracy = sum(r.team_position == r.predicted_position for r in rows) / len(rows)
    assert accuracy > 1.5 * majority


def test_value_model_explains_values(spark, small_dir):
    rows = learning.player_value_model(spark, small_dir).where("value_eur > 0").collect()
    actual = np.log1p([r.value_eur for r in rows])
    predicted = np.log1p([r.predicted_value_eur for r in rows])
    r2 = 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    assert r2 > 0.8


def test_rows_with_missing_skills_get_a_cluster(spark):
    rows = [(k, k if k % 4 else None, None) for k in range(40)]
    found = models.style_clusters(spark.createDataFrame(rows, "id int, pace int, nobodys int"), ["pace", "nobodys"], k=2)
    assert found.columns == ["id", "pace", "nobodys", "cluster"] and found.where("cluster in (0, 1)").count() == 40


def test_style_clusters_cover_rows(spark, small_dir):
    df = learning.player_style_clusters(spark, small_dir, k=4)
    assert df.count() == snapshots(spark, small_dir).count()
    assert {r.cluster for r in df.select("cluster").distinct().collect()} <= set(range(4))


def test_similar_players_match_brute_force(spark, small_dir):
    from roster_analytics.plans import similarity

    vectors = similarity.skill_vectors(snapshots(spark, small_dir)).collect()
    ids = np.array([r.sofifa_id for r in vectors])
    x = np.array([r.vec for r in vectors])
    expected = {}
    for i, pid in enumerate(ids):
        d = ((x - x[i]) ** 2).sum(1)
        expected[int(pid)] = [int(q) for _, q in sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)[:5]]
    got = {}
    for r in similarity.similar_players(spark, small_dir).orderBy("sofifa_id", "rank").collect():
        got.setdefault(r.sofifa_id, []).append(r.neighbor_id)
        assert r.distance == pytest.approx(float(np.sqrt(((x[ids == r.sofifa_id][0] - x[ids == r.neighbor_id][0]) ** 2).sum())))
    assert got == expected
    approx = {}
    for r in similarity.approx_similar_players(spark, small_dir).collect():
        approx.setdefault(r.sofifa_id, set()).add(r.neighbor_id)
    hits = sum(len(approx.get(p, set()) & set(q)) for p, q in expected.items())
    assert hits >= 0.9 * sum(len(q) for q in expected.values())
    assert all(len(approx[p]) == 5 for p in expected if len(expected[p]) == 5)


def test_neighbours_of_identical_vectors(spark):
    from roster_analytics.operators.neighbours import nearest_neighbours

    # made-up points: eight players share one vector, two stand apart
    rows = [(i, [1.0, 1.0]) for i in range(1, 9)] + [(20, [5.0, 5.0]), (21, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "id long, vec array<double>")
    got = {}
    for r in nearest_neighbours(df, 5, dims=2).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    assert got[1] == [2, 3, 4, 5, 6]
    assert got[8] == [1, 2, 3, 4, 5]
    assert got[20] == [1, 2, 3, 4, 5]
    assert got[21] == [20, 1, 2, 3, 4]


def test_far_apart_points_meet_all_others_in_slices(spark):
    from roster_analytics.operators.neighbours import nearest_neighbours

    # made-up points, too far apart for any grid, with repeated and equally near ones
    rows = [(i, [float(i * i % 37) * 1000, float(i * 7 % 11) * -1000]) for i in range(90)]
    found = nearest_neighbours(spark.createDataFrame(rows, "id long, vec array<double>"), 4, dims=2, levels=1, slice_size=15)
    got = {}
    for r in found.orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    for i, a in rows:
        assert got[i] == [j for _, j in sorted(((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2, j) for j, b in rows if j != i)[:4]]


def test_neighbours_across_cells(spark):
    from roster_analytics.operators.neighbours import nearest_neighbours

    # made-up points on a small grid, with many equal and equally near ones in other cells
    rows = [(i, [float(i * 7 % 13), float(i * i % 11), float(i % 5)]) for i in range(300)]
    points = spark.createDataFrame(rows, "id long, vec array<double>")
    got = {}
    for r in nearest_neighbours(points, 3, dims=3, slice_size=20).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    for i, a in rows:
        assert got[i] == [j for _, j in sorted((sum((x - y) ** 2 for x, y in zip(a, b)), j) for j, b in rows if j != i)[:3]]


def test_models_read_prepared_rows_from_storage(spark, small_dir):
    from roster_analytics.plans import learning

    rows = learning._prepared(spark, small_dir, ["sofifa_id", "ls"])
    assert rows.storageLevel.useDisk
    rows.unpersist()


def test_shorter_search_still_finds_most_neighbours(spark):
    from roster_analytics.operators.neighbours import nearest_neighbours

    # made-up points, evenly spread over a square
    points = spark.createDataFrame([(i, [i * 0.618034 % 1, i * 0.414214 % 1]) for i in range(1000)], "id long, vec array<double>")
    search = lambda exact: {(r.id, r.neighbor_id) for r in nearest_neighbours(points, 5, dims=2, exact=exact, slice_size=100).collect()}
    found, wanted = search(False), search(True)
    assert len(found) == len(wanted) == 5000
    assert len(found & wanted) >= 0.9 * len(wanted)
