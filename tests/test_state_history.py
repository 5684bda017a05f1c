"""Versions of each player's record against a replay of all updates in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from roster_analytics.operators.updates import dedupe_updates, state_versions
from roster_analytics.plans import updates
from roster_analytics.schema import RELEASE_CLEARS, UPDATE_FIELDS


def replay(snapshots: list, changes: list) -> tuple[Counter, set]:
    starts = defaultdict(set)
    for r in snapshots:
        starts[r["sofifa_id"], r["year"]].add(tuple(r[f] for f in UPDATE_FIELDS))
    events = defaultdict(dict)
    for u in changes:
        events[u["sofifa_id"], u["year"]][u["update_id"]] = u
    rows = Counter()
    for key, states in starts.items():
        if len(states) > 1:
            continue
        state = dict(zip(UPDATE_FIELDS, *states))
        versions = [(None, dict(state))]
        ordered = sorted(events[key].values(), key=lambda u: (u["updated_at"], u["update_id"]))
        for at in sorted({u["updated_at"] for u in ordered}):
            for u in (u for u in ordered if u["updated_at"] == at):
                state |= {f: u[f] for f in UPDATE_FIELDS if u[f] is not None}
                if u["change_type"] == "release":
                    state |= dict.fromkeys(RELEASE_CLEARS)
            if state != versions[-1][1]:
                versions.append((at, dict(state)))
        for number, (at, values) in enumerate(versions, 1):
            rows[(*key, number, *values.values(), at, versions[number][0] if number < len(versions) else None)] += 1
    return rows, {key for key, states in starts.items() if len(states) > 1}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_matches_a_replay(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet").collect()
    wanted, conflicts = replay(read("player_snapshots"), read("roster_updates"))
    found = updates.player_state_history(spark, data_dir, str(tmp_path / "conflicts"))
    assert Counter(map(tuple, found.collect())) == wanted and max(key[2] for key in wanted) > 3
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "conflicts")).collect()} == conflicts


def test_updates_of_one_moment_make_one_version(spark):
    first, second = dt.datetime(2019, 10, 1), dt.datetime(2019, 11, 1)
    rows = spark.createDataFrame([(1, 2020, "Old", 70)], "sofifa_id long, year int, club string, overall int")
    changes = [
        (5, 1, 2020, "transfer", "New", None, first), (6, 1, 2020, "rating", None, 71, first),
        (7, 1, 2020, "transfer", "Old", None, second), (8, 1, 2020, "transfer", "New", None, second),  # there and back: nothing changes
        (9, 2, 2020, "transfer", "New", None, first), (10, 1, 2020, "release", None, None, None)]
    feed = spark.createDataFrame(changes, "update_id long, sofifa_id long, year int, change_type string, club string, overall int, updated_at timestamp")
    found = state_versions(rows, dedupe_updates(feed), ["club", "overall"]).orderBy("version").collect()
    assert [tuple(r) for r in found] == [(1, 2020, 1, "Old", 70, None, first), (1, 2020, 2, "New", 71, first, None)]
