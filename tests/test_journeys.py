"""Spells, funnels, page flow and idle timeouts against plain walks over each
user's records, also with timelines cut into very small blocks."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import brute
import pytest

from clickflow.operators import funnel, sequence
from clickflow.plans import activity


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 20)


def timelines(data_dir):
    """Each user's usable records in arrival order."""
    users = defaultdict(list)
    for r in brute.typed(brute.load_rows(os.path.join(data_dir, "log_messages.parquet"))):
        if r["uid"] is not None and r["evt_ms"] is not None:
            users[r["uid"]].append(r)
    for rs in users.values():
        rs.sort(key=lambda r: (r["arrival"], r["partition_id"], r["msg_offset"]))
    return users


def exits(users, timeout_s=100):
    found = brute.detect_exits([r for rs in users.values() for r in rs], timeout_s)
    return {(r["partition_id"], r["msg_offset"]): r["exit_ms"] for r in found}


def place(r):
    return r["partition_id"], r["msg_offset"]


def walk_funnel(users, steps):
    leaving, days = exits(users), defaultdict(lambda: [0] * (len(steps) + 1))
    for rs in users.values():
        spell = []
        for r in rs:
            spell.append(r)
            if place(r) in leaving:
                reached = 0
                for x in spell:
                    if reached < len(steps) and x["label"] == steps[reached]:
                        reached += 1
                for k in range(reached + 1):
                    days[spell[0]["arrival"].date()][k] += 1
                spell = []
    return {(day, k): (steps[k - 1], n[0], n[k], n[k] / n[0]) for day, n in days.items() for k in range(1, len(steps) + 1)}


def test_funnel_equals_a_walk(spark, data_dir, small_blocks):
    got = {(r["day"], r["step"]): (r["label"], r["spells"], r["reached"], r["share"]) for r in activity.spell_funnel(spark, data_dir).collect()}
    assert got == walk_funnel(timelines(data_dir), activity.SHOP_STEPS)
    assert any(0 < reached < spells for _, spells, reached, _ in got.values())


def test_steps_with_a_repeated_label_over_many_stretches(spark):
    groups = {1: "aab", 2: "ab", 3: "baxab", 4: "a", 5: "", 6: "xbaaaab"}
    rows = [(g, n // 2, n, label) for g, labels in groups.items() for n, label in enumerate(labels or [None])]
    df = spark.createDataFrame(rows, "g int, stretch int, n int, label string")
    got = {r["g"]: r["reached"] for r in funnel.steps_reached(df, ["g"], "stretch", ["n"], "label", ["a", "a", "b"]).collect()}
    assert got == {1: 3, 2: 1, 3: 3, 4: 1, 5: 0, 6: 3}


def test_page_flow_equals_a_walk(spark, data_dir, small_blocks):
    users = timelines(data_dir)
    leaving, moves = exits(users), Counter()
    page = lambda r: (r["page"] or "").split("?")[0]
    for rs in users.values():
        for r, after in zip(rs, rs[1:] + [None]):
            moves[page(r), None if place(r) in leaving else page(after)] += 1
    total = Counter()
    for (p, _), n in moves.items():
        total[p] += n
    got = {(r["page"], r["next_page"]): (r["moves"], r["share"]) for r in activity.page_flow(spark, data_dir).collect()}
    assert got == {(p, q): (n, n / total[p]) for (p, q), n in moves.items()}


def test_idle_timeouts_equal_single_runs(spark, data_dir):
    users = timelines(data_dir)
    want = {}
    for timeout_s in (30, 100, 3600):
        leaving, premature = exits(users, timeout_s), 0
        for rs in users.values():
            for r, after in zip(rs, rs[1:]):
                premature += place(r) in leaving and after["arr_ms"] <= leaving[place(r)] + 1_800_000
        want[timeout_s] = (len(leaving), len(users), premature, premature / len(leaving))
    got = activity.exit_timeout_tuning(spark, data_dir, (100, 30, 3600, 30)).collect()
    assert len(got) == 3 and {r[0]: tuple(r)[1:] for r in got} == want


def test_one_busy_user_is_cut_into_many_blocks(spark, monkeypatch):
    """A user with very many records in one hour, and ties in time."""
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 1000)
    rows = spark.range(50_000).selectExpr("'7' AS uid", "id div 3 AS at", "id AS n").union(spark.sql("SELECT '8', 5L, 0L"))
    order = ["at", "n"]
    marked = rows.selectExpr("*", "if(n % 20000 = 0, n, NULL) AS mark")
    filled = sequence.next_marked(marked, "uid", order, "mark", "next_mark", "at", block="block").where("uid = '7'")
    sizes = [r["count"] for r in filled.groupBy("block").count().collect()]
    assert len(sizes) > 100 and max(sizes) < 1000
    assert filled.where("next_mark IS DISTINCT FROM if(n > 40000, NULL, ceil(n / 20000) * 20000)").count() == 0
    following = sequence.next_value(rows, "uid", order, "n", "next_n", "at").where("uid = '7'")
    assert following.where("next_n IS DISTINCT FROM if(n = 49999, NULL, n + 1)").count() == 0


def test_heavy_users_keep_their_bounds(spark, data_dir):
    counts = Counter(r["uid"] for r in brute.typed(brute.load_rows(os.path.join(data_dir, "log_messages.parquet"))) if r["uid"] is not None)
    n = sum(counts.values())
    got = {r["uid"]: r["records_est"] for r in activity.approx_heavy_users(spark, data_dir).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[u] >= 0.005 * n and abs(counts[u] - est) <= 0.001 * n for u, est in got.items())


def test_heavy_keys_among_far_more_keys_than_counters(spark):
    """400,000 keys that come once and three heavy ones, in 20 tasks."""
    rows = spark.range(0, 500_000, 1, 20).selectExpr("CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 20 = 1 THEN 'b' WHEN id % 20 = 3 THEN 'c' ELSE cast(id AS string) END AS k")
    got = {r["k"]: r["records_est"] for r in activity.heavy_keys(rows, "k", 0.02).collect()}
    assert set(got) == {"a", "b", "c"}
    assert abs(got["a"] - 50_000) <= 500 and abs(got["b"] - 25_000) <= 500 and abs(got["c"] - 25_000) <= 500


def test_related_pages_equal_a_walk(spark, data_dir):
    users = timelines(data_dir)
    leaving, visits = exits(users), defaultdict(set)
    for rs in users.values():
        spell = set()
        for r in rs:
            if r["page"] is not None:
                spell.add(r["page"].split("?")[0])
            if place(r) in leaving:
                for page in spell:
                    visits[page].add(place(r))
                spell = set()
    want = {}
    for page, spells in visits.items():
        shared = [(len(spells & s) / len(spells | s), other, len(spells & s)) for other, s in visits.items() if other != page and spells & s]
        for rank, (score, other, both) in enumerate(sorted(shared, key=lambda x: (-x[0], x[1].encode()))[:10], 1):
            want[page, rank] = (other, both, score)
    got = {(r["page"], r["rank"]): (r["related_page"], r["both"], r["score"]) for r in activity.related_pages(spark, data_dir).collect()}
    assert got == want and want
