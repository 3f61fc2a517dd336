"""Graph jobs against brute-force walks and union-find; approximate jobs against exact answers."""

import math

import pandas as pd
import pytest

from staylake.plans import approx, graphs
from staylake.sources import Tables
from tests.conftest import data_dir


def _walk(sup: dict, start):
    seen, node, depth = {start}, start, 0
    while True:
        nxt = sup.get(node, None) if node in sup else None
        if node not in sup or nxt is None:
            return node, depth, False
        if nxt in seen:
            return None, None, True
        seen.add(nxt)
        node, depth = nxt, depth + 1


def test_supervisor_chain_handles_chains_cycles_and_dangling_ids(spark):
    # Made-up staff: a chain 1<-2<-3<-4, a cycle 5<->6 with 7 reporting into it,
    # a self-supervisor 8, and 9 reporting to 99 who has no staff row.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 5), (8, 8), (9, 99)]
    emp = spark.createDataFrame(rows, "user_id bigint, supervisor_id bigint")
    db = Tables(spark, employee_details=emp.selectExpr(
        "user_id", "'cleaner' AS role", "DATE'2020-01-01' AS contract_start", "supervisor_id",
        "CAST(1 AS DECIMAL(10,2)) AS salary", "CAST(NULL AS STRING) AS salary_transaction_account",
        "CAST(1 AS BIGINT) AS hotel_id"))
    got = {r.user_id: (r.top_id, r.depth, r.in_cycle) for r in graphs.supervisor_chain(db).collect()}
    sup = dict(rows)
    assert got == {u: _walk(sup, u) for u, _ in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_supervisor_chain_matches_walk(spark, scale):
    emp = pd.read_parquet(f"{data_dir(scale)}/employee_details.parquet")
    sup = {int(u): (None if pd.isna(s) else int(s)) for u, s in zip(emp.user_id, emp.supervisor_id)}
    got = {r.user_id: (r.top_id, r.depth, r.in_cycle)
           for r in graphs.supervisor_chain(Tables.read(spark, data_dir(scale))).collect()}
    assert got == {u: _walk(sup, u) for u in sup}


def _union_find(users: pd.DataFrame):
    parent = {int(u): int(u) for u in users.user_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(group):
        ids = sorted(int(x) for x in group)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)

    keys = users.email.map(lambda e: None if e is None else e.strip().lower())
    for col in (keys, users.phone_number):
        frame = pd.DataFrame({"k": col, "u": users.user_id}).dropna()
        for _, g in frame.groupby("k"):
            link(g.u)
    roots = {u: find(u) for u in parent}
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    # Every union keeps the smaller root, so a component's root is its smallest id.
    return {u: (r, sizes[r]) for u, r in roots.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    users = pd.read_parquet(f"{data_dir(scale)}/users.parquet")
    expected = _union_find(users)
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in graphs.guest_identity_clusters(Tables.read(spark, data_dir(scale))).collect()}
    assert got == expected


def _stays_hotels(folder):
    res = pd.read_parquet(f"{folder}/reservation.parquet")
    links = pd.read_parquet(f"{folder}/overnight_room_reservation.parquet")
    rooms = pd.read_parquet(f"{folder}/overnight_room.parquet")
    reach = links.merge(rooms[["room_id", "hotel_id"]], on="room_id").dropna(subset=["hotel_id"])
    reach = reach[["reservation_id", "hotel_id"]].drop_duplicates()
    return res.merge(reach, on="reservation_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_guests_within_five_percent(spark, scale):
    rows = _stays_hotels(data_dir(scale)).dropna(subset=["user_id"])
    rows["month"] = rows.check_in_date.dt.to_period("M").dt.to_timestamp()
    exact = rows.groupby(["hotel_id", "month"]).user_id.nunique()
    got = {(r.hotel_id, pd.Timestamp(r.month)): r.est_guests
           for r in approx.approx_distinct_guests_by_hotel_month(Tables.read(spark, data_dir(scale))).collect()}
    assert set(got) == {(int(h), m) for h, m in exact.index}
    for (h, m), n in exact.items():
        assert abs(got[(int(h), m)] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stay_length_quantiles_within_rank_tolerance(spark, scale):
    rows = _stays_hotels(data_dir(scale))
    rows = rows[rows.status.ne("canceled") | rows.status.isna()]
    rows["nights"] = (rows.check_out_date.dt.normalize() - rows.check_in_date.dt.normalize()).dt.days
    got = {r.hotel_id: r for r in approx.approx_stay_length_quantiles(Tables.read(spark, data_dir(scale))).collect()}
    assert set(got) == {int(h) for h in rows.hotel_id.unique()}
    for h, g in rows.groupby("hotel_id"):
        values = sorted(g.nights)
        n = len(values)
        r = got[int(h)]
        assert r.n_stays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_items_cover_every_heavy_pair(spark, scale):
    fo = pd.read_parquet(f"{data_dir(scale)}/food_order.parquet")
    fo = fo[fo.created_at.notna() & fo.order_details.notna()].drop_duplicates("order_id")
    fo = fo.assign(item=fo.order_details.map(lambda s: " ".join(s.split()).lower()),
                   month=fo.created_at.dt.to_period("M").dt.to_timestamp())
    c = fo.groupby(["month", "item"]).size()
    t = fo.groupby("month").size()
    got = {(pd.Timestamp(r.month), r.item): r.est_count
           for r in approx.approx_heavy_food_items(Tables.read(spark, data_dir(scale))).collect()}
    for (m, item), n in c.items():
        if n >= 0.01 * t[m]:
            assert abs(got[(m, item)] - n) <= 0.001 * t[m]
        elif (m, item) in got:
            assert n >= 0.005 * t[m]
