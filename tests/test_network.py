"""Searches over the payment network against plain Python versions on made-up graphs."""

import os
import random

import pytest

from helpers import bag
from ledgerlens.operators import network as nw


def merged_in_order(members: list[tuple[int, int]]) -> list[tuple]:
    user, rows = {address: {address} for _, address in members}, []
    for tx in sorted({tx for tx, _ in members}):
        joined = {id(user[a]): user[a] for t, a in members if t == tx}.values()
        if len(joined) > 1:
            together = set().union(*joined)
            rows.append((tx, len(joined), max(map(len, joined)), len(together)))
            user.update(dict.fromkeys(together, together))
    return rows


def network(seed: int, n: int, n_links: int) -> set[tuple[int, int]]:
    """Random payments that prefer few receivers, plus a hub whose customers pay nobody else."""
    rng = random.Random(seed)
    links = {(rng.randrange(n), int(n * rng.random() ** 3)) for _ in range(n_links)}
    return {(a, b) for a, b in links if a != b} | {(n - 1, n + i) for i in range(40)}


def test_page_rank_solves_its_equation(spark, scratch):
    links = network(3, 60, 240)
    users = range(105)
    out = {u: [b for a, b in links if a == u] for u in users}
    exact = dict.fromkeys(users, 1 / 105)
    for _ in range(400):
        shared = 0.15 / 105 + 0.85 * sum(exact[u] for u in users if not out[u]) / 105
        gained = dict.fromkeys(users, shared)
        for u in users:
            for v in out[u]:
                gained[v] += 0.85 * exact[u] / len(out[u])
        exact = gained
    people = spark.createDataFrame([(u,) for u in users], "user_id long")
    payments = spark.createDataFrame(sorted(links), "src long, dst long")
    found = {row.user_id: row.score for row in nw.page_rank(people, payments, f"{scratch}/rank").collect()}
    assert found.keys() == exact.keys()
    assert sum(found.values()) == pytest.approx(1)
    assert all(found[u] == pytest.approx(exact[u], rel=1e-4) for u in users)
    nobody = nw.page_rank(people.limit(0), payments.limit(0), f"{scratch}/nobody")
    assert nobody.count() == 0


def test_page_rank_computes_each_step_of_a_round_once(spark, scratch, monkeypatch):
    plans, commit = [], nw.RoundStore.commit

    def noted(store, k, rows, *args, **kwargs):
        if k and store.folder.endswith("/scores"):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return commit(store, k, rows, *args, **kwargs)

    monkeypatch.setattr(nw.RoundStore, "commit", noted)
    people = spark.range(4).withColumnRenamed("id", "user_id")
    payments = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (0, 2)], "src long, dst long")
    nw.page_rank(people, payments, f"{scratch}/once")
    assert plans and all(plan.count("Aggregate [") == nw.STEPS_PER_ROUND for plan in plans)


def test_core_numbers_equal_peeling(spark, scratch):
    links = network(4, 60, 300)
    near = {u: {b for a, b in links if a == u} | {a for a, b in links if b == u} for u in range(105)}
    left, cores, k = {u: set(v) for u, v in near.items()}, {}, 0
    while left:
        user = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[user]))
        cores[user] = k
        for other in left.pop(user):
            left[other].discard(user)
    people = spark.createDataFrame([(u,) for u in near], "user_id long")
    payments = spark.createDataFrame(sorted(links), "src long, dst long")
    found = nw.core_numbers(people, payments, f"{scratch}/cores")
    assert bag(found.collect()) == bag([(u, len(near[u]), cores[u]) for u in near])


def test_core_numbers_bring_no_users_to_the_driver_in_a_round(spark, scratch, monkeypatch):
    plans, commit = [], nw.RoundStore.commit

    def noted(store, k, rows, *args, **kwargs):
        if store.folder.endswith("/cores"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return commit(store, k, rows, *args, **kwargs)

    monkeypatch.setattr(nw.RoundStore, "commit", noted)
    people = spark.range(5).withColumnRenamed("id", "user_id")
    payments = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 3)], "src long, dst long")
    found = nw.core_numbers(people, payments, f"{scratch}/cores").collect()
    assert bag(found) == bag([(0, 2, 2), (1, 2, 2), (2, 3, 2), (3, 1, 1), (4, 0, 0)])
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
