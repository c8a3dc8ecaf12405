"""Sessions, purchase credit, click peaks and item pairs against plain loops over made-up rows."""

from __future__ import annotations

import random
from bisect import bisect_right
from itertools import combinations

from visitlens.operators.audience import click_rate_peaks
from visitlens.operators.baskets import items_bought_together
from visitlens.operators.journeys import purchase_attribution, visit_sessions

VISITS = "uid string, timestamp long, domain string"
MINUTE = 60_000


def _visits(seed: int) -> list[tuple[str, int, str]]:
    """Made-up visits: one user with most of them, ties, and pauses of exactly half an hour."""
    rng = random.Random(seed)
    rows = [(rng.choice("aaab"), rng.randrange(0, 2000) * 5 * MINUTE + rng.choice([0, 0, 1]), rng.choice("xyz")) for _ in range(600)]
    return rows + rows[:50] + [("c", 0, "x"), ("c", 30 * MINUTE, "y"), ("c", 60 * MINUTE + 1, "x")]


def test_sessions_match_a_plain_loop(spark):
    rows = _visits(1)
    expected = []
    for uid in "abc":
        own, session = sorted((t, d) for u, t, d in rows if u == uid), []
        for t, d in [*own, (10**12, "")]:
            if session and t - session[-1][0] > 30 * MINUTE:
                expected.append((uid, session[0][0], session[-1][0], len(session), len({x[1] for x in session}), session[0][1]))
                session = []
            session.append((t, d))
    got = visit_sessions(spark.createDataFrame(rows, VISITS)).select("uid", "start_ts", "end_ts", "visits", "domains", "entry_domain")
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert ("c", 0, 30 * MINUTE, 2, 2, "x") in expected


def test_a_heavy_user_is_summed_up_before_any_sort(spark):
    """A million visits of one user become one row for each half hour and domain before they are put in order."""
    visits = spark.range(1_000_000).selectExpr("'crawler' AS uid", "id * 10 AS timestamp", "concat('d', id % 3) AS domain")
    (row,) = visit_sessions(visits).collect()
    assert (row["visits"], row["domains"], row["start_ts"], row["end_ts"]) == (1_000_000, 3, 0, 9_999_990)
    (credit,) = purchase_attribution(visits, visits.where("timestamp = 5000000").selectExpr("uid", "timestamp", "7L AS item_price")).collect()
    assert tuple(credit) == ("d2", 1, 1, 7)


def test_sessions_go_on_from_block_to_block(spark):
    """Made-up visits: a day without a pause, repeated rows, one session on either side of midnight, rows without user or time."""
    day = 24 * 60 * MINUTE
    rows = [("long", k * 30 * MINUTE, "xyz"[k % 3]) for k in range(48)] + [("late", day - 1, "b"), ("late", day - 1, "a"), ("late", day + 30 * MINUTE, "a")]
    rows += [("early", -1, "n"), ("early", 0, "m"), ("early", 0, "m"), (None, 5, "x"), ("none", None, "x"), ("blank", 7, None)]
    got = visit_sessions(spark.createDataFrame(rows, VISITS))
    assert {tuple(r) for r in got.collect()} == {
        ("long", 0, 47 * 30 * MINUTE, 48, 3, "x"), ("late", day - 1, day - 1, 2, 2, "a"), ("late", day + 30 * MINUTE, day + 30 * MINUTE, 1, 1, "a"),
        ("early", -1, 0, 3, 2, "n"), ("blank", 7, 7, 1, 1, None),
    }


def test_complete_sessions_are_not_shuffled_again(spark):
    plan = visit_sessions(spark.createDataFrame(_visits(6), VISITS))._jdf.queryExecution().executedPlan().toString()
    complete = [line for line in plan.splitlines() if line.startswith("   :")]  # the first part of the union
    assert complete and not any("Exchange" in line for line in complete)


def test_purchases_go_to_the_last_visited_domain(spark):
    visits = _visits(2)
    rng = random.Random(3)
    bought = [(rng.choice("abz"), rng.randrange(-5, 2000) * 5 * MINUTE, rng.choice([None, 5, 7])) for _ in range(300)]
    expected: dict = {}
    for uid, t, price in bought:
        own = sorted((ts, d) for u, ts, d in visits if u == uid)
        at = bisect_right(own, (t, "~")) - 1
        domain = min(d for ts, d in own if ts == own[at][0]) if at >= 0 else None
        n, who, sums = expected.setdefault(domain, (0, set(), []))
        expected[domain] = (n + 1, who | {uid}, sums + [price] * (price is not None))
    got = purchase_attribution(spark.createDataFrame(visits, VISITS), spark.createDataFrame(bought, "uid string, timestamp long, item_price long"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {d: (n, len(who), sum(sums) if sums else None) for d, (n, who, sums) in expected.items()}


def test_click_peaks_match_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(3), rng.randrange(0, 90) * 1000 + 59 * MINUTE) for _ in range(300)]
    expected = set()
    for uid in range(3):
        times = sorted(t for u, t in rows if u == uid)
        rates = [(sum(t <= x < t + MINUTE for x in times), -t) for t in times]
        expected.add((uid, len(times), max(rates)[0], -max(rates)[1]))
    assert {tuple(r) for r in click_rate_peaks(spark.createDataFrame(rows, "uid long, ms long")).collect()} == expected


def test_item_pairs_of_heavy_users_are_dealt_into_blocks(spark):
    rng = random.Random(5)
    rows = [(uid, f"item{rng.randrange(60)}") for uid, n in (("heavy", 400), ("u1", 12), ("u2", 9), ("u3", 1)) for _ in range(n)]
    baskets: dict = {}
    for uid, item in rows:
        baskets.setdefault(uid, set()).add(item)
    both: dict = {}
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            both[pair] = both.get(pair, 0) + 1
    buyers = {i: sum(i in b for b in baskets.values()) for i in {x[1] for x in rows}}
    expected = {(a, b, buyers[a], buyers[b], n, n * 4 / (buyers[a] * buyers[b])) for (a, b), n in both.items()}
    purchases = spark.createDataFrame(rows, "uid string, item_id string")
    for block_items in (7, 500):
        assert {tuple(r) for r in items_bought_together(purchases, block_items).collect()} == expected
