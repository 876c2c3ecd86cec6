"""A hot key holding a third of the rows: results equal a plain-Python computation.

The rows are made up for the test: one user ('hot') with a third of all events,
spread over many days with gaps on both sides of the 30-minute session gap.
"""

import datetime as dt
import random
from collections import defaultdict

from tessera.operators import silver
from tessera.operators.sessions import user_sessions

START = dt.datetime(2025, 6, 1)


def _events(n=30_000, seed=11):
    rnd = random.Random(seed)
    rows = []
    t_hot = START
    for i in range(n):
        if i % 3 == 0:
            t_hot += dt.timedelta(seconds=rnd.choice([5, 5, 60, 60, 600, 1799, 1800, 1801, 3600]))
            user, t = "hot", t_hot
        else:
            user = f"u{rnd.randrange(2000)}"
            t = START + dt.timedelta(seconds=rnd.randrange(3 * 86400))
        rows.append((f"e{i}", user, rnd.choice(["view", "click", "purchase"]), str(rnd.randrange(50)), t, t))
    return rows


def _sessions(rows):
    per_user = defaultdict(list)
    for _, user, etype, _, t, _ in rows:
        per_user[user].append((t, etype))
    out = []
    for user, evs in per_user.items():
        evs.sort()
        start = prev = evs[0][0]
        n = views = 0
        for t, etype in evs:
            if (t - prev).total_seconds() > 1800:
                out.append((user, start, prev, n, views))
                start, n, views = t, 0, 0
            n += 1
            views += etype == "view"
            prev = t
        out.append((user, start, prev, n, views))
    return sorted(out)


def test_sessions_with_a_hot_user(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, product_id string, "
                                     "event_timestamp timestamp, ingestion_timestamp timestamp").repartition(16)
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["event_count"], r["page_views"])
                 for r in user_sessions(df).collect())
    want = _sessions(rows)
    assert len([s for s in want if s[0] == "hot"]) > 10
    assert got == want


def test_user_summary_with_a_hot_user(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, product_id string, "
                                     "event_timestamp timestamp, ingestion_timestamp timestamp").repartition(16)
    got = {r["user_id"]: (r["total_events"], r["unique_products_viewed"]) for r in silver.user_behavior(df).collect()}
    counts, products = defaultdict(int), defaultdict(set)
    for _, user, _, product, _, _ in rows:
        counts[user] += 1
        products[user].add(product)
    assert got == {u: (counts[u], len(products[u])) for u in counts}
    assert got["hot"][0] == 10_000
