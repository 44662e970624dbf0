"""Approximate reports stay within their error of the exact values."""

import math
from collections import defaultdict

from shockwatch.plans import catalog


def near_quantile(values, q, value):
    """Whether ``value`` is one of the sorted ``values``, within a hundredth of them of the quantile's rank."""
    ranks = [i for i, v in enumerate(values, 1) if v == value]
    wanted, slack = math.ceil(q * len(values)), 0.01 * len(values)
    return bool(ranks) and ranks[0] - slack <= wanted <= ranks[-1] + slack


def test_percentiles_and_distinct_users(spark, sf001):
    by_user, lags, users, sizes = defaultdict(list), defaultdict(list), defaultdict(set), defaultdict(int)
    readings = catalog.accepted(spark, sf001).selectExpr(
        "userid", "acc", "(unix_micros(broker_ts) - unix_micros(time)) / 1e6D AS lag",
        "unix_micros(time) - pmod(unix_micros(time), 3600000000) AS taken",
        "unix_micros(broker_ts) - pmod(unix_micros(broker_ts), 3600000000) AS arrived")
    for r in readings.collect():
        by_user[r["userid"]].append(r["acc"])
        lags[r["arrived"]].append(r["lag"])
        users[r["taken"]].add(r["userid"])
        sizes[r["taken"]] += 1

    for report, groups, key, quantiles in [
            (catalog.acc_percentiles_by_user, by_user, "userid", {"p01": 0.01, "p50": 0.5, "p99": 0.99}),
            (catalog.delivery_lag_percentiles, lags, "unix_micros(hour)", {"p50": 0.5, "p95": 0.95, "p99": 0.99})]:
        rows = report(spark, sf001).selectExpr(f"{key} AS key", "n", *quantiles).collect()
        assert {r["key"]: r["n"] for r in rows} == {g: len(v) for g, v in groups.items()}
        for r in rows:
            values = sorted(groups[r["key"]])
            assert all(near_quantile(values, q, r[name]) for name, q in quantiles.items())

    hours = catalog.approx_active_users(spark, sf001).selectExpr("unix_micros(hour) AS key", "users_estimate", "readings").collect()
    assert {r["key"]: r["readings"] for r in hours} == sizes
    assert all(abs(r["users_estimate"] - len(users[r["key"]])) <= max(1, 0.05 * len(users[r["key"]])) for r in hours)
