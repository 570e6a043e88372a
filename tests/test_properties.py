"""Property tests: random small raw tables through the fact build and the
monthly totals, against a direct Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arrivals_mart import schemas
from arrivals_mart.operators import facts
from arrivals_mart.plans import monthly

# States made up for the test, one name with a trailing space.
STATES = [("Florida", "FL"), ("New York", "NY"), ("New York ", "NY"), ("Hawaii", "HI")]
EPOCH = dt.date(1960, 1, 1)

nan = float("nan")


def maybe_num(values):
    return st.sampled_from(values)


record = st.tuples(
    maybe_num([2016.0, None]),
    maybe_num([1.0, 4.0, 12.0, None]),
    st.sampled_from(["FL", "NY", "HI", "fl", " NY", "XX", None]),
    maybe_num([1.0, 2.0, None, nan]),
    maybe_num([20454.0, 20545.0, None, nan]),
    maybe_num([20460.0, 20540.0, None, nan]),
    maybe_num([-1.0, 0.0, 35.0, 120.0, None]),
    maybe_num([1.0, 2.0, 3.0, 4.0, None]),
    st.sampled_from(["F", "M", "f", None]),
)


def _int(x):
    return None if x is None or math.isnan(x) else int(x)


def _date(x):
    n = _int(x)
    return None if n is None else EPOCH + dt.timedelta(days=n)


def brute_force_fact(rows):
    codes = {c for _, c in STATES}
    kept = {r for r in rows if r[2] is not None and r[3] == 1.0 and r[2] in codes}

    def key(r):
        # Merge as Spark does: NaN equals NaN.
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    merged = {key(r): r for r in kept}.values()
    out = []
    for yr, mon, addr, _, arr, dep, age, visa, gender in merged:
        a, d = _date(arr), _date(dep)
        label = {1.0: "Business", 2.0: "Pleasure"}.get(visa, "Student")
        out.append((_int(yr), _int(mon), addr, a, d, _int(age), label, gender, (d - a).days if a and d else None))
    return out


def _raw_df(spark, rows):
    names = ["i94yr", "i94mon", "i94addr", "i94mode", "arrdate", "depdate", "i94bir", "i94visa", "gender"]
    full = [tuple(dict(zip(names, r)).get(f.name) for f in schemas.RAW_ARRIVALS.fields) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_ARRIVALS)


def _states_df(spark):
    return spark.createDataFrame([(n, c, 1, 1, 2, 0) for n, c in STATES], schemas.STATES)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=0, max_size=25).map(lambda rs: rs + rs[: len(rs) // 3]))
def test_fact_and_monthly_match_brute_force(spark, rows):
    raw = _raw_df(spark, rows).repartition(3)
    fact = facts.build_arrivals_fact(raw, _states_df(spark))
    got = fact.drop("person_id").collect()
    expected = brute_force_fact(rows)
    assert Counter(map(tuple, got)) == Counter(expected)
    months = {(r.state, r.arrival_year, r.arrival_month): r.arrivals for r in monthly.monthly_arrivals(fact).collect()}
    assert months == dict(Counter((r[2], r[0], r[1]) for r in expected))
    assert sum(months.values()) == len(expected)


def brute_force_reasons(rows):
    codes = {c for _, c in STATES}
    out = Counter()
    for r in rows:
        addr, mode = r[2], r[3]
        if addr is None:
            out["no_destination"] += 1
        elif mode is None or mode != 1.0:
            out["not_air"] += 1
        elif addr not in codes:
            out["unknown_state"] += 1
        else:
            out["accepted"] += 1
    return dict(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=25).map(lambda rs: rs + rs[: len(rs) // 2]))
def test_record_reports_match_brute_force(spark, rows):
    from arrivals_mart.plans import records

    raw = _raw_df(spark, rows).repartition(2)
    states = _states_df(spark)
    reasons = {r.reason: r.rows for r in records.rejection_counts(records.classify_records(raw, states)).collect()}
    assert reasons == brute_force_reasons(rows)
    collapse = {r.state: (r.raw_records, r.fact_rows, r.merged) for r in
                records.duplicate_collapse_report(raw, states).collect()}
    fact = brute_force_fact(rows)
    accepted = Counter(r[2] for r in rows if r[2] is not None and r[3] == 1.0 and r[2] in {c for _, c in STATES})
    expected = {s: (n, sum(1 for f in fact if f[2] == s), n - sum(1 for f in fact if f[2] == s))
                for s, n in accepted.items()}
    assert collapse == expected
