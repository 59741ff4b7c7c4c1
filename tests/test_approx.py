"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from clickpath.operators import approx
from clickpath.plans import clicks
from clickpath.sources.tables import page_events


def _exact_durations(spark, data_dir, plan_fn, by=("category",)):
    facts = clicks.durations(plan_fn(page_events(spark, data_dir)), by)
    return facts, facts.collect()


def test_quantiles_within_rank_error(spark, odd_dir):
    facts, rows = _exact_durations(spark, odd_dir, clicks.gap_session_plan)
    per = defaultdict(list)
    for r in rows:
        if r["duration"] > 0:
            per[r["category"]].append(r["duration"])
    got = {r["category"]: r for r in approx.approx_quantiles(facts).collect()}
    med = {r["category"]: r["median"] for r in approx.approx_median(facts).collect()}
    assert set(got) == set(per) == set(med)
    for cat, ds in per.items():
        ds.sort()
        n = len(ds)
        for q, v in ((0.5, got[cat]["p50"]), (0.9, got[cat]["p90"]), (0.99, got[cat]["p99"]), (0.5, med[cat])):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks, f"{v} is not a duration of {cat}"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
        assert got[cat]["p50"] <= got[cat]["p90"] <= got[cat]["p99"]


def test_distinct_users_within_five_percent(spark, odd_dir):
    ev = page_events(spark, odd_dir)
    exact = defaultdict(set)
    for r in ev.select("category", "user_id").collect():
        if r["category"] is not None and r["user_id"] is not None:
            exact[r["category"]].add(r["user_id"])
    got = {r["category"]: r["users"] for r in approx.approx_distinct_users(ev).collect()}
    assert set(got) == {c for c in exact} | {c for c in got if c not in exact and got[c] == 0}
    for cat, users in exact.items():
        assert abs(got[cat] - len(users)) <= 0.05 * len(users)


def test_band_counts_within_five_percent(spark, odd_dir):
    facts, rows = _exact_durations(spark, odd_dir, clicks.gap_session_plan)
    exact = defaultdict(lambda: {"less_min": set(), "min_max": set(), "grtr_max": set()})
    for r in rows:
        d = r["duration"]
        band = "less_min" if d < 60 else "min_max" if d < 300 else "grtr_max"
        exact[r["category"]][band].add(r["user_id"])
    got = {r["category"]: r for r in approx.approx_user_counts_by_band(facts).collect()}
    assert set(got) == set(exact)
    for cat, bands in exact.items():
        for band, users in bands.items():
            n = len(users)
            assert (got[cat][band] == 0) if n == 0 else abs(got[cat][band] - n) <= 0.05 * n


def test_heavy_products_bounds(spark, odd_dir):
    facts, rows = _exact_durations(spark, odd_dir, clicks.product_session_plan, ("category", "product"))
    totals = defaultdict(float)
    cat_total = defaultdict(float)
    for r in rows:
        totals[(r["category"], r["product"])] += r["duration"]
        cat_total[r["category"]] += r["duration"]
    got = {(r["category"], r["product"]): r["total_seconds"] for r in approx.heavy_items(facts).collect()}
    assert got == {key: t for key, t in totals.items() if cat_total[key[0]] > 0 and t >= 0.01 * cat_total[key[0]]}
