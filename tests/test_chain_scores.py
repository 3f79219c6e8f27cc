"""The scores of seasonal models under target chains, against the same steps worked out series by series in NumPy."""

import datetime as dt
import itertools

import numpy as np
import pytest

from demandkit.plans import forecast
from demandkit.plans.common import dense_daily

STEPS = {
    "log_scale_logtrend": ["log", "scale", "logtrend"], "lintrend_log_scale": ["lintrend", "log", "scale"],
    "log_scale_lintrend": ["log", "scale", "lintrend"], "log_scale": ["log", "scale"],
}


def fitted(step, y, days, train):
    """The step applied to ``y``, and its inverse as a function of (values, positions)."""
    known = train & ~np.isnan(y)
    if step == "log":
        return np.log10(np.where(y > -1, y + 1, np.nan)), lambda z, at: 10**z - 1
    if step == "scale":
        mean, sd = y[known].mean(), y[known].std() or 1.0
        return (y - mean) / sd, lambda z, at: z * sd + mean
    t = days.astype(float) if step == "lintrend" else np.log1p(np.maximum(days - days[known].min(), 0) * 86400.0)
    slope, base = np.polyfit(t[known] - t[known].mean(), y[known], 1) if known.sum() > 1 else (0.0, y[known].mean())
    trend = slope * (t - t[known].mean()) + base
    return y - trend, lambda z, at: z + trend[at]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_scores_match_series_by_series(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [r for r in dense_daily(spark, folder).orderBy("item_id", "service_date").collect() if r["service_date"] < dt.date(2026, 6, 1)]
    cut = max(r["service_date"] for r in rows) - dt.timedelta(days=90)
    undefined, found, actual = dict.fromkeys(STEPS, 0), {}, {}
    for item, group in itertools.groupby(rows, lambda r: r["item_id"]):
        group = list(group)
        dates, qty = [r["service_date"] for r in group], np.array([float(r["qty"]) for r in group])
        days, train, at = np.array([d.toordinal() for d in dates]), np.array([d <= cut for d in dates]), {d: i for i, d in enumerate(dates)}
        for chain, steps in STEPS.items():
            y, undo = qty, []
            for step in steps if train.any() else []:
                y, back = fitted(step, y, days, train)
                undo.append(back)
            undefined[chain] += int(np.isnan(y[train]).sum())
            for i in np.flatnonzero(~train):
                actual[item, i] = qty[i]

                def known(day):
                    j = at.get(day)
                    return np.nan if j is None or not train[j] else y[j]

                week, two = known(dates[i] - dt.timedelta(days=364)), known(dates[i] - dt.timedelta(days=728))
                both = [v for v in (week, two) if not np.isnan(v)]
                values = {"same_weekday": week, "same_date": known(dates[i].replace(year=dates[i].year - 1)), "two_year_mean": np.mean(both) if both else np.nan}
                for model, z in values.items():
                    for back in reversed(undo):
                        z = back(z, i)
                    found[model, chain, item, i] = z
    pairs = [(m, c) for m in ("same_weekday", "same_date", "two_year_mean") for c in STEPS]
    shared = [k for k in actual if not any(np.isnan(found[m, c, *k]) for m, c in pairs)]
    total = sum(actual[k] for k in shared)
    scores = {(r["model"], r["chain"]): r for r in forecast.score_models_and_chains(spark, folder).collect()}
    assert set(scores) == set(pairs)
    for m, c in pairs:
        r, errors = scores[m, c], [found[m, c, *k] - actual[k] for k in shared]
        assert (r["undefined_rows"], r["lost_rows"], r["n_rows"]) == (undefined[c], sum(np.isnan(found[m, c, *k]) for k in actual), len(shared))
        if total:
            assert r["wape"] == pytest.approx(np.abs(errors).sum() / total, rel=1e-5)
            assert r["bias"] == pytest.approx(sum(errors) / total, rel=1e-5, abs=1e-7)
        else:
            assert r["wape"] is None and r["bias"] is None
