"""Accuracy checks for approximate and ML queries, against exact results or a baseline on holdout data.

Each check takes the query result and the data directory, asserts its accuracy thresholds, and returns its metrics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support.compare import run_reference_sql

_HOLDOUT_CUTOFF = "2023-07-01"


def approx_rolling_reach(result: pd.DataFrame, data_dir: str) -> dict:
    exact = run_reference_sql(
        """SELECT end_day, count(*) AS n, count(DISTINCT person) AS phones,
            count(DISTINCT nombre_del_cliente_referidor) AS referrers
        FROM (SELECT DISTINCT created::DATE AS end_day FROM sheet) JOIN sheet
            ON created::DATE BETWEEN end_day - 29 AND end_day GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    result = result.sort_values("end_day")
    assert list(zip(result.end_day, result.n_rows)) == list(
        zip(exact.end_day.dt.date, exact.n)
    )
    exact_counts = exact[["phones", "referrers"]].to_numpy()
    error = abs(result[["approx_phones", "approx_referrers"]].to_numpy() - exact_counts)
    assert (error <= np.maximum(0.05 * exact_counts, 2)).all()
    return {"worst relative error": (error / np.maximum(exact_counts, 1)).max()}


def approx_top_referrers(result: pd.DataFrame, data_dir: str) -> dict:
    exact = run_reference_sql(
        "SELECT nombre_del_cliente_referidor AS name FROM sheet", data_dir
    ).name.value_counts()
    total = exact.sum()
    estimates = result.set_index("nombre_del_cliente_referidor").approx_cuenta
    assert estimates.index.is_unique and (result.n_total == total).all()
    assert (
        set(exact[exact >= total / 2000].index)
        <= set(estimates.index)
        <= set(exact[exact >= total / 4000].index)
    )
    max_error = (estimates - exact[estimates.index]).abs().max()
    assert max_error <= total / 4000
    return {"worst error": max_error, "allowed": total / 4000}


def approx_signup_delay_quantiles(result: pd.DataFrame, data_dir: str) -> dict:
    exact = run_reference_sql(
        """SELECT date_trunc('month', created) AS month,
            list_sort(list(date_sub('second', created, started_at))) AS delays
        FROM records JOIN subscriptions USING (suscripcion_id)
        WHERE started_at >= created GROUP BY ALL ORDER BY month""",
        data_dir,
    )
    rows = result.sort_values("created_month").itertuples(index=False)
    for (month, count, *estimates), expected in zip(
        rows, exact.itertuples(), strict=True
    ):
        assert (month, count, estimates) == (
            expected.month.date(),
            len(expected.delays),
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(expected.delays == estimate) + 1
            assert abs(ranks - quantile * count).min() <= 0.005 * count + 1
    return {"months": len(result)}


def install_propensity(result: pd.DataFrame, data_dir: str) -> dict:
    holdout = _build_holdout_frame(
        "(instal_valid IS NOT DISTINCT FROM 'si')::INT", "mean", result, data_dir
    )
    assert (holdout.is_valid == holdout.label).all() and holdout.probability.between(
        0, 1
    ).all()

    def compute_roc_auc(scores: pd.Series) -> float:
        n_positives = holdout.label.sum()
        return (scores.rank()[holdout.is_valid].mean() - (n_positives + 1) / 2) / (
            len(scores) - n_positives
        )

    metrics = {
        "model": compute_roc_auc(holdout.probability),
        "baseline": compute_roc_auc(holdout.baseline),
    }
    assert metrics["model"] > metrics["baseline"]
    return metrics


def install_delay_estimate(result: pd.DataFrame, data_dir: str) -> dict:
    holdout = _build_holdout_frame(
        "installed::DATE - created::DATE", "median", result, data_dir
    )
    assert (
        holdout.actual_days == holdout.label
    ).all() and holdout.predicted_days.between(0, 1e7).all()
    mae = (
        holdout[["predicted_days", "baseline"]].sub(holdout.label, axis=0).abs().mean()
    )
    assert mae.predicted_days < mae.baseline
    return mae.to_dict()


def referral_volume_forecast(result: pd.DataFrame, data_dir: str) -> dict:
    referrals = run_reference_sql(
        "SELECT canal, created::DATE - DATE '2023-10-01' AS day FROM records", data_dir
    ).dropna()
    counts = pd.crosstab(referrals.canal, referrals.day).reindex(
        columns=range(-28, 28), fill_value=0
    )
    counts = counts.loc[sorted(set(referrals.canal[referrals.day < 0]))].to_numpy()
    actual = counts[:, 28:].ravel()
    baseline = counts[:, :28].mean(axis=1).repeat(28)
    result = result.sort_values(["canal", "forecast_day"])
    assert (
        result.n_actual.tolist() == actual.tolist()
        and result.n_forecast.between(0, 1e12).all()
    )
    errors = {
        "model": abs(result.n_forecast - actual).sum(),
        "baseline": abs(baseline - actual).sum(),
    }
    assert (
        errors["model"] <= (0.9 if actual.sum() >= 5_000 else 1.1) * errors["baseline"]
    )
    return errors


def referrer_segments(result: pd.DataFrame, data_dir: str) -> dict:
    exact = run_reference_sql(
        """SELECT codigo_referidos, count(*), avg((instal_valid IS NOT DISTINCT FROM 'si')::INT),
            max(max(created::DATE)) OVER () - max(created::DATE)
        FROM records WHERE codigo_referidos IS NOT NULL AND created IS NOT NULL GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    np.testing.assert_allclose(
        result.sort_values("codigo_referidos").drop(columns="segment"), exact
    )
    features = result[["valid_share", "days_idle"]].assign(
        volume=np.log(result.n_referrals)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    metrics = {
        "nearest to own": (squared_distances.argmin(axis=1) == result.segment).mean(),
        "unexplained": squared_distances[range(len(result)), result.segment].sum()
        / (features**2).sum().sum(),
    }
    assert (
        list(centroids.index) == list(range(5))
        and metrics["nearest to own"] >= 0.95
        and metrics["unexplained"] <= 0.4
    )
    return metrics


CHECKS = {
    check.__name__: check
    for check in (
        approx_rolling_reach,
        approx_top_referrers,
        approx_signup_delay_quantiles,
        install_propensity,
        install_delay_estimate,
        referral_volume_forecast,
        referrer_segments,
    )
}


def _build_holdout_frame(
    label_expr: str, agg_func: str, result: pd.DataFrame, data_dir: str
) -> pd.DataFrame:
    """Join the scored referrals to their true labels and a baseline: training labels aggregated by site state."""
    referrals = run_reference_sql(
        f"""SELECT referral_id, coalesce('=' || state_stepper, '') AS state, created < '{_HOLDOUT_CUTOFF}' AS is_past,
            {label_expr} AS label FROM records WHERE created IS NOT NULL AND label >= 0""",
        data_dir,
    )
    train = referrals[referrals.is_past]
    holdout = referrals[~referrals.is_past]
    baseline = holdout.state.map(train.groupby("state").label.agg(agg_func)).fillna(
        train.label.agg(agg_func)
    )
    assert sorted(result.referral_id) == sorted(holdout.referral_id)
    return holdout.assign(baseline=baseline).merge(result, on="referral_id")
