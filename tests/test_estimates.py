"""Test sketches and models against brute-force reference results and held-out data."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendmill.models import status_chain
from spendmill.models.cancellations import score_cancellation_risk
from spendmill.models.contribution import fit_campaign_weights
from spendmill.models.forecast import forecast_week
from spendmill.models.kernels import ridge_weights
from spendmill.models.response import (
    fit_campaign_curves,
    bootstrap_roas_intervals,
    allocate_budget,
)
from spendmill.models.segments import segment_ads
from spendmill.models.status_chain import cancel_odds
from spendmill.operators.kpis import join_daily_totals
from spendmill.queries.orders_sql import ORDER_STATUS_TRANSITIONS_SQL
from spendmill.queries.shared_sql import CAMPAIGN_ROWS, STORED_DAYS
from spendmill.sources.datasets import read_facts
from spendmill.tables import ADS, ORDERS
from tests.builders import ad, day, make_df, order
from tests.compare import assert_rows_equal, connect, rows_of

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "sample"])

TRANSITIONS_SCHEMA = (
    "shop_id bigint, from_status string, to_status string, moves bigint"
)
DAILY_SPEND_SQL = f"""
SELECT shop_id, date, campaign_name, sum(spend_bdt) AS spend, sum(conversations) AS started
FROM {CAMPAIGN_ROWS} GROUP BY ALL
"""


@pytest.fixture
def database(data_dirs, data):
    return connect(data_dirs[data])


def test_intervals_do_not_depend_on_partitioning(spark, data_dirs):
    daily_df = join_daily_totals(*read_facts(spark, data_dirs["awkward"]))
    assert rows_of(bootstrap_roas_intervals(daily_df)) == rows_of(
        bootstrap_roas_intervals(daily_df.repartition(5))
    )


def assert_ridge_optimum(fitted: pd.DataFrame, database) -> None:
    """Assert that residuals sum to 0 and weights satisfy the non-negative ridge KKT conditions."""
    min_days_filter = "count(*) OVER (PARTITION BY shop_id) >= 14"
    daily_kpis = database.sql(f"FROM {STORED_DAYS} QUALIFY {min_days_filter}").df()
    spend = database.sql(DAILY_SPEND_SQL).df()
    assert set(fitted.shop_id) == set(daily_kpis.shop_id) & set(spend.shop_id)
    for shop_id, rows in fitted.sort_values("campaign_name").groupby("shop_id"):
        revenue = (
            daily_kpis[daily_kpis.shop_id == shop_id].set_index("date").revenue_bdt
        )
        spend_pivot = (
            spend[spend.shop_id == shop_id]
            .pivot(index="date", columns="campaign_name")
            .spend
        )
        assert list(spend_pivot.columns) == list(rows.campaign_name)
        matrix = spend_pivot.reindex(revenue.index).fillna(0).to_numpy()
        weights = rows.weight.to_numpy()
        residuals = revenue.to_numpy() - rows.base_bdt.iloc[0] - matrix @ weights
        assert residuals.mean() == pytest.approx(0, abs=1e-4)
        assert weights == pytest.approx(
            (matrix.T @ residuals / 1e6).clip(min=0), abs=1e-5
        )
        assert list(rows.contribution_bdt) == pytest.approx(
            weights * matrix.sum(axis=0)
        )


@pytest.mark.parametrize("data", ["sample"])
def test_multi_block_fit_reaches_ridge_optimum(spark, data_dirs, database, data):
    fitted_df = fit_campaign_weights(
        *read_facts(spark, data_dirs[data]), cells_per_block=500
    )
    assert_ridge_optimum(fitted_df.toArrow().to_pandas(), database)


def generate_heavy_tailed_shop(
    seed: int, campaigns: int, days: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    spend = rng.lognormal(11.5, 2.5, (campaigns, days)) * (
        rng.random((campaigns, days)) < 0.7
    )
    return spend.round(), rng.lognormal(11, 1.5, days).round()


def ridge_objective(
    spend: np.ndarray, revenue: np.ndarray, weights: np.ndarray
) -> float:
    return len(revenue) * np.var(revenue - weights @ spend) + 1e6 * weights @ weights


def min_ridge_objective(spend: np.ndarray, revenue: np.ndarray) -> float:
    """Return the minimum ridge objective, using active-set non-negative least squares.

    The L2 penalty is encoded as extra rows of the design matrix.
    """
    matrix = np.vstack([spend.T - spend.mean(axis=1), 1000 * np.eye(len(spend))])
    scales = np.linalg.norm(matrix, axis=0)
    matrix = matrix / scales
    target = np.append(revenue - revenue.mean(), np.zeros(len(spend)))
    weights, free = np.zeros(len(spend)), np.zeros(len(spend), bool)
    while (
        neg_gradient := np.where(free, 0, (target - matrix @ weights) @ matrix)
    ).max() > 1e-7:
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(spend))
            candidate[free] = np.linalg.lstsq(matrix[:, free], target)[0]
            if (candidate >= 0).all():
                break
            step, blocking_idx = min(
                (weights[n] / (weights[n] - candidate[n]), n)
                for n in np.where(candidate < 0)[0]
            )
            weights, free[blocking_idx] = weights + step * (candidate - weights), False
        weights = candidate
    return ridge_objective(spend, revenue, weights / scales)


@pytest.mark.parametrize(
    ("campaigns", "days"), [(30, 14), (60, 14), (70, 30), (159, 77)]
)
def test_ridge_weights_are_optimal_for_heavy_tailed_shops_with_more_campaigns_than_days(
    campaigns, days
):
    for seed in range(8):
        spend, revenue = generate_heavy_tailed_shop(seed, campaigns, days)
        centred = (spend - spend.mean(axis=1, keepdims=True)) / 1000
        weights = ridge_weights(centred, revenue - revenue.mean()) / 1000
        min_objective = min_ridge_objective(spend, revenue)
        assert weights.min() >= 0
        assert ridge_objective(spend, revenue, weights) == pytest.approx(
            min_objective, rel=1e-6
        )


def test_multi_block_fit_reaches_optimum_for_heavy_tailed_shop(spark):
    spend, revenue = generate_heavy_tailed_shop(1, 30, 14)
    ads = [ad(int(n), spend[c, n], name=f"{c:02}") for c, n in np.ndindex(spend.shape)]
    orders = [order(str(n), n, paid) for n, paid in enumerate(revenue)]
    facts = make_df(spark, ADS, ads), make_df(spark, ORDERS, orders)
    fitted = rows_of(
        fit_campaign_weights(*facts, cells_per_block=100), "campaign_name", "weight"
    )
    actual = ridge_objective(spend, revenue, np.array([weight for _, weight in fitted]))
    assert actual == pytest.approx(min_ridge_objective(spend, revenue), rel=1e-6)


def reference_absorption_probabilities(transitions: list[tuple]) -> list[tuple]:
    """Return the cancellation probability after 2 ** 40 transitions for each shop and status.

    Computed by repeatedly squaring each shop's transition matrix.
    """
    probabilities = []
    for shop_id in {row[0] for row in transitions}:
        statuses = sorted(
            {status for row in transitions if row[0] == shop_id for status in row[1:3]}
        )
        counts = np.zeros((len(statuses), len(statuses)))
        for _, from_status, to_status, count in (
            row[:4] for row in transitions if row[0] == shop_id
        ):
            counts[statuses.index(from_status), statuses.index(to_status)] = count
        out_counts = counts.sum(axis=1)
        cancelled = np.array(["cancelled" in s for s in statuses])
        absorbing = (
            cancelled | np.isin(statuses, ["delivered", "returned"]) | (out_counts == 0)
        )
        matrix = np.where(absorbing[:, None], np.eye(len(statuses)), counts)
        for _ in range(40):
            matrix /= matrix.sum(axis=1, keepdims=True)
            matrix = matrix @ matrix
        probabilities += zip(
            [shop_id] * len(statuses),
            statuses,
            map(int, out_counts),
            map(float, matrix @ cancelled),
        )
    return probabilities


@pytest.mark.parametrize("task_size", [1, 1000])
def test_cancel_odds_handles_cycles_absorbing_states_and_rare_statuses(
    spark, task_size
):
    transitions = [
        *[
            (1, "new", "packed", 10**6),
            (1, "packed", "new", 10**6),
            (1, "new", "cancelled", 1),
        ],
        *[
            (1, "packed", "delivered", 2),
            (1, "delivered", "cancelled", 9),
            (1, "new", "a", 1),
        ],
        *[(1, "a", "b", 5), (1, "b", "a", 5), (2, "new", "delivered", 900)],
        *[(2, "new", "cancelled", 100), (2, "note 0", "note 1", 1)],
        *((2, "new", f"note {n}", 1) for n in range(12)),
        *((2, f"note {n}", ["new", "cancelled", "lost"][n % 3], 1) for n in range(12)),
    ]
    probabilities = rows_of(
        cancel_odds(spark.createDataFrame(transitions, TRANSITIONS_SCHEMA), task_size)
    )
    assert_rows_equal(probabilities, reference_absorption_probabilities(transitions))
    assert {
        row[3] for row in probabilities if row[1] in ("a", "b", "delivered", "lost")
    } == {0}


def test_long_chain_and_nearly_closed_cycle_need_few_elimination_passes(
    spark, monkeypatch
):
    statuses = ["delivered", *map(str, range(1, 5000)), "cancelled"]
    transitions = [
        (1, statuses[n], statuses[n + step], 1)
        for n in range(1, 5000)
        for step in (-1, 1)
    ]
    transitions += [(2, str(n), str((n + 1) % 1500), 10**15) for n in range(1500)]
    transitions += [(2, "7", "cancelled", 1), (2, "900", "returned", 3)]
    eliminate_spy = Mock(wraps=status_chain._eliminate)
    monkeypatch.setattr(status_chain, "_eliminate", eliminate_spy)
    probabilities_df = cancel_odds(
        spark.createDataFrame(transitions, TRANSITIONS_SCHEMA)
    ).filter("moves_out > 0")
    expected = [(1, str(n), n / 5000) for n in range(1, 5000)]
    expected += [(2, str(n), 0.25) for n in range(1500)]
    assert_rows_equal(rows_of(probabilities_df.drop("moves_out")), expected)
    assert eliminate_spy.call_count <= 6


@pytest.mark.parametrize(
    ("rates", "segments"),
    [
        ([0.1] * 9, [0] * 9),
        ([3, 1, 3], [1, 0, 1]),
        ([1] * 300 + [2, 50, 9e3], [0] * 300 + [1, 2, 3]),
    ],
    ids=["all alike", "two kinds", "three among many alike"],
)
def test_segments_ads_with_few_distinct_feature_values(spark, rates, segments):
    common_fields = {"delivery_level": "Ad", "frequency": 1.1}
    indexed_rates = enumerate(rates, start=1)
    rows = [
        ad(1, name=f"{n:03}", ctr_all=rate, impressions=n, **common_fields)
        for n, rate in indexed_rates
    ]
    actual = rows_of(segment_ads(make_df(spark, ADS, rows)), "campaign_name", "segment")
    assert [segment for _, segment in actual] == segments


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_cancellation_risk_has_no_target_leakage(spark, data_dirs):
    _, orders_df = read_facts(spark, data_dirs["awkward"])
    overrides = {
        "order_status": "'Cancelled'",
        "paid_amount_bdt": "due_amount_bdt",
        "due_amount_bdt": "paid_amount_bdt",
    }
    modified_df = orders_df.withColumns(
        {
            col: F.expr(f"if(order_date >= '2024-02-01', {expr}, {col})")
            for col, expr in overrides.items()
        }
    )
    scored_dfs = (
        score_cancellation_risk(df, date(2024, 2, 1)) for df in (orders_df, modified_df)
    )
    assert_rows_equal(
        *(rows_of(scored_df.drop("cancelled")) for scored_df in scored_dfs)
    )


def test_forecast_follows_weekly_seasonality_without_lookahead(spark):
    rows = [order(str(n), n, paid=100 * (1 + n % 7)) for n in range(-27, 1)]
    rows += [order(str(n), n, status="Cancelled", shop_id=2) for n in range(-13, 1)]
    rows += [order("later", 1, paid=10**6)]
    expected = [(1, day(n), 100.0 * (1 + n % 7)) for n in range(1, 8)]
    expected += [(2, day(n), 0.0) for n in range(1, 8)]
    assert_rows_equal(
        rows_of(forecast_week(make_df(spark, ORDERS, rows), day(0))), expected
    )


def test_budget_allocation_is_optimal_without_shift_limit(spark, data_dirs):
    curves_df = fit_campaign_curves(*read_facts(spark, data_dirs["awkward"]), day(0))
    for _, plan in (
        allocate_budget(curves_df, max_shift=np.inf).toPandas().groupby("shop_id")
    ):
        budget = plan.shop_budget_bdt.iloc[0]
        spend = plan.recommended_bdt.to_numpy()
        perturbed_spend = spend * np.random.default_rng(0).lognormal(
            0, 0.2, (500, len(spend))
        )
        perturbed_spend *= budget / perturbed_spend.sum(axis=1, keepdims=True)
        conversations = (perturbed_spend / spend) ** plan.elasticity.iloc[
            0
        ] @ plan.expected_conversations
        assert conversations.max() <= plan.expected_conversations.sum() * (1 + 1e-9)


def test_budget_allocation_matches_known_response_curve(spark):
    spends = {n: 400 + 300 * (n % 5) for n in range(-29, 1)}
    ads = [ad(n, s, round(0.5 * s**0.6, 4), "Weak") for n, s in spends.items()]
    ads += [ad(n, s, round(1.0 * s**0.6, 4), "Strong") for n, s in spends.items()]
    ads += [ad(-20, 500, 400, "Stopped"), ad(31, 500, 400, "Not yet known")]
    orders = [order(str(n), n, paid=10**5) for n in spends]
    curves_df = fit_campaign_curves(
        make_df(spark, ADS, ads), make_df(spark, ORDERS, orders), day(30)
    )
    strong, weak = (
        allocate_budget(curves_df, max_shift=np.inf).orderBy("campaign_name").collect()
    )
    assert (strong.date, strong.shop_budget_bdt) == (day(31), 12_500)
    assert (strong.days_since_spend, strong.is_extrapolated) == (30, True)
    assert strong.elasticity == pytest.approx(0.6, abs=1e-4)
    assert strong.recommended_bdt / weak.recommended_bdt == pytest.approx(
        2**2.5, rel=0.15
    )


@pytest.mark.parametrize("data", ["sample"])
def test_campaign_curves_outperform_recent_mean_on_held_out_days(
    spark, data_dirs, database, data
):
    ads_df, orders_df = read_facts(spark, data_dirs[data])
    curves = (
        fit_campaign_curves(ads_df, orders_df, date(2024, 2, 22))
        .drop("date")
        .toPandas()
    )
    daily_spend = database.sql(DAILY_SPEND_SQL).df().query("spend > 0")
    recent = daily_spend.query("'2024-02-16' <= date <= '2024-02-22'")
    means = recent.groupby(["shop_id", "campaign_name"]).agg(naive=("started", "mean"))
    holdout = (
        daily_spend.query("date > '2024-02-22'")
        .merge(curves)
        .merge(means.reset_index())
    )
    predicted = holdout.efficiency * holdout.spend**holdout.elasticity
    assert (predicted - holdout.started).abs().sum() < (
        holdout.naive - holdout.started
    ).abs().sum()
