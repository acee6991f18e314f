"""Models are evaluated on held-out data and must avoid target leakage and handle edge cases."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendloom import jobs
from spendloom.models.forecast import forecast_market_spend, recency_weights
from spendloom.models.recommendations import PRIOR_SUPPLIERS, recommend_suppliers
from spendloom.sources.readers import read_sources
from spendloom.sources.workspace import materialize_with_metrics
from spendloom.specifications import load_specification
from tests.support import (
    alias,
    assert_matches_sql,
    make_df,
    make_invoice,
    query_duckdb,
    rows,
)

NEW_BIDS_SQL = """
    SELECT projectid, orig_supplier_name, max(award_status)::INTEGER AS awarded
    FROM s2c_detail
    WHERE projectid IS NOT NULL AND orig_supplier_name IS NOT NULL AND award_status IN (0, 1)
    GROUP BY 1, 2
    QUALIFY min(min(loaded_at)) OVER (PARTITION BY projectid) >= '2023-01-01'"""

PROJECT_SAVINGS_RATES_SQL = """
    SELECT projectid, max(project_savings_usd)::DOUBLE / max(addressable_spend_usd)::DOUBLE AS actual_rate,
        min(s.loaded_at) < '2023-01-01' AS is_old
    FROM s2c_summary s JOIN s2c_detail USING (projectid)
    GROUP BY projectid
    HAVING max(addressable_spend_usd) > 0 AND abs(actual_rate) <= 1"""

SUPPLIER_FEATURES_SQL = f"""
    SELECT supplier_name, count(*) AS line_count, count(DISTINCT client_id) AS client_count,
        count(DISTINCT location_country) AS country_count, sum(if(amount > 0, amount, 0))::DOUBLE AS gross_spend
    FROM ({load_specification("checked_lines")})
    WHERE supplier_name IS NOT NULL
    GROUP BY ALL"""


def test_award_probabilities_meet_auc_threshold_and_are_calibrated(spark, warehouse):
    predicted = jobs.award_prediction(spark, warehouse)
    assert_matches_sql(predicted.drop("award_probability"), warehouse, NEW_BIDS_SQL)
    awarded, probability = np.array(rows(predicted, "awarded", "award_probability")).T
    area_under_curve = (
        np.sign(probability[awarded == 1, None] - probability[awarded == 0]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.75
    assert probability.mean() == pytest.approx(awarded.mean(), abs=0.05)


def test_award_probabilities_do_not_leak_new_project_outcomes(spark, sources):
    def predict(new_winner):
        projects = [
            ("2021-01-01", "A", "AB"),
            ("2022-01-01", "A", "ABC"),
            ("2023-01-01", new_winner, "ABZ"),
        ]
        bids = [
            {
                "projectid": day,
                "orig_supplier_name": name,
                "award_status": int(name == winner),
                "loaded_at": day,
            }
            for day, winner, bidders in projects
            for name in bidders
        ]
        return rows(
            jobs.award_prediction(spark, sources(s2c_detail=bids)),
            "orig_supplier_name",
            "award_probability",
        )

    first = predict("A")
    assert [name for name, probability in first if 0 < probability < 1] == [
        "A",
        "B",
        "Z",
    ]
    assert dict(predict("Z")) == pytest.approx(dict(first))


def test_award_prediction_works_after_write_with_observed_metrics(spark, sources):
    materialize_with_metrics(spark.range(1), rows=F.count("*"))
    bids = [
        {
            "projectid": day,
            "orig_supplier_name": name,
            "award_status": won,
            "incumbent_status": won,
            "loaded_at": day,
        }
        for day in ("2021-01-01", "2022-01-01", "2023-01-01")
        for name, won in (("A", 1), ("B", 0))
    ]
    probabilities = dict(
        rows(
            jobs.award_prediction(spark, sources(s2c_detail=bids)),
            "awarded",
            "award_probability",
        )
    )
    assert 0 < probabilities[0] < 0.5 < probabilities[1] < 1


def test_savings_predictions_beat_median_baseline_without_target_leakage(
    spark, warehouse
):
    predicted = jobs.savings_rate_prediction(spark, warehouse)
    new_projects_sql = f"SELECT projectid, actual_rate FROM ({PROJECT_SAVINGS_RATES_SQL}) WHERE NOT is_old"
    assert_matches_sql(predicted.drop("predicted_rate"), warehouse, new_projects_sql)
    ((median,),) = rows(
        query_duckdb(
            warehouse,
            f"SELECT median(actual_rate) FROM ({PROJECT_SAVINGS_RATES_SQL}) WHERE is_old",
        )
    )
    actual_rates, predicted_rates = np.array(
        rows(predicted, "actual_rate", "predicted_rate")
    ).T
    assert (
        np.abs(actual_rates - predicted_rates).mean()
        <= 0.75 * np.abs(actual_rates - median).mean()
    )

    before = dict(rows(predicted, "projectid", "predicted_rate"))
    tables = read_sources(spark, warehouse)
    masked_savings = F.when(F.col("projectid").isin(list(before)), 0).otherwise(
        F.col("project_savings_usd")
    )
    tables["s2c_detail"] = tables["s2c_detail"].withColumn(
        "project_savings_usd", masked_savings
    )
    after = dict(
        rows(jobs.savings_rate_prediction(spark, tables), "projectid", "predicted_rate")
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_predicted_categories_match_invoiced_categories(spark, warehouse):
    predicted = rows(jobs.supplier_category_prediction(spark, warehouse))
    is_correct = [
        prediction == invoiced for _, prediction, invoiced in predicted if invoiced
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.6


def test_every_unclassified_name_gets_a_known_category(spark, sources):
    master = {
        "A Valves": "Parts",
        "B Pumps": "Parts",
        "C Haulage": "Freight",
        "D Haulage": " ",
        "E": "UNAVAILABLE",
    }
    folder = sources(
        supplier_master=[
            {"supplier_name_normalized": name, "category": category}
            for name, category in master.items()
        ],
        po_lines=[
            {"supplier_name_original": name}
            for name in ("A Valves", "D Haulage", "X HAUL.", "", "", None)
        ],
        spend_raw=[
            make_invoice("D Haulage", 1, category_l2_2022=category)
            for category in ("", "", "Parts", "Freight")
        ],
    )
    expected = [
        ("", "Parts", None),
        ("D Haulage", "Freight", "Freight"),
        ("X HAUL.", "Freight", None),
    ]
    assert rows(jobs.supplier_category_prediction(spark, folder)) == expected


def test_alias_suggestions_match_held_out_aliases(spark, warehouse):
    accuracy_sql = f"""
        WITH aliases AS ({load_specification("usable_aliases")}),
        candidates AS (
            SELECT org_name FROM aliases WHERE loaded_at < '2023-01-01'
            UNION SELECT supplier_name_normalized FROM supplier_master
        )
        SELECT coalesce(bool_or(org_name = suggested_name), false)
        FROM suggested JOIN aliases USING (org_name_variation) SEMI JOIN candidates USING (org_name)
        GROUP BY org_name_variation"""
    is_correct = rows(
        query_duckdb(
            warehouse, accuracy_sql, suggested=jobs.alias_suggestions(spark, warehouse)
        )
    )
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.8


def test_alias_suggestions_work_after_write_with_observed_metrics(spark, sources):
    materialize_with_metrics(spark.range(1), rows=F.count("*"))
    # Synthetic names with deliberate typos. One positive and one negative training match force a model fit.
    training_aliases = [
        alias("BOLT WORKS", "Bolt Works"),
        alias("Bolt Worms", "Cog Supply"),
    ]
    folder = sources(
        supplier_aliases=[
            *training_aliases,
            alias("COG SUPPLY", "Cog Supply", loaded_at="2023-06-01"),
        ]
    )
    ((variant, name, confidence),) = rows(jobs.alias_suggestions(spark, folder))
    assert (variant, name) == ("COG SUPPLY", "Cog Supply") and 0.5 < confidence < 1


def test_alias_suggestions_do_not_leak_held_out_aliases(spark, sources):
    # Synthetic names, one with a deliberate typo.
    variants = "ACME INC", "Blot Works", "Secret Name", "", "BW"
    held_out = [
        alias(variant, "Secret Name", loaded_at="2023-06-01") for variant in variants
    ]
    master = [{"supplier_name_normalized": name} for name in ("Acme Co", "Acme Inc.")]
    folder = sources(
        supplier_aliases=[alias("BW", "Bolt Works"), alias(None, "X"), *held_out],
        supplier_master=master,
    )
    suggested = rows(jobs.alias_suggestions(spark, folder))
    expected = [
        ("", None),
        ("ACME INC", "Acme Inc."),
        ("Blot Works", "Bolt Works"),
        ("Secret Name", None),
    ]
    assert [row[:2] for row in suggested] == expected
    assert all(
        confidence is None if name is None else 0 <= confidence <= 1
        for _, name, confidence in suggested
    )


def test_segments_are_compact(spark, warehouse):
    segmented = jobs.supplier_segments(spark, warehouse)
    assert_matches_sql(segmented.drop("segment"), warehouse, SUPPLIER_FEATURES_SQL)
    data = np.array([row[1:] for row in rows(segmented)])
    log_features = np.log1p(data[:, :4])
    labels = data[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_six_distinct_points_yield_six_segments(spark, sources):
    amounts = [None, -5, 1, 2, 3, 4, 10**9]
    folder = sources(
        spend_raw=[
            make_invoice(f"s{index}", amount) for index, amount in enumerate(amounts)
        ]
    )
    assert [row[-1] for row in rows(jobs.supplier_segments(spark, folder))] == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
    ]


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    pairs_sql = "SELECT DISTINCT customer_party_id, normalized_supplier_name, invoice_date < '2023-01-01' FROM spend_raw"
    train = defaultdict(set)
    held_out = defaultdict(set)
    for client, supplier, is_training in (
        row for row in rows(query_duckdb(folder, pairs_sql)) if None not in row
    ):
        (train if is_training else held_out)[client].add(supplier)
    buyer_counts = Counter(
        supplier for suppliers in train.values() for supplier in suppliers
    )
    popular = sorted(
        buyer_counts, key=lambda supplier: (-buyer_counts[supplier], supplier)
    )
    baseline = sum(
        len(held_out[client] & set([s for s in popular if s not in train[client]][:10]))
        for client in train
    )

    recommended = rows(jobs.supplier_recommendations(spark, folder))
    assert [row[:2] for row in recommended] == [
        (client, rank) for client in sorted(train) for rank in range(1, 11)
    ]
    assert not any(supplier in train[client] for client, _, supplier, _ in recommended)
    assert (
        sum(supplier in held_out[client] for client, _, supplier, _ in recommended)
        >= 0.8 * baseline
        >= 40
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(0)
    subcats = {
        f"s{index:02d}": ["", "Pumps", "Paper"][index % 3] for index in range(30)
    }
    sizes = 1, 4, 9, 15, 28, 30
    train = {
        f"c{size}": set(rng.choice(list(subcats), size, replace=False).tolist())
        for size in sizes
    }
    buyer_counts = Counter(
        supplier for suppliers in train.values() for supplier in suppliers
    )
    subcat_counts = Counter(subcats[supplier] for supplier in buyer_counts.elements())

    def score(client, supplier):
        affinity = (
            sum(subcats[other] == subcats[supplier] for other in train[client])
            / subcat_counts[subcats[supplier]]
        )
        return (
            buyer_counts[supplier]
            * (affinity + PRIOR_SUPPLIERS / buyer_counts.total())
            / (len(train[client]) + PRIOR_SUPPLIERS)
        )

    scores = {
        client: [score(client, supplier) for supplier in subcats.keys() - train[client]]
        for client in train
    }
    expected = [
        (client, rank, pytest.approx(top_score))
        for client in sorted(train)
        for rank, top_score in enumerate(
            sorted(scores[client], reverse=True)[:4], start=1
        )
    ]
    lines = [
        (client, supplier, subcats[supplier])
        for client in train
        for supplier in train[client]
    ] * 2
    recommended = recommend_suppliers(
        make_df(
            spark, "client_id string, supplier_name string, subcategory string", lines
        ),
        size=4,
    )
    assert rows(recommended, "client_id", "position", "score") == expected


def test_forecast_beats_prior_year_average(spark, data_dir):
    forecast = jobs.category_spend_forecast(spark, str(data_dir / "sf0.1"))
    actual, baseline, predicted = np.array(
        rows(forecast, "actual_spend", "baseline_spend", "forecast_spend")
    ).T
    assert np.abs(actual - predicted).sum() <= 0.9 * np.abs(actual - baseline).sum()


def test_forecast_reports_actuals_and_baseline_for_edge_case_rows(spark, awkward):
    expected_sql = f"""
        SELECT category, make_date(2023, month, 1) AS spend_month,
            coalesce(sum(amount) FILTER (date_trunc('month', invoice_date) = make_date(2023, month, 1)), 0)::DOUBLE
                AS actual_spend,
            coalesce(sum(amount) FILTER (invoice_date BETWEEN '2022-07-01' AND '2023-06-30'), 0) / 12 AS baseline_spend
        FROM ({load_specification("checked_lines")}), range(7, 13) months(month)
        GROUP BY category, month
        HAVING min(invoice_date) < '2023-07-01'"""
    forecast = jobs.category_spend_forecast(spark, awkward)
    assert_matches_sql(forecast.drop("forecast_spend"), awkward, expected_sql)
    assert all(math.isfinite(value) for (value,) in rows(forecast, "forecast_spend"))


def test_market_forecast_recovers_trend_and_seasonality():
    months = np.arange(42)
    spend = np.where(months < 6, 0, 1.1 ** (months / 12) * (10 + months % 12))
    assert forecast_market_spend(spend[:36], horizon=6) == pytest.approx(spend[36:])
    average = np.average([4, 8], weights=recency_weights(2))
    assert forecast_market_spend(
        np.array([0] * 34 + [4, 8]), horizon=2
    ) == pytest.approx(average)
    assert not forecast_market_spend(np.zeros(36), horizon=6).any()


def test_market_forecast_is_robust_to_spikes_and_outlier_dates():
    assert forecast_market_spend(np.array([1.0] * 23 + [1e6]), horizon=6).max() < 100
    assert forecast_market_spend(
        np.array([5.0] + [0] * 24_000 + [10] * 600), horizon=6
    ) == pytest.approx(10, rel=0.01)


def test_forecast_trains_on_full_history(spark, sources):
    def get_peak_forecast(early_amount):
        history = {
            f"{year}-08-01": early_amount if year < 2020 else 100
            for year in range(2017, 2023)
        }
        folder = sources(
            spend_raw=[
                make_invoice("A", amount, invoice_date=day)
                for day, amount in history.items()
            ]
        )
        return max(rows(jobs.category_spend_forecast(spark, folder), "forecast_spend"))[
            0
        ]

    assert get_peak_forecast(100) == pytest.approx(100) != get_peak_forecast(300)
