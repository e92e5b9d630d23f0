"""Tests that evaluate the models on held-out data."""

from itertools import product

import numpy as np
import pytest

from tests.market import make_invoice, lookups, make_reading, make_sources
from tests.support import collect_sorted_rows, run_sql, table, collect_sorted_values
from wattsettle.models import anomalies, forecasts, profiles, queries, suggestions
from wattsettle.operators.relational import extend
from wattsettle.plans.slices import build_slices
from wattsettle.sources.tables import read_sources, read_table


def median_relative_error(rows, prediction_col: str, actual_col: str) -> float:
    return np.median(
        [abs(float(row[prediction_col]) / float(row[actual_col]) - 1) for row in rows]
    )


def test_consumption_forecast_outperforms_last_month_baseline(spark, large_dir):
    rows = (
        queries.consumption_forecast(spark, large_dir).where("actual_kwh > 0").collect()
    )
    assert len(rows) > 500
    assert median_relative_error(
        rows, "forecast_kwh", "actual_kwh"
    ) < 0.5 * median_relative_error(rows, "last_kwh", "actual_kwh")


def test_future_readings_do_not_leak_into_forecast(spark, damaged_dir):
    metered_df = read_table(spark, damaged_dir, "metered")
    modified_df = extend(
        metered_df, reading="if(month >= '2024-07-01', -reading, reading)"
    )
    before, after = (
        collect_sorted_rows(forecasts.consumption_forecast(df).drop("actual_kwh"))
        for df in (metered_df, modified_df)
    )
    assert before == after and all(0 <= row[-1] < float("inf") for row in before)


def test_forecast_without_history_uses_last_value_clipped_at_zero(spark):
    june = "2024-06-01"
    rows = [
        make_reading(month=june),
        make_reading(month=june, point_lv="L2", reading=5),
        make_reading(point_lv="gone"),
    ]
    forecast_df = forecasts.consumption_forecast(table(spark, "metered", rows))
    assert (
        collect_sorted_rows(forecast_df, "point_lv", "last_kwh", "forecast_kwh")
        == [("L1", 200, 200.0)] * 6 + [("L2", -5, 0.0)] * 6
    )


def test_billing_forecast_outperforms_billed_and_metered_baselines(spark, large_dir):
    rows = (
        queries.definitive_billing_forecast(spark, large_dir)
        .where("definitive > 0")
        .collect()
    )
    assert len(rows) > 300
    assert median_relative_error(
        rows, "forecast", "definitive"
    ) < 0.5 * median_relative_error(rows, "billed", "definitive")
    assert median_relative_error(
        rows, "forecast", "definitive"
    ) < median_relative_error(rows, "metered", "definitive")


def test_billing_forecast_covers_six_months_per_slice(spark, small_dir):
    month_counts_df = (
        queries.definitive_billing_forecast(spark, small_dir)
        .groupBy("contract_no", "group_id")
        .count()
    )
    assert (
        collect_sorted_values(month_counts_df, "count")
        == [6] * build_slices(read_sources(spark, small_dir)).count()
    )


def test_forecast_learns_sustained_steep_growth_from_mid_month_readings(spark):
    rows = [
        make_reading(
            month=f"{2020 + step // 12}-{step % 12 + 1:02d}-{1 if step == 53 else 15:02d}",
            reading=-round(kwh),
        )
        for step, kwh in enumerate(1000 * 2 ** (np.arange(54) / 12))
    ]
    july_forecast = min(
        collect_sorted_values(
            forecasts.consumption_forecast(table(spark, "metered", rows)),
            "forecast_kwh",
        )
    )
    assert 0.7 < july_forecast / (1000 * 2**4.5) <= 1


def test_group_suggestions_match_rare_name_in_large_vocabulary(spark):
    chars = [
        chr(0x4E00 + offset)
        for offset in np.random.default_rng(1).integers(0, 9000, 40_000)
    ]
    common_rows = [
        make_invoice(contract_name="".join(chars), buyer=str(i)) for i in range(2)
    ]
    rare_rows = [
        make_invoice(contract_name="Cooperativa Quillay", group_id=group_id)
        for group_id in (2, None)
    ]
    src = make_sources(
        spark,
        invoices=[*common_rows, *rare_rows],
        lookups=lookups({"kind": "group", "label": "SUR", "group_id": 2}),
    )
    assert collect_sorted_values(
        suggestions.invoice_group_suggestions(src), "predicted_group_id"
    ) == [2]


def test_suggested_classes_match_article_classes(spark, large_dir):
    class_by_article = {"venta ppa energia": "energy", "venta ppa potencia": "power"}
    rows = queries.concept_class_suggestions(spark, large_dir).collect()
    unknown_concepts_sql = """SELECT DISTINCT i.* FROM invoices i ANTI JOIN lookups
        ON kind = 'concept' AND lower(rtrim(label, ' ')) = lower(rtrim(concept, ' ')) WHERE feed = 'current'"""
    assert len(rows) == len(run_sql(large_dir, unknown_concepts_sql)) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    matches = [
        row.predicted_class
        == class_by_article.get(row.article.lower().rstrip(), "other")
        for row in rows
        if row.article
    ]
    assert np.mean(matches) > 0.97


def test_suggested_groups_match_most_frequent_group_per_buyer(spark, large_dir):
    group_mode_sql = "SELECT buyer, mode(group_id) AS usual FROM invoices WHERE feed = 'current' AND group_id > 0 GROUP BY buyer"
    group_by_buyer = {
        row["buyer"]: row["usual"]
        for row in run_sql(large_dir, group_mode_sql).to_pylist()
    }
    rows = queries.invoice_group_suggestions(spark, large_dir).collect()
    matches = [
        row.predicted_group_id == group_by_buyer[row.buyer]
        for row in rows
        if row.buyer and row.buyer in group_by_buyer
    ]
    assert len(matches) > 100 and np.mean(matches) > 0.97


@pytest.mark.parametrize(
    ("labelled", "group", "concept_class"),
    [
        ([], None, "other"),
        (
            [
                make_invoice(
                    contract_name=None, concept="kW", quantity=None, amount=None
                )
            ],
            1,
            "power",
        ),
    ],
)
def test_suggestions_with_zero_or_one_training_example(
    spark, labelled, group, concept_class
):
    unlabelled = make_invoice(
        group_id=None, contract_name=None, concept=None, quantity=0, amount=None
    )
    src = make_sources(
        spark, invoices=[*labelled, unlabelled, unlabelled], lookups=lookups()
    )
    assert collect_sorted_rows(
        suggestions.invoice_group_suggestions(src), "row_count", "predicted_group_id"
    ) == [(2, group)]
    assert collect_sorted_values(
        suggestions.concept_class_suggestions(src), "predicted_class"
    ) == [concept_class]


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_load_profile_clustering_is_near_optimal(spark):
    energy = np.random.default_rng(6).integers(1, 100, (8, 3))
    rows = [
        make_reading(point_lv=str(point), shift=shift, reading=-int(kwh))
        for point, shift_kwh in enumerate(energy)
        for shift, kwh in zip("ABC", shift_kwh, strict=True)
    ]
    actual = collect_sorted_rows(
        profiles.load_profile_clusters(
            table(spark, "metered", [*rows, *rows, make_reading(shift="a")])
        )
    )
    shares = np.array([row[1:4] for row in actual])
    labels = np.array([row[4] for row in actual])
    assert shares == pytest.approx(energy / energy.sum(axis=1, keepdims=True))
    assert sum(row[5] ** 2 for row in actual) == pytest.approx(
        within_cluster_sum_of_squares(shares, labels)
    )
    optimal_cost = min(
        within_cluster_sum_of_squares(shares, np.array([0, *rest]))
        for rest in product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(shares, labels) <= 1.2 * optimal_cost


def test_four_nearly_identical_points_form_four_clusters(spark):
    rows = [
        make_reading(point_lv=str(point), shift=shift, reading=-kwh)
        for point in range(4)
        for shift, kwh in (("A", 3000 + point), ("B", 7000 - point))
    ]
    clusters_df = profiles.load_profile_clusters(table(spark, "metered", rows))
    assert collect_sorted_rows(clusters_df, "cluster", "distance") == [
        (cluster, 0.0) for cluster in range(4)
    ]


@pytest.mark.parametrize("points", [0, 3])
def test_load_profile_clustering_handles_empty_input_and_identical_points(
    spark, points
):
    metered_df = table(
        spark, "metered", [make_reading(point_lv=str(point)) for point in range(points)]
    )
    assert (
        collect_sorted_rows(profiles.load_profile_clusters(metered_df).drop("point_lv"))
        == [(1.0, 0.0, 0.0, 0, 0.0)] * points
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    def make_normal_invoice(folio: int) -> dict:
        loaded_at = f"2023-02-{10 + folio % 9}"
        return make_invoice(
            folio=folio,
            quantity=900 + folio,
            unit_price=48 + folio % 5,
            loaded_at=loaded_at,
        )

    injected_anomalies = {
        "price": {"unit_price": 500},
        "quantity": {"quantity": 10**6},
        "text": {"contract_name": "Nrote - Alfa"},
        "timing": {"loaded_at": "2024-01-15"},
    }
    rows = [
        *map(make_normal_invoice, range(4, 200)),
        *(
            make_normal_invoice(folio) | overrides
            for folio, overrides in enumerate(injected_anomalies.values())
        ),
    ]
    rows.append(make_normal_invoice(200) | {"quantity": None, "month": None})
    scored_df = anomalies.invoice_anomaly_scores(table(spark, "invoices", rows))
    assert collect_sorted_rows(
        scored_df.where("review_rank <= 4"), "folio", "reason"
    ) == list(enumerate(injected_anomalies))
    scores = collect_sorted_values(scored_df, "score")
    assert len(scores) == len(rows)
    for score, rank in collect_sorted_rows(scored_df, "score", "review_rank"):
        assert rank == 1 + sum(other > score for other in scores)


def test_contract_typos_are_flagged_and_do_not_mask_other_anomalies(spark):
    def make_line(folio: int, **overrides) -> dict:
        return (
            make_invoice(
                folio=folio,
                quantity=900 + folio,
                unit_price=48 + folio % 5,
                article="ENERGIA",
            )
            | overrides
        )

    typos = [{"generator_text": "AFL"}, {"source_block": "B!"}, {"article": "ENERGAI"}]
    outlier_rows = [
        make_line(folio, quantity=10**7, unit_price=5000, **typo)
        for folio, typo in enumerate(typos)
    ]
    typo_rows = [make_line(folio, **typo) for folio, typo in enumerate(typos, 3)]
    scored_df = anomalies.invoice_anomaly_scores(
        table(
            spark,
            "invoices",
            [*outlier_rows, *typo_rows, *map(make_line, range(6, 200))],
        )
    )
    assert collect_sorted_values(scored_df.where("review_rank <= 3"), "folio") == [
        0,
        1,
        2,
    ]
    assert collect_sorted_rows(
        scored_df.where("review_rank IN (4, 5, 6)"), "folio", "reason"
    ) == [(n, "text") for n in (3, 4, 5)]
