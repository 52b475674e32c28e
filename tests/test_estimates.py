"""Tests for ML models and sketches, evaluated on holdout accuracy or against exact counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staylake.analytics.queries import approx_distinct_reviewers
from staylake.learning import fair_price, night_pickup, segments
from staylake.learning.training import get_model_card_table
from staylake.models.star import Star
from staylake.sql_specs import inline_dependencies, sql_spec
from tests.compare import assert_same_rows, run_sql
from tests.rows import FEB, JAN, row_multiset, make_raw_row, make_star_schema


@pytest.fixture
def largest(samples) -> str:
    return str(samples / "sf0.1")


def test_fair_price_beats_median_baseline_on_holdout(spark, warehouse, largest):
    scored_pdf = fair_price.train_and_score(
        warehouse, Star.of(spark, largest).listing_sightings
    ).toPandas()
    log_price = np.log(scored_pdf.price.astype(float))
    is_holdout = scored_pdf.is_holdout
    model_mae = (
        (np.log(scored_pdf.predicted_price) - log_price)[is_holdout].abs().mean()
    )
    baseline_mae = (
        (log_price[~is_holdout].median() - log_price[is_holdout]).abs().mean()
    )
    assert is_holdout.sum() >= 200 and model_mae <= 0.75 * baseline_mae

    model_card = warehouse.read(get_model_card_table(fair_price.NAME)).first()
    assert (model_card.model_error, model_card.baseline_error) == pytest.approx(
        (model_mae, baseline_mae), rel=1e-6
    )
    assert (
        fair_price.PriceModel.load(spark, model_card.model_path)
        .effects["room_type"]
        .count()
        > 1
    )


def test_fair_price_fits_high_cardinality_neighbourhood_effects(spark, warehouse):
    listings_df = spark.range(60_000).selectExpr(
        "id AS listing_id",
        f"DATE '{JAN}' AS snapshot_date",
        "string(id DIV 10) AS neighbourhood",
        *(f"'any' AS {column}" for column in ("room_type", "property_type")),
        *(
            f"1 + id % 3 AS {column}"
            for column in ("accommodates", "bedrooms", "beds", "minimum_nights")
        ),
        "cast(30 * exp(pmod(hash(id DIV 10), 100) / 40) * (2 + id % 3) AS decimal(10, 2)) AS price",
    )
    fair_price.train_and_score(warehouse, listings_df)
    model_card = warehouse.read(get_model_card_table(fair_price.NAME)).first()
    assert model_card.model_error < 0.2 * model_card.baseline_error


def test_fair_price_avoids_holdout_leakage_and_scores_edge_cases(spark, warehouse):
    def predict_prices(holdout_price, training_ids):
        listings = [
            make_raw_row(JAN, id=n, price=50 * n, beds=n, room_type="Hotel room")
            for n in training_ids
        ]
        listings.append(make_raw_row(JAN, id=5, price=holdout_price))
        listings.append(
            make_raw_row(JAN, id=-10, price=9, beds=2**63 - 1, room_type="Tent")
        )
        scored_df = fair_price.train_and_score(
            warehouse, make_star_schema(spark, listings=listings).listing_sightings
        )
        return dict(scored_df.select("listing_id", "predicted_price").collect())

    predictions = predict_prices(10, [1, 2, 3])
    assert all(0 < price < np.inf for price in predictions.values())
    assert predict_prices(9999, [1, 2, 3]) == predictions
    assert predict_prices(10, [1]) == pytest.approx({1: 50, 5: 50, -10: 50})
    assert predict_prices(10, []) == {5: 1, -10: 1}


def test_pickup_meets_roc_auc_threshold_on_holdout(spark, warehouse, largest):
    scored_df = night_pickup.train_and_score(
        warehouse, Star.of(spark, largest).calendar_months
    )
    labels_sql = """
        SELECT listing_id, previous_snapshot AS snapshot_date, calendar_date, NOT is_open AS was_closed,
               listing_id % 5 = 0 AS is_holdout
        FROM compared_nights WHERE was_open"""
    scored_table = scored_df.toArrow()
    assert_same_rows(
        scored_table.drop_columns("close_probability"),
        run_sql(inline_dependencies(labels_sql), largest),
    )

    holdout_pdf = scored_table.to_pandas().query("is_holdout")
    was_closed = holdout_pdf.was_closed
    roc_auc = (
        holdout_pdf.close_probability.rank()[was_closed].mean()
        - (was_closed.sum() + 1) / 2
    ) / (~was_closed).sum()
    assert roc_auc >= 0.70 and holdout_pdf.close_probability.between(0, 1).all()
    assert warehouse.read(
        get_model_card_table(night_pickup.NAME)
    ).first().roc_area == pytest.approx(roc_auc, abs=1e-12)


def test_pickup_learns_from_lead_times_within_one_month(spark, warehouse):
    calendar = [
        make_raw_row(
            snapshot,
            listing_id=listing,
            date=f"2025-03-{day:02}",
            available="f" if day <= closed_days else "t",
        )
        for snapshot, closed_days in ((JAN, 0), (FEB, 10))
        for listing in (1, 5)
        for day in range(1, 31)
    ]
    scored_df = night_pickup.train_and_score(
        warehouse, make_star_schema(spark, calendar=calendar).calendar_months
    )
    predictions_df = scored_df.selectExpr(
        "was_closed", "close_probability > 0.5 AS guess"
    )
    assert row_multiset(predictions_df) == {(True, True): 20, (False, False): 40}


@pytest.mark.parametrize(
    ("listing", "chance"), [(5, 0.5), (1, 1.0)], ids=["no training", "one outcome"]
)
def test_pickup_handles_empty_or_single_class_training_set(
    spark, warehouse, listing, chance
):
    availability = {JAN: "t", FEB: "f"}
    calendar = [
        make_raw_row(
            day, listing_id=listing, date="2025-05-31", available=availability[day]
        )
        for day in availability
    ]
    scored_df = night_pickup.train_and_score(
        warehouse, make_star_schema(spark, calendar=calendar).calendar_months
    )
    assert row_multiset(scored_df, "was_closed", "close_probability") == row_multiset(
        [(True, chance)]
    )


def test_segmentation_converges_with_low_inertia(spark, warehouse, largest):
    labels_pdf = segments.segment_listings(
        warehouse, Star.of(spark, largest).listing_sightings
    ).toPandas()
    features_sql = """
        SELECT listing_id, ln(price) AS a, ln(accommodates) AS b, ln(minimum_nights) AS c, availability_365
        FROM listing_sightings
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_sightings)
          AND price > 0 AND accommodates > 0 AND minimum_nights > 0 AND availability_365 IS NOT NULL"""
    features = (
        run_sql(inline_dependencies(features_sql), largest)
        .to_pandas()
        .set_index("listing_id")
    )
    assert sorted(labels_pdf.listing_id) == sorted(features.index)
    features = (
        ((features - features.mean()) / features.std(ddof=0))
        .loc[labels_pdf.listing_id]
        .to_numpy()
    )

    centroids = pd.DataFrame(features).groupby(labels_pdf.segment).mean()
    assigned_sq_dist = (
        (features - centroids.loc[labels_pdf.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert assigned_sq_dist.sum() <= 0.4 * (features**2).sum()
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.95
    assert labels_pdf.segment_size.equals(
        labels_pdf.groupby("segment").segment.transform("size")
    )
    assert warehouse.read(segments.SEGMENT_CENTRES).count() == 8


@pytest.mark.parametrize(
    ("prices", "sizes"), [([], []), ([7, 7], [2, 2]), ([7, 7, 90], [2, 2, 1])], ids=str
)
def test_segmentation_handles_fewer_points_than_clusters(
    spark, warehouse, prices, sizes
):
    shared_features = {"accommodates": 2, "minimum_nights": 3, "availability_365": 0}
    star = make_star_schema(
        spark,
        listings=[
            make_raw_row(JAN, id=n, price=price, **shared_features)
            for n, price in enumerate(prices)
        ],
    )
    labels_df = segments.segment_listings(warehouse, star.listing_sightings)
    assert row_multiset(labels_df, "listing_id", "segment_size") == row_multiset(
        enumerate(sizes)
    )


def test_approx_distinct_reviewers_is_within_five_percent(spark, odd_dir, largest):
    for data_dir in (odd_dir, largest):
        exact_rows = run_sql(sql_spec("exact_distinct_guests"), data_dir).to_pylist()
        exact_counts = {tuple(row.values())[:4]: row["guests"] for row in exact_rows}
        estimates = {
            row[:4]: row[4]
            for row in approx_distinct_reviewers(spark, data_dir).collect()
        }
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
