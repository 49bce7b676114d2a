"""Tests for model quality on holdout listings and for label leakage."""

import numpy as np
import pytest

from doorstep.plans import models
from tests.support import append_rows, listing, read_report, read_table_rows


def error_ratio_to_baseline(rows, label_col: str, prediction_col: str) -> float:
    labelled = rows[rows[label_col].notna()]
    holdout = labelled[labelled.held_out]
    train_median = labelled[~labelled.held_out][label_col].median()
    assert len(holdout) >= 100
    error, baseline = (
        np.log(prediction / holdout[label_col]).abs().median()
        for prediction in (holdout[prediction_col], train_median)
    )
    return error / baseline


def test_price_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    rows = models.asking_price_model(spark, sample_dir, str(tmp_path)).toPandas()
    ratio = error_ratio_to_baseline(rows, "price", "predicted_price")
    report = read_report(tmp_path)
    assert ratio <= 0.5
    assert report["error"] / report["baseline_error"] == pytest.approx(ratio, rel=0.05)


def test_floor_area_model_outperforms_median_baseline(spark, sample_dir):
    rows = models.floor_area_model(spark, sample_dir).toPandas()
    assert error_ratio_to_baseline(rows, "stated_sq_ft", "predicted_sq_ft") <= 0.55


def test_tax_band_model_meets_accuracy_thresholds(spark, sample_dir):
    rows = (
        models.council_tax_band_model(spark, sample_dir)
        .where("held_out")
        .dropna()
        .toPandas()
    )
    band_errors = (rows.stated_band.map(ord) - rows.predicted_band.map(ord)).abs()
    assert (band_errors == 0).mean() >= 0.55
    assert (band_errors <= 1).mean() >= 0.9


def test_price_cut_model_meets_auc_and_calibration_thresholds(
    spark, larger_sample_dir, tmp_path
):
    scored_df = models.price_cut_model(spark, larger_sample_dir, str(tmp_path))
    rows = scored_df.where("held_out").toPandas()
    positive_scores, negative_scores = (
        rows[rows.was_cut == outcome].cut_probability.to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.6
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert rows.cut_probability.mean() == pytest.approx(rows.was_cut.mean(), abs=0.04)


def test_segments_are_compact_and_ordered_by_price(spark, sample_dir, tmp_path):
    rows = models.market_segments(spark, sample_dir, str(tmp_path)).toPandas()
    log_features = np.log(rows[["price", "floor_sq_ft"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(rows.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert centroids.price.is_monotonic_increasing
    assert (
        sq_distances[np.arange(len(rows)), rows.segment - 1].sum()
        <= 0.25 * (points**2).sum().sum()
    )
    assert (sq_distances.argmin(axis=1) + 1 == rows.segment).mean() >= 0.95
    sizes = [segment["listings"] for segment in read_report(tmp_path)["segments"]]
    assert sizes == list(rows.groupby("segment").size())


def is_held_out(row: dict) -> bool:
    return row["property_id"][-1] in "05"


def override_holdout_labels(**labels: str):
    return lambda rows: [row | labels if is_held_out(row) else row for row in rows]


def with_later_cuts(rows: list[dict]) -> list[dict]:
    overrides = {
        "scrape_timestamp": "2099",
        "price": "1",
        "broker_name": "Late & Co",
        "run_id": -1,
    }
    return rows + [
        row | overrides | {"row_no": row_no}
        for row_no, row in enumerate(rows)
        if is_held_out(row)
    ]


@pytest.mark.parametrize(
    ("job", "tamper"),
    [
        (models.asking_price_model, override_holdout_labels(price="7777777")),
        (
            models.floor_area_model,
            override_holdout_labels(
                square_footage_raw="7777 sq ft", property_description=""
            ),
        ),
        (models.council_tax_band_model, override_holdout_labels(council_tax_band="H")),
        (models.price_cut_model, with_later_cuts),
    ],
)
def test_holdout_labels_do_not_leak_on_edge_case_data(
    spark, odd_dir, tmp_path, job, tamper
):
    tampered_dir = append_rows(
        tmp_path, raw_listings=tamper(read_table_rows(odd_dir, "raw_listings"))
    )
    band_numbers = dict(zip("ABCDEFGH", range(1, 9)))
    original, tampered = (
        {
            row.property_id: band_numbers.get(row[-1], row[-1])
            for row in job(spark, input_dir).collect()
        }
        for input_dir in (odd_dir, tampered_dir)
    )
    assert all(0 < value < np.inf for value in original.values())
    assert {key: tampered[key] for key in original} == pytest.approx(original, rel=1e-4)


@pytest.mark.parametrize("listings", [1, 12])
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (models.asking_price_model, pytest.approx(250_000, rel=0.01)),
        (models.floor_area_model, pytest.approx(800, rel=0.01)),
        (models.council_tax_band_model, "C"),
        (models.price_cut_model, pytest.approx(0, abs=0.01)),
        (models.market_segments, 1),
    ],
)
def test_models_predict_shared_value_for_identical_listings(
    spark, tmp_path, job, expected, listings
):
    shared_fields = {"square_footage_raw": "800 sq ft", "council_tax_band": "C"}
    rows = [
        listing(str(i + 1), **shared_fields) for i in range(listings) for _ in range(2)
    ]
    result = job(spark, append_rows(tmp_path, raw_listings=rows))
    assert [row[-1] for row in result.collect()] == [expected] * listings
