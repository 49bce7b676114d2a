"""Four predictions about listings: price, floor area, council tax band and a later price cut.

Each function trains a model, saves it in a folder, scores every listing with the saved model and
measures it on the listings held out, which are those whose id ends in 0 or 5.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import listing_fields as fields
from doorstep.functions.numbers import parse_price
from doorstep.models.regression import GroupedRegression
from doorstep.operators.latest import get_latest_listings
from doorstep.schemas import SCRAPE_ORDER
from doorstep.settings import DEFAULTS
from doorstep.workspace import materialize

# A district's price level is its mean price, adjusted for the size of its homes.
_district_regression = partial(
    GroupedRegression,
    group="district",
    group_numbers=("log_price", "log_beds"),
    shrinkage=1,
)

PRICE_MODEL = _district_regression(
    numbers=("log_area", "log_beds", "band_no"), prior=math.log(300_000)
)
AREA_MODEL = _district_regression(
    numbers=("log_price", "log_beds", "band_no"), prior=math.log(900)
)
BAND_MODEL = _district_regression(
    numbers=("log_price", "log_area", "log_beds"), prior=4.0
)
PRICE_CUT_MODEL = GroupedRegression(
    numbers=("log_price",),
    group="broker_name",
    group_numbers=("label",),
    shrinkage=50,
    prior=0.5,
    logistic=True,
)


class Predictions(NamedTuple):
    """Scored listings and evaluation metrics for the holdout set."""

    rows: DataFrame
    quality: dict


def predict_prices(
    raw: DataFrame, folder: str, min_price: int = DEFAULTS.min_price
) -> Predictions:
    """Predict each listing's asking price from its location, size, type, tenure and features."""
    listings = _get_current_listings(raw).where(F.col("price") >= max(min_price, 1))
    scored = _fit_and_score(PRICE_MODEL, listings, F.log("price"), folder)
    rows = scored.select(
        "property_id", "price", "held_out", _exp_prediction().alias("predicted_price")
    )
    return Predictions(rows, _median_log_errors(scored))


def predict_floor_areas(raw: DataFrame, folder: str) -> Predictions:
    """Predict each listing's floor area without using the fields that may state it as features."""
    scored = _fit_and_score(
        AREA_MODEL, _get_current_listings(raw), F.col("log_area"), folder
    )
    rows = scored.select(
        "property_id",
        "stated_sq_ft",
        "held_out",
        _exp_prediction().alias("predicted_sq_ft"),
    )
    return Predictions(rows, _median_log_errors(scored))


def predict_tax_bands(raw: DataFrame, folder: str) -> Predictions:
    """Each listing's council tax band. Bands are ordered, so their number is regressed."""
    scored = _fit_and_score(
        BAND_MODEL, _get_current_listings(raw), F.col("band_no"), folder
    )
    band_no = _clamp(F.round("prediction"), 1, len(fields.TAX_BANDS)).cast("int")
    abs_error = F.abs(band_no - F.col("label"))
    metrics = scored.where("held_out").agg(
        F.count("label").alias("held_out"),
        F.avg((abs_error == 0).cast("int")).alias("exact"),
        F.avg((abs_error <= 1).cast("int")).alias("within_one_band"),
    )
    band = F.substring(F.lit(fields.TAX_BANDS), band_no, 1).alias("predicted_band")
    rows = scored.select("property_id", "stated_band", "held_out", band)
    return Predictions(rows, metrics.first().asDict())


def predict_price_cuts(raw: DataFrame, folder: str) -> Predictions:
    """Predict price cut probability from the first observation of listings priced at least twice."""
    scored = _fit_and_score(
        PRICE_CUT_MODEL, _get_first_observations(raw), F.col("was_cut"), folder
    )
    held_out = scored.where("held_out")
    metrics = (
        held_out.agg(
            F.count("*").alias("held_out"),
            F.avg("label").alias("share_cut"),
            F.avg("prediction").alias("mean_probability"),
        )
        .first()
        .asDict()
    )
    if metrics["held_out"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
        metrics["area_under_roc"] = evaluator.evaluate(held_out)
    probability = F.col("prediction").alias("cut_probability")
    return Predictions(
        scored.select("property_id", "was_cut", "held_out", probability), metrics
    )


def _get_current_listings(raw: DataFrame) -> DataFrame:
    stated_cols = fields.floor_area().alias("stated_sq_ft"), fields.stated_band().alias(
        "stated_band"
    )
    lease_bucket = F.least(F.floor(fields.lease_years().try_cast("int") / 20), F.lit(6))
    beds = F.regexp_extract(
        fields.room_count("num_beds_raw"), r"\A[0-9]{1,2}", 0
    ).try_cast("int")
    categorical_features = _build_categorical_features(
        kind=fields.property_type(),
        beds=F.col("num_beds_raw"),
        baths=F.col("num_baths_raw"),
        tenure=F.concat(fields.stated_tenure(), lease_bucket),
    )
    listings = get_latest_listings(raw, *fields.DESCRIBING_COLUMNS, *stated_cols)
    return listings.withColumn("price", parse_price("price")).select(
        "property_id",
        "price",
        "stated_sq_ft",
        "stated_band",
        fields.infer_district().alias("district"),
        _log_price(),
        F.log("stated_sq_ft").alias("log_area"),
        F.log1p(beds).alias("log_beds"),
        F.instr(F.lit(fields.TAX_BANDS), F.col("stated_band")).alias("band_no"),
        F.concat(categorical_features, fields.distinct_features()).alias("traits"),
    )


def _get_first_observations(raw: DataFrame) -> DataFrame:
    sort_key = F.struct(*SCRAPE_ORDER)
    observation = F.struct(
        "price", "listing_name", "tenure", "availability", "broker_name"
    )
    return (
        raw.withColumn("price", parse_price("price"))
        .where(F.col("price") > 0)
        .groupBy("property_id")
        .agg(
            F.min_by(observation, sort_key).alias("first"),
            F.min("price").alias("lowest_price"),
            (F.min(sort_key) != F.max(sort_key)).alias("seen_again"),
        )
        .where("seen_again")
        .select("property_id", "first.*", "lowest_price")
        .select(
            "property_id",
            "broker_name",
            (F.col("lowest_price") < F.col("price")).alias("was_cut"),
            _log_price(),
            _build_categorical_features(
                kind=fields.property_type(),
                tenure=fields.stated_tenure(),
                availability=F.col("availability"),
            ).alias("traits"),
        )
    )


def _log_price() -> Column:
    """Return the log price, or null for placeholders and typos that would distort a least-squares fit."""
    return F.when(F.col("price").between(10_000, 100_000_000), F.log("price")).alias(
        "log_price"
    )


def _build_categorical_features(**columns: Column) -> Column:
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in columns.items())
    )


def _fit_and_score(
    model: GroupedRegression, listings: DataFrame, label: Column, folder: str
) -> DataFrame:
    held_out = F.substring("property_id", -1, 1).isin("0", "5")
    labelled = materialize(
        listings.withColumns(
            {
                "label": label.cast("double"),
                "held_out": held_out,
                "trains": ~held_out & label.isNotNull(),
            }
        )
    )
    model.train(labelled, folder)
    return materialize(model.score(labelled, folder).drop("traits"))


def _clamp(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _exp_prediction() -> Column:
    return F.exp(_clamp("prediction", 0, math.log(2**63)))


def _median_log_errors(scored: DataFrame) -> dict:
    """Return the median absolute holdout error of the model and of a training-median baseline."""
    train_median = (
        scored.where("trains").agg(F.percentile_approx("label", 0.5)).scalar()
    )
    errors = scored.where("held_out").select(
        F.abs(F.col("prediction") - F.col("label")).alias("error"),
        F.abs(train_median - F.col("label")).alias("baseline_error"),
    )
    medians = (F.percentile_approx(name, 0.5).alias(name) for name in errors.columns)
    return errors.agg(F.count("error").alias("held_out"), *medians).first().asDict()
