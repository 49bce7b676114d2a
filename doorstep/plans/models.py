"""Jobs that train a model on the archive and save it with evaluation metrics in ``report.json``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.models import listing_models
from doorstep.models.segments import segment_market
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.folders import write_report
from doorstep.sources.tables import read_table
from doorstep.workspace import execution_folder


def asking_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Model asking prices to identify listings priced above or below their predicted price."""
    predict_fn = partial(listing_models.predict_prices, min_price=settings.min_price)
    return _run_model(spark, data_dir, output_dir, "asking-price", predict_fn)


def floor_area_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict floor areas for listings that do not state one, even in their description."""
    return _run_model(
        spark, data_dir, output_dir, "floor-area", listing_models.predict_floor_areas
    )


def council_tax_band_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predicts council tax bands, for the listings that do not state one."""
    return _run_model(
        spark, data_dir, output_dir, "tax-band", listing_models.predict_tax_bands
    )


def price_cut_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of a later price cut from each listing's earliest record."""
    return _run_model(
        spark, data_dir, output_dir, "price-cut", listing_models.predict_price_cuts
    )


def market_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster listings into six segments by price and floor area, and report the centroids."""
    segments = segment_market(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )
    folder = execution_folder(spark, output_dir, "segments")
    write_report(spark, folder, {"segments": segments.centres})
    return segments.rows


def _run_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_name: str,
    predict_fn: Callable[[DataFrame, str], listing_models.Predictions],
) -> DataFrame:
    folder = execution_folder(spark, output_dir, model_name)
    predictions, metrics = predict_fn(
        read_table(spark, data_dir, "raw_listings"), folder
    )
    write_report(spark, folder, metrics)
    return predictions
