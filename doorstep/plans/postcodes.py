"""Jobs that backfill and validate postcodes using stored geocoder responses."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.text import is_non_empty
from doorstep.operators import geocoding
from doorstep.operators.address_matching import suggest_postcodes
from doorstep.operators.cleaning import clean
from doorstep.operators.latest import once_per
from doorstep.schemas import ROW_KEY
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.derived_tables import update_derived_table
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import table_folder

_LOOKUP_TABLES = ("raw_listings", "crawl_runs", "geocode_responses")


def geocode_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merges geocoder responses, including misses, into the ``geocode_cache`` table."""
    return update_derived_table(
        table_folder(spark, output_dir, "geocode_cache"),
        geocoding.parse_geocoder_responses(
            read_table(spark, data_dir, "geocode_responses")
        ),
        identity=["response_id"],
        keys=["address_key"],
        derive=geocoding.cache_entries,
    )


def backfill_postcodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Looks up the postcode of each archived row that has an address but no postcode."""
    raw_listings, runs, responses = read_tables(spark, data_dir, *_LOOKUP_TABLES)
    return geocoding.backfill_missing_postcodes(
        raw_listings, runs, geocoding.build_postcode_lookup(responses), settings
    )


def addresses_to_geocode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Returns the distinct street addresses that still need a geocoder request."""
    return geocoding.find_unrequested_addresses(
        *read_tables(spark, data_dir, *_LOOKUP_TABLES), settings
    )


def approx_address_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggests postcodes for unresolved addresses from resolved ones within edit distance 2."""
    raw_listings, runs, responses = read_tables(spark, data_dir, *_LOOKUP_TABLES)
    return suggest_postcodes(
        raw_listings, runs, geocoding.build_postcode_lookup(responses), settings
    )


def false_geocoder_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds cached misses caused by failed requests or contradicted by a later response."""
    return geocoding.find_false_misses(read_table(spark, data_dir, "geocode_responses"))


def clean_backfilled_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cleans rows that were dropped only for a missing postcode that can now be backfilled."""
    raw_listings, runs, responses = read_tables(spark, data_dir, *_LOOKUP_TABLES)
    postcode_lookup = geocoding.build_postcode_lookup(responses)
    missing_postcode_rows = once_per(
        raw_listings.where(~is_non_empty("postal_code_raw")), ROW_KEY
    )
    backfilled_rows = geocoding.fill_missing_postcodes(
        missing_postcode_rows, runs, postcode_lookup, settings
    )
    return clean(backfilled_rows, settings, *ROW_KEY)


def postcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds postcodes outside their address's district, which suggests a geocoding error."""
    return geocoding.find_conflicting_postcodes(
        read_table(spark, data_dir, "raw_listings")
    )
