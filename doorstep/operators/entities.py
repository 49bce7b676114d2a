"""Entity resolution: group listings into homes and brokers into firms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.json_arrays import parse_string_array
from doorstep.functions.text import normal_form
from doorstep.operators.components import with_component
from doorstep.operators.joins import lookup_join
from doorstep.workspace import materialize

# A photo used by more listings than this is a stock image and cannot identify a home.
STOCK_PHOTO_THRESHOLD = 10

_MIN_PHONE_LENGTH = 10


def shared_photos(
    raw: DataFrame, stock_listings: int = STOCK_PHOTO_THRESHOLD
) -> DataFrame:
    """Return each shared, non-stock photo with the sorted ids of the ``listings`` that use it.

    ``stock_listings + 1`` listings are enough to detect a stock image, so each task emits at most
    that many per photo.
    """
    galleries = raw.select("property_id", "all_image_urls_json").distinct()
    urls = parse_string_array("all_image_urls_json")
    listing_photos = (
        galleries.select("property_id", F.explode(urls).alias("url"))
        .select("property_id", F.substring_index("url", "/", -1).alias("photo"))
        .where(F.col("photo") != "")
    )
    listing_rank = F.dense_rank().over(
        Window.partitionBy("photo").orderBy("property_id")
    )
    return (
        listing_photos.distinct()
        .withColumn("user_no", listing_rank)
        .where(F.col("user_no") <= stock_listings + 1)
        .groupBy("photo")
        .agg(F.sort_array(F.collect_list("property_id")).alias("listings"))
        .where(F.size("listings").between(2, stock_listings))
    )


def group_homes(
    raw: DataFrame, stock_listings: int = STOCK_PHOTO_THRESHOLD
) -> DataFrame:
    """Group listings connected by shared photos, using each group's minimum id as ``home_id``."""
    edges = shared_photos(raw, stock_listings).select(
        F.get("listings", 0).alias("least"), F.explode("listings").alias("property_id")
    )
    listings = raw.select("property_id").distinct()
    homes = with_component(listings, "property_id", edges, "home_id", size="group_size")
    return homes.select("property_id", "home_id", "group_size")


def group_brokers(raw: DataFrame) -> DataFrame:
    """Group brokers connected by shared phone numbers, using the minimum name as ``firm``."""
    broker_listings = materialize(
        raw.select("broker_name", "broker_phone", "property_id")
        .distinct()
        .select(
            normal_form("broker_name").alias("broker"),
            F.regexp_replace("broker_phone", "[^0-9]+", "").alias("phone"),
            "property_id",
        )
        .where(F.col("broker") != "")
    )
    has_phone = F.length("phone") >= _MIN_PHONE_LENGTH
    broker_phones = (
        broker_listings.where(has_phone).select("phone", "broker").distinct()
    )
    min_broker_per_phone = broker_phones.groupBy("phone").agg(
        F.min("broker").alias("least")
    )
    edges = lookup_join(broker_phones, min_broker_per_phone, ["phone"]).select(
        "least", "broker"
    )
    brokers = broker_listings.groupBy("broker").agg(
        F.count_distinct("property_id").alias("listings")
    )
    members = materialize(
        with_component(brokers, "broker", edges, "firm", size="firm_names")
    )
    firms = (
        lookup_join(broker_listings, members.select("broker", "firm"), ["broker"])
        .groupBy("firm")
        .agg(F.count_distinct("property_id").alias("firm_listings"))
    )
    return lookup_join(members, firms, ["firm"]).select(
        "broker", "firm", "firm_names", "listings", "firm_listings"
    )
