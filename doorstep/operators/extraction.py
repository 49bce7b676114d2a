"""Stage two: extract raw rows from stored detail pages.

Pages are parsed in the scan stage. Duplicates and retries are removed after field extraction, so
no HTML is shuffled. Run settings are joined to the listing keys, so the extracted fields are never
shuffled by run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import page_fields
from doorstep.functions.dates import week_start, to_utc_date, format_utc
from doorstep.functions.listing_block import extract_listing_block
from doorstep.functions.markup import select_elements
from doorstep.functions.page_fields import FieldGroup
from doorstep.functions.responses import has_status, is_valid_page
from doorstep.operators.geocoding import fill_postcodes_with_location, with_locations
from doorstep.operators.joins import lookup_join, bloom_semi_join
from doorstep.operators.latest import first_per_key, once_per
from doorstep.schemas import FETCH_ORDER, RAW_COLUMNS, RUN_LISTING_KEY
from doorstep.settings import DEFAULTS, Settings
from doorstep.workspace import materialize


def with_fields(pages: DataFrame, *groups: FieldGroup) -> DataFrame:
    """Add the fields of all ``groups`` in a single pass over each page's ``html``.

    If no field uses the listing block, Catalyst prunes it and it is not decoded.
    """
    selectors, shared, fields = (
        {name: value for part in parts for name, value in part.items()}
        for parts in zip(*groups)
    )
    parsed = {"block": extract_listing_block(F.col("html"))}
    if selectors:
        parsed["found"] = select_elements(F.col("html"), selectors)
    return (
        pages.withColumns(parsed)
        .withColumns(shared)
        .withColumns(fields)
        .drop(*parsed, *shared)
    )


def with_fields_if_good(pages: DataFrame, *groups: FieldGroup) -> DataFrame:
    """Add the fields and a ``good`` validity flag, treating invalid responses as empty pages.

    Validation requires a scan of the page. As a filter, Catalyst would push it below any join that
    filters ``pages``; as a column, it is computed only for the remaining pages.
    """
    flagged = pages.withColumn("good", is_valid_page())
    return with_fields(
        flagged.withColumn("html", F.when(F.col("good"), F.col("html"))), *groups
    )


def extract_fields_per_response(
    pages: DataFrame, group: FieldGroup, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per response with ``fetch_id``, ``extra_cols`` and the group's fields."""
    responses = with_fields(pages, group).select("fetch_id", *extra_cols, *group.fields)
    return once_per(responses, ["fetch_id"])


def extract_responses(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extract the raw columns of every valid response, with its rejection ``reason``, if any.

    Postcodes come from the page only. Supports streaming.
    """
    extracted = with_fields_if_good(pages.where(has_status(200)), *raw_fields(settings))
    return (
        extracted.where("good")
        .withColumns(
            {
                "source_url": source_url(settings),
                "scrape_timestamp": format_scrape_timestamp("fetched_at"),
            }
        )
        .select("run_id", *RAW_COLUMNS, *FETCH_ORDER, "reason")
    )


def raw_fields(settings: Settings) -> list[FieldGroup]:
    """Return the field groups needed to validate a page and build its raw row."""
    return [
        page_fields.verdict(),
        page_fields.listing_data(),
        page_fields.rooms(),
        page_fields.texts(),
        page_fields.postcode(),
        page_fields.labelled_facts(),
        page_fields.features(),
        page_fields.gallery(settings.image_cdn_domain),
        page_fields.broker(),
    ]


def source_url(settings: Settings) -> Column:
    """Build the detail page URL from ``property_id``."""
    return F.concat(F.lit(settings.detail_page_url_prefix), "property_id", F.lit("/"))


def format_scrape_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for raw rows, as a UTC string that sorts chronologically."""
    return format_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def extract_listings(
    pages: DataFrame,
    runs: DataFrame,
    postcodes: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract one row per run and listing from its first valid response, if it has one.

    A run does not retry after a valid response, so if that response has a rejection ``reason``,
    the listing has failed.
    """
    locations = with_locations(
        pages.select(*RUN_LISTING_KEY).distinct(), runs, settings
    )
    # Both sides are unique on the join key, and a plain join avoids reshuffling the wide side.
    with_location = _extract_first_good_responses(pages, settings).join(
        locations, [*RUN_LISTING_KEY], "left"
    )
    return fill_postcodes_with_location(with_location, postcodes)


def extract_work_list_entries(
    work_lists: DataFrame,
    pages: DataFrame,
    runs: DataFrame,
    postcodes: DataFrame,
    settings: Settings = DEFAULTS,
    whole_runs: bool = False,
) -> DataFrame:
    """Return the work list entries that produce a raw row, joined with that row's columns.

    Pages not on any list are dropped at the scan, before parsing. With ``whole_runs``, the lists
    cover nearly all pages of their runs, so pages are prefiltered by ``run_id`` only.
    """
    candidate_pages = bloom_semi_join(
        pages, work_lists, ["run_id"] if whole_runs else RUN_LISTING_KEY
    )
    listings = _extract_first_good_responses(candidate_pages, settings)
    accepted = listings.where(F.isnull("reason")).select("run_id", *RAW_COLUMNS)
    with_location = lookup_join(
        with_locations(work_lists, runs, settings), accepted, RUN_LISTING_KEY
    )
    return fill_postcodes_with_location(with_location, postcodes)


def _extract_first_good_responses(pages: DataFrame, settings: Settings) -> DataFrame:
    return first_per_key(
        extract_responses(pages, settings), RUN_LISTING_KEY, FETCH_ORDER
    )


def get_rejected_responses(pages: DataFrame) -> DataFrame:
    """Return the distinct valid responses that produce no raw row, in full, with the ``reason``."""
    flagged = with_fields_if_good(pages.where(has_status(200)), page_fields.verdict())
    rejected = flagged.where(F.col("good") & F.isnotnull("reason")).drop("good")
    return once_per(rejected, ["fetch_id"])


def count_css_classes(pages: DataFrame) -> DataFrame:
    """Count elements and pages per week, tag and CSS class, with the share of that week's pages."""

    def extract_tag_classes(element: Column) -> Column:
        names = F.array_distinct(
            F.regexp_extract_all(element["value"], F.lit(r"(?U)\S+"), 0)
        )
        return F.transform(names, lambda name: F.concat_ws(" ", element["tag"], name))

    week = week_start(to_utc_date("fetched_at")).alias("week_start")
    ok_pages = pages.where(has_status(200))
    responses = extract_fields_per_response(
        ok_pages, page_fields.class_attributes(), week
    )
    # Append one '' sentinel per page so that the same aggregation counts each week's pages.
    tag_classes = F.array_sort(
        F.array_append(F.flatten(F.transform("classed", extract_tag_classes)), "")
    )
    is_first_in_page = ~F.col("use").eqNullSafe(F.get("uses", F.col("at") - 1))
    counts = materialize(
        responses.select("week_start", tag_classes.alias("uses"))
        .select("*", F.posexplode_outer("uses").alias("at", "use"))
        .groupBy("week_start", "use")
        .agg(
            F.count("*").alias("elements"), F.count_if(is_first_in_page).alias("pages")
        )
    )
    is_total = F.col("use") == ""
    totals = counts.where(is_total).select(
        "week_start", F.col("pages").alias("all_pages")
    )
    return lookup_join(counts.where(~is_total), totals, ["week_start"]).select(
        "week_start",
        F.substring_index("use", " ", 1).alias("tag"),
        F.substring_index("use", " ", -1).alias("class_name"),
        "elements",
        "pages",
        (F.col("pages") / F.col("all_pages")).alias("page_share"),
    )
