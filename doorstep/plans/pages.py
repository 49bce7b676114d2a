"""Jobs that extract one field group from every detail page, and jobs for debugging stored pages.

The ``page_*`` jobs return one row per HTTP 200 response, whether or not it is a valid detail page.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import page_fields
from doorstep.functions.responses import has_status
from doorstep.functions.text import is_non_empty
from doorstep.operators import extraction, profiling, triage
from doorstep.operators.geocoding import (
    fill_postcodes_with_location,
    build_postcode_lookup,
    with_locations,
)
from doorstep.schemas import RUN_LISTING_KEY
from doorstep.session import get_shuffle_partitions
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.html_files import (
    DETAIL_PAGE_FILE_PATTERN,
    read_html_files,
    write_html_files,
)
from doorstep.sources.stored_tables import StoredTable
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import execution_folder, table_folder

_SAVED_PAGE_SUBFOLDERS = 1024


def _read_pages(
    spark: SparkSession, data_dir: str, group: page_fields.FieldGroup
) -> DataFrame:
    pages = read_table(spark, data_dir, "detail_pages").where(has_status(200))
    return extraction.extract_fields_per_response(pages, group)


def page_listing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts price, date, photo, name and URL from each listing block with a valid offer."""
    return _read_pages(spark, data_dir, page_fields.listing_data()).where(
        F.isnotnull("price")
    )


def page_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts room counts and floor size from listing blocks with valid additional properties."""
    rooms = _read_pages(spark, data_dir, page_fields.rooms())
    return rooms.where(F.isnotnull("additional_properties_json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts each page's title, address, description and meta tags."""
    return _read_pages(spark, data_dir, page_fields.texts())


def page_info_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts each page's labelled facts, such as tenure and council tax band."""
    return _read_pages(spark, data_dir, page_fields.labelled_facts())


def page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts each page's feature bullet points as a JSON array."""
    return _read_pages(spark, data_dir, page_fields.features())


def page_gallery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extracts each page's photo URLs from its gallery slides, falling back to the whole page."""
    return _read_pages(spark, data_dir, page_fields.gallery(settings.image_cdn_domain))


def page_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the estate agent's name and phone number from each page."""
    return _read_pages(spark, data_dir, page_fields.broker())


def page_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts each page's full postcode from its address or meta tags, without geocoding."""
    return _read_pages(spark, data_dir, page_fields.postcode())


def page_class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts CSS classes on detail pages by week, to detect changes that break extraction."""
    return extraction.count_css_classes(read_table(spark, data_dir, "detail_pages"))


def triage_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flags every response and writes the ``responses`` table, partitioned by ``good``.

    Duplicate responses are stored as is, because deduplicating them would shuffle every page.
    """
    responses = triage.union_responses(
        *read_tables(spark, data_dir, "search_pages", "detail_pages")
    )
    table = StoredTable(spark, table_folder(spark, output_dir, "responses"))
    table.replace(triage.flag_responses(responses), "good")
    output_columns = (
        "page_kind",
        "fetch_id",
        "run_id",
        "status",
        "blocked",
        "challenge",
        "good",
    )
    return table.read().select(*output_columns).distinct()


def debug_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports each search page's result total and ids, with near matches if either is missing."""
    return triage.inspect_search_pages(read_table(spark, data_dir, "search_pages"))


def debug_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports which page markers each detail response contains, to diagnose extraction failures."""
    pages = read_table(spark, data_dir, "detail_pages")
    html_length = F.coalesce(F.length("html"), F.lit(0)).cast("bigint").alias("chars")
    return extraction.extract_fields_per_response(
        pages, page_fields.landmarks(), "property_id", html_length
    )


def save_debug_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes up to four sample pages per run as HTML files, then reads the folder back."""
    sample_pages = triage.pick_debug_pages(
        *read_tables(spark, data_dir, "search_pages", "detail_pages")
    )
    folder = execution_folder(spark, output_dir, "debug")
    write_html_files(sample_pages, folder)
    return triage.describe_debug_files(read_html_files(spark, folder))


def saved_page_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    html_dir: str | None = None,
) -> DataFrame:
    """Reports the fields extracted from saved HTML files, or the page markers if extraction fails.

    Files are read from ``html_dir``, with a hash of the file name as ``fetch_id``. If it is not
    set, every non-empty stored detail response is first written to ``part=N/<fetch_id>.html``.
    """
    runs, geocode_responses = read_tables(
        spark, data_dir, "crawl_runs", "geocode_responses"
    )

    def parse_files(files: DataFrame) -> DataFrame:
        # Each task initialises its own parser, so coalesce the many small files into a few tasks.
        field_groups = *extraction.raw_fields(settings), page_fields.landmarks()
        return extraction.with_fields(
            files.coalesce(get_shuffle_partitions(files)), *field_groups
        ).drop("html")

    if html_dir:
        files = read_html_files(spark, html_dir).where(
            F.col("file_name").rlike(DETAIL_PAGE_FILE_PATTERN)
        )
        pages = parse_files(files).withColumns(
            {
                "fetch_id": F.xxhash64("file_name"),
                "run_id": F.lit(None).cast("bigint"),
                "property_id": F.regexp_extract(
                    "file_name", DETAIL_PAGE_FILE_PATTERN, 1
                ),
            }
        )
        pages = with_locations(pages, runs, settings)
    else:
        responses = read_table(spark, data_dir, "detail_pages")
        responses = responses.withColumn(
            "file_name", F.format_string("%d.html", "fetch_id")
        )
        folder = execution_folder(spark, output_dir, "pages")
        write_html_files(
            responses.where(is_non_empty("html")), folder, _SAVED_PAGE_SUBFOLDERS
        )
        file_metadata = responses.select(
            "file_name", "fetch_id", *RUN_LISTING_KEY
        ).distinct()
        file_metadata = with_locations(file_metadata, runs, settings)
        pages = parse_files(read_html_files(spark, folder)).join(
            file_metadata, "file_name"
        )
    pages = pages.withColumn("source_url", extraction.source_url(settings))
    return profiling.build_page_report(
        fill_postcodes_with_location(pages, build_postcode_lookup(geocode_responses))
    )
