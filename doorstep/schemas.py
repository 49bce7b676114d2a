"""Column lists and declared schemas of the tables that the jobs read and write."""

# Columns extracted from a listing's page: all strings, in file order.
RAW_COLUMNS = (
    "property_id",
    "source_url",
    "listing_name",
    "property_address",
    "postal_code_raw",
    "price",
    "price_currency",
    "availability",
    "date_posted",
    "num_beds_raw",
    "num_baths_raw",
    "square_footage_raw",
    "tenure",
    "council_tax_band",
    "features_json",
    "property_description",
    "image_url_raw",
    "num_images",
    "all_image_urls_json",
    "broker_name",
    "broker_phone",
    "og_title",
    "meta_description",
    "jsonld_name",
    "jsonld_description",
    "jsonld_url",
    "additional_properties_json",
    "scrape_timestamp",
)

# Columns that cleaning outputs for the database: all strings, in file order.
CLEAN_COLUMNS = (
    "original_property_id",
    "property_id",
    "listing_name",
    "property_address",
    "postal_code",
    "source_url",
    "date_added",
    "property_description",
    "image_url",
    "num_beds",
    "num_baths",
    "broker_name",
    "broker_phone",
    "price",
    "square_footage",
    "council_tax_band",
    "features_json",
    "num_images",
    "all_image_urls_json",
    "tenure_type",
    "lease_years_remaining",
)

# Deduplication key for the raw archive: rows that match on these columns are duplicates.
ROW_KEY = ("run_id", "row_no")

# Sort keys, oldest to newest, for raw archive rows and stored responses respectively.
SCRAPE_ORDER = ("scrape_timestamp", "run_id", "row_no")
FETCH_ORDER = ("fetched_at", "fetch_id")

# Composite key that identifies a listing within a run.
RUN_LISTING_KEY = ("run_id", "property_id")


def text_schema(columns: tuple[str, ...]) -> str:
    """Returns a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


TABLES = {
    "crawl_runs": (
        "run_id bigint, started_at timestamp, search_url string, ids_file string, "
        "test_mode boolean, xor_key_flag bigint, xor_key bigint, location_name string, "
        "min_price bigint, excluded_listing_types array<string>, "
        "excluded_postcode_prefixes array<string>, price_breakpoints array<bigint>"
    ),
    "search_pages": (
        "fetch_id bigint, run_id bigint, url string, attempt int, status int, "
        "fetched_at timestamp, html string"
    ),
    "detail_pages": (
        "fetch_id bigint, run_id bigint, property_id string, attempt int, status int, "
        "fetched_at timestamp, html string"
    ),
    "raw_listings": f"{text_schema(RAW_COLUMNS)}, run_id bigint, row_no bigint",
    "raw_files": "file_id bigint, file_name string, csv_text string",
    "id_file_lines": "run_id bigint, line_no bigint, line_text string",
    "geocode_responses": (
        "response_id bigint, address_query string, requested_at timestamp, status int, body string"
    ),
}
