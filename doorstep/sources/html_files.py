"""Read and write pages as individual HTML files that can be opened in a browser."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.sources.many_files import read_files, is_listable_by_pyarrow
from doorstep.sources.single_files import write_files

# File name patterns for debug pages. Detail page names contain the listing ID, then a timestamp.
SEARCH_PAGE_FILE_PATTERN = r"\Adebug_search_.*\.html\z"
DETAIL_PAGE_FILE_PATTERN = r"\Adebug_detail_(.+?)_(?:\d{4}-?\d\d-?\d\d_)?[^_]+\.html\z"


def write_html_files(
    pages_df: DataFrame, folder: str, subfolders: int | None = None
) -> None:
    """Write each row's ``html`` to its ``file_name``, byte for byte, without a shuffle.

    Rows with the same file name must be duplicates. For large file counts, set ``subfolders`` to
    hash-partition them into that many ``part=N`` directories, which tasks can write and list in
    parallel.
    """
    path = F.col("file_name")
    if subfolders:
        path = F.format_string(
            "part=%d/%s", F.pmod(F.xxhash64(path), F.lit(subfolders)), path
        )
    files_df = pages_df.select(path.alias("path"), F.col("html").alias("text"))
    write_files(files_df, folder, rows_per_file=1)


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and full ``html`` of each ``.html`` file in ``folder``.

    Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    html = F.make_valid_utf8(F.col("content").cast("string")).alias("html")
    return read_html_bytes(spark, folder).select("file_name", html)


def read_html_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and binary ``content`` of each non-empty ``.html`` file in ``folder``.

    Files are listed on the driver only for glob patterns or file systems PyArrow cannot access.
    """
    if is_listable_by_pyarrow(spark, folder):
        splitters = {"*.html": lambda file: filter(None, [file.read()])}
        files_df = read_files(spark, folder, splitters).withColumnRenamed(
            "part", "content"
        )
    else:
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.html")
            .load(folder)
        )
    return files_df.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )
