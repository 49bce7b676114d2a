"""Parse the text of saved raw CSV files into records and fields.

Spark's CSV reader requires files and cannot distinguish malformed records from valid ones after
an unclosed quote, which these regexes can. All quantifiers are possessive, so matching takes
linear time and constant stack space regardless of field length. A quote that does not open a
field is treated as a literal character.

A large file may be chunked into several rows, each with the header and a ``records_before`` count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.text import empty_to_null
from doorstep.operators.joins import lookup_join
from doorstep.schemas import RAW_COLUMNS
from doorstep.workspace import materialize

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_LENIENT_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
FIELDS_PATTERN = rf"{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+"
_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({FIELDS_PATTERN})"
_FIELD_PATTERN = rf'\G({_QUOTED_PATTERN}"[^,]*+|(?!")[^,]*+),'

# Appended after a record's last field; an unclosed quote stops the parser from reaching it.
# It cannot collide with any raw field text.
_END_SENTINEL = "\n"


def split_records(files_df: DataFrame) -> DataFrame:
    """Return one row per non-header record, and one row per rejected file.

    Valid records populate the raw columns, with null for empty fields. All other rows have a
    ``problem`` (``empty``, ``bad_header`` or ``bad_record``) and the offending ``bad_text``.
    If the input has a ``byte_offsets`` column, each row also gets its ``byte_offset``.
    """
    has_offsets = "byte_offsets" in files_df.columns
    offsets = F.col("byte_offsets") if has_offsets else F.array().cast("array<bigint>")

    def zip_with_offsets(record_texts: Column, byte_offsets: Column) -> Column:
        return F.arrays_zip(
            record_texts.alias("record"), byte_offsets.alias("byte_offset")
        )

    records = F.when(
        F.isnull("problem"), zip_with_offsets(_records_after_header(), offsets)
    ).otherwise(zip_with_offsets(F.array("csv_text"), F.slice(offsets, 1, 0)))
    records_df = (
        _with_header_problem(files_df)
        .select(
            "file_id",
            "records_before",
            "problem",
            F.posexplode(records).alias("at", "each"),
        )
        .select("*", "each.*")
    )
    validated_df = records_df.withColumn(
        "fields", _split_csv_fields(F.col("record"))
    ).withColumn(
        "problem",
        F.coalesce("problem", F.when(~_is_valid_record(F.col("fields")), "bad_record")),
    )
    values = F.when(F.isnull("problem"), F.transform("fields", _unquote_field))
    return validated_df.withColumn("values", values).select(
        "file_id",
        (F.col("records_before") + F.col("at") + 1).alias("record_no"),
        *(["byte_offset"] if has_offsets else []),
        *(F.col("values")[i].alias(name) for i, name in enumerate(RAW_COLUMNS)),
        "problem",
        F.when(F.isnotnull("problem"), F.col("record")).alias("bad_text"),
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's validation status and its valid and malformed record counts.

    For duplicate files, ``copy_of`` identifies the first file with the same content.
    """
    records = F.when(F.isnull("problem"), _records_after_header()).otherwise(F.array())
    valid_records = F.filter(
        records, lambda record: _is_valid_record(_split_csv_fields(record))
    )
    chunk_stats_df = _with_header_problem(files_df).select(
        "file_id",
        "file_name",
        "problem",
        F.size(records).alias("all_records"),
        F.size(valid_records).alias("good_records"),
        F.struct("records_before", F.sha2("csv_text", 256)).alias("digest"),
    )
    file_stats_df = materialize(
        chunk_stats_df.groupBy("file_id", "file_name", "problem").agg(
            F.sum("all_records").alias("all_records"),
            F.sum("good_records").alias("good_records"),
            F.sha2(F.sort_array(F.collect_list("digest")).cast("string"), 256).alias(
                "digest"
            ),
        )
    )
    originals_df = file_stats_df.groupBy("digest").agg(
        F.min("file_id").alias("original")
    )
    bad_record_count = F.col("all_records") - F.col("good_records")
    return lookup_join(file_stats_df, originals_df, ["digest"]).select(
        "file_id",
        "file_name",
        F.coalesce(
            "problem", F.when(bad_record_count > 0, "damaged").otherwise("ok")
        ).alias("verdict"),
        "good_records",
        bad_record_count.alias("bad_records"),
        F.nullif("original", "file_id").alias("copy_of"),
    )


def _with_header_problem(files_df: DataFrame) -> DataFrame:
    """Add each file's ``records`` and a ``problem`` with any file-level rejection reason."""
    header = F.transform(_split_csv_fields(F.get("records", 0)), _unquote_field)
    rejection_reason = F.when(F.size("records") == 0, "empty").when(
        header != F.split(F.lit(",".join((*RAW_COLUMNS, _END_SENTINEL))), ","),
        "bad_header",
    )
    records = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN))
    if "records_before" not in files_df.columns:
        files_df = files_df.withColumn("records_before", F.lit(0))
    return files_df.withColumn("records", records).withColumn(
        "problem", rejection_reason
    )


def _records_after_header() -> Column:
    return F.slice("records", 2, F.size("records"))


def _split_csv_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(f",{_END_SENTINEL},")), F.lit(_FIELD_PATTERN)
    )


def _is_valid_record(fields: Column) -> Column:
    return (F.size(fields) == len(RAW_COLUMNS) + 1) & (
        F.get(fields, len(RAW_COLUMNS)) == _END_SENTINEL
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return empty_to_null(F.when(is_quoted, unquoted).otherwise(field))
