"""Validates uploaded rating files and upserts them into the current ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.ratings import exceeds_int32
from roamrank.functions.text import clean_field, matches_fully
from roamrank.operators import sizing
from roamrank.sources.csv_files import RATING_COLUMNS

HEADER = tuple(header for header, _, _ in RATING_COLUMNS)
_HEADER_LINE = ",".join(HEADER)

SKIPPED_STATUSES = ("blank", "header")
REJECTED_STATUSES = ("field_count", "bad_id", "bad_rating")

# At most 18 digits, so that every id fits in 64 bits.
_ID_PATTERN = "[0-9]{1,18}"
# A decimal number from 1 to 5.
_RATING_PATTERN = r"0*(?:[1-4](?:\.[0-9]+)?|5(?:\.0+)?)"

# Column types from the narrowest to the widest.
_TYPES = ("int", "bigint", "double", "string")


def parse(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, for ``ok`` lines, ``user_id``, ``dest_id`` and ``rating``.

    Lines are validated independently, so files of any size and their headers need no shuffle.
    """
    user_id, dest_id, rating = map(F.col, HEADER)
    status = (
        F.when(
            F.col("line").isNull() | ((F.col("num_fields") == 1) & (user_id == "")),
            "blank",
        )
        .when(F.col("is_header"), "header")
        .when(F.col("num_fields") != len(HEADER), "field_count")
        .when(
            ~(
                matches_fully(user_id, _ID_PATTERN)
                & matches_fully(dest_id, _ID_PATTERN)
            ),
            "bad_id",
        )
        .when(~matches_fully(rating, _RATING_PATTERN), "bad_rating")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    validated = _with_columns_no_inline(_with_fields(lines), status=status)
    return validated.select(
        *lines.columns,
        "status",
        F.when(is_ok, user_id.cast("bigint")).alias("user_id"),
        F.when(is_ok, dest_id.cast("bigint")).alias("dest_id"),
        F.when(is_ok, rating.cast("double")).alias("rating"),
    )


def extract_user_id() -> Column:
    """Parse a line's first field as a user id, ignoring the rest. Return null if it is invalid."""
    first_field = clean_field(F.substring_index("line", ",", 1))
    return F.when(
        matches_fully(first_field, _ID_PATTERN), first_field.try_cast("bigint")
    )


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Return valid lines as typed ratings with their source file and line number."""
    columns = ("user_id", "dest_id", "rating", "file_name", "line_no")
    return parsed.filter(F.col("status") == "ok").select(*columns)


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection ``reason``."""
    rejected = parsed.filter(F.col("status").isin(*REJECTED_STATUSES))
    return rejected.select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def tally(parsed: DataFrame) -> DataFrame:
    """Count the accepted, skipped and rejected lines per file."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") == "ok").alias("num_good"),
        F.count_if(F.col("status").isin(*SKIPPED_STATUSES)).alias("num_skipped"),
        F.count_if(F.col("status").isin(*REJECTED_STATUSES)).alias("num_rejected"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and count its non-empty and empty values."""
    is_data = (F.col("num_fields") == len(HEADER)) & ~F.col("is_header")

    def profile_column(name: str) -> Column:
        has_value = is_data & (F.col(name) != "")
        max_type_index = F.coalesce(
            F.max(F.when(has_value, _type_index(F.col(name)))), F.lit(len(_TYPES) - 1)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.get(F.lit(list(_TYPES)), max_type_index).alias("inferred_type"),
            F.count_if(has_value).alias("num_values"),
            F.count_if(is_data & ~has_value).alias("num_empty"),
        )

    column_profiles = F.array(*map(profile_column, HEADER)).alias("columns")
    per_file = _with_fields(lines).groupBy("file_name").agg(column_profiles)
    return per_file.select("file_name", F.inline("columns"))


def current_ratings(valid: DataFrame) -> DataFrame:
    """Deduplicate to the latest ``rating`` and ``rated_at`` per user-destination pair.

    Null timestamps count as oldest, and ties keep the higher rating. The aggregation is
    associative: reapplying it to partial results is equivalent to applying it to the whole table,
    so it is also used for upserts.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    deduplicated = valid.groupBy("user_id", "dest_id").agg(latest)
    return deduplicated.select("user_id", "dest_id", "latest.rating", "latest.rated_at")


def merge(current: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert each pair's last uploaded rating into ``current`` and add the ``change`` type."""
    last_rating = F.max_by("rating", F.struct("file_name", "line_no"))
    latest_uploads = uploaded.groupBy("user_id", "dest_id").agg(
        last_rating.alias("uploaded")
    )
    change_type = (
        F.when(F.col("rating").isNull(), "inserted")
        .when(F.col("uploaded") != F.col("rating"), "updated")
        .otherwise("unchanged")
    )
    return current.join(latest_uploads, ["user_id", "dest_id"], "full").select(
        "user_id",
        "dest_id",
        F.coalesce("uploaded", "rating").alias("rating"),
        change_type.alias("change"),
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``num_fields``, ``is_header`` and the cleaned leading fields, named after ``HEADER``."""
    fields = {
        name: clean_field(F.get("parts", index)) for index, name in enumerate(HEADER)
    }
    split_lines = sizing.repartition_for_compute(lines, "line_no").withColumn(
        "parts", F.split("line", ",")
    )
    parsed = _with_columns_no_inline(split_lines, num_fields=F.size("parts"), **fields)
    is_header = (F.col("num_fields") == len(HEADER)) & (
        F.concat_ws(",", *HEADER) == _HEADER_LINE
    )
    return parsed.withColumn("is_header", is_header)


def _with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that filter pushdown cannot inline and recompute them."""
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", F.inline(F.array(struct_col)))


def _type_index(value: Column) -> Column:
    as_bigint = value.try_cast("bigint")
    integer_type_index = (
        F.when(~exceeds_int32(as_bigint), _TYPES.index("int"))
        .when(as_bigint.isNotNull(), _TYPES.index("bigint"))
        .otherwise(_TYPES.index("double"))
    )
    return (
        F.when(matches_fully(value, "-?[0-9]+"), integer_type_index)
        .when(matches_fully(value, r"-?[0-9]+\.[0-9]+"), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
