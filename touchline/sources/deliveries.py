"""CSV deliveries stored as one row per physical line.

Each delivery file has its own header, possibly in a non-standard field order,
so records are mapped to the staging columns by header name. Lines are split
with built-in regular expressions inside Spark (no Python per line); a line
whose field count differs from its header's is quarantined, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.plans.schema import CSV_HEADERS, RAW_TEXT_COLUMNS
from touchline.sources.csv_records import fields_named

# A comma and the field after it, where quoted parts may hold commas. Nothing matched is
# given back, so a line is scanned once and its length doesn't matter.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def strip_carriage_return(col: str = "line") -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(F.col(col), "\r$", "")


def split_fields(col) -> Column:
    """Split a CSV line into its raw fields (quotes still on), keeping empty fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A raw field's value: quotes removed and ``""`` made ``"``; an empty unquoted field is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .when(field == F.lit(""), F.lit(None).cast("string"))
        .otherwise(field)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every delivery line with its file's header and a ``kind``.

    ``kind`` is ``header`` (lowest line number of the file), ``blank`` (empty
    once the carriage return is dropped), ``record`` (field count equals the
    header's) or ``malformed``. Also returns ``text`` (without carriage
    return), ``crlf``, ``fields`` (values, unquoted) and ``header`` (names).
    """
    prepared = lines.select(
        "file_name",
        "line_no",
        strip_carriage_return().alias("text"),
        F.col("line").endswith("\r").alias("crlf"),
    ).withColumn("fields", F.transform(split_fields(F.col("text")), unquote))
    headers = (
        prepared.groupBy("file_name")
        .agg(F.min(F.struct("line_no", "fields")).alias("h"))
        .select(
            "file_name",
            F.col("h.line_no").alias("header_line_no"),
            F.col("h.fields").alias("header"),
        )
    )
    joined = prepared.join(headers, "file_name")
    kind = (
        F.when(F.col("line_no") == F.col("header_line_no"), F.lit("header"))
        .when(F.col("text") == F.lit(""), F.lit("blank"))
        .when(F.size("fields") == F.size("header"), F.lit("record"))
        .otherwise(F.lit("malformed"))
    )
    return joined.select(
        "file_name",
        "line_no",
        "text",
        "crlf",
        "header",
        F.size("fields").alias("field_count"),
        "fields",
        kind.alias("kind"),
    )


def records_by_header(classified: DataFrame) -> DataFrame:
    """Record lines as staging columns, each field taken by its header name."""
    records = classified.filter(F.col("kind") == "record").withColumn("cells", fields_named(CSV_HEADERS, "header", "fields"))
    return records.select("file_name", "line_no", *[F.get("cells", F.lit(i)).alias(column) for i, column in enumerate(RAW_TEXT_COLUMNS)])


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Non-blank, non-header lines whose field count differs from the header's."""
    return classified.filter(F.col("kind") == "malformed").select(
        "file_name",
        "line_no",
        F.col("text").alias("line"),
        "field_count",
        F.size("header").alias("expected_fields"),
    )


def delivery_file_summary(classified: DataFrame) -> DataFrame:
    """Per file: line counts by kind, repeated record lines, header order and line endings.

    Equal lines of a file are counted first. All but one of them repeat an earlier
    line, or all of them if the header, which comes first, reads the same.
    """
    kind = F.col("kind")
    standard = F.array(*[F.lit(h) for h in CSV_HEADERS])
    per_text = classified.groupBy("file_name", "text").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "record").alias("records"),
        F.count_if(kind == "blank").alias("blank_lines"),
        F.count_if(kind == "malformed").alias("malformed"),
        F.count_if(kind == "header").alias("headers"),
        F.max(F.when(kind == "header", F.col("header") == standard)).alias("standard_order"),
        F.max("crlf").alias("crlf"),
    )
    repeated = F.greatest(F.col("records") - F.when(F.col("headers") > 0, 0).otherwise(1), F.lit(0))
    return per_text.withColumn("repeated", repeated).groupBy("file_name").agg(
        *[F.sum(c).alias(c) for c in ("lines", "records", "blank_lines", "malformed", "repeated")],
        F.max("standard_order").alias("standard_order"),
        F.max("crlf").alias("crlf"),
    )
