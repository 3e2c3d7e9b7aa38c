"""Uploaded feature files: CSV text stored in a column, parsed with Spark functions.

Each upload row holds a whole file. Lines are split and fields cut on commas
outside double quotes with built-in string and array functions, so parsing
stays inside the JVM; one upload is parsed by one task, and its size is
bounded by what a user can upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnrisk.schema import MODEL_FEATURES_WITH_SEQUENCE

# A comma followed by an even number of double quotes up to the end of the line.
_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _fields(line: Column) -> Column:
    raw = F.split(line, _FIELD_SPLIT, -1)
    return F.transform(raw, lambda f: F.when(
        F.startswith(F.trim(f), F.lit('"')) & F.endswith(F.trim(f), F.lit('"'))
        & (F.length(F.trim(f)) >= 2),
        F.replace(F.substring(F.trim(f), 2, F.length(F.trim(f)) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f))


def _number(cell: Column) -> Column:
    text = F.trim(cell)
    value = text.try_cast("double")
    return (F.when((text == "") | (F.lower(text) == "n/a"), F.lit(None).cast("double"))
            .when(F.isnan(value), F.lit(None).cast("double"))
            .otherwise(value))


def _lines(uploads: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("content"), "^\\uFEFF", "")
    lines = F.filter(F.split(text, "\r?\n", -1), lambda s: F.trim(s) != "")
    return uploads.select("upload_id", "file_name", lines.alias("lines"))


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Per upload: header fields, data lines, accepted flag and rejection reason.

    An upload is rejected when no header field is exactly 'studentId' or a
    data line has more fields than the header (for example a file written
    with another delimiter, or broken quoting).
    """
    x = _lines(uploads)
    header = _fields(F.element_at(F.col("lines"), 1))
    data = F.slice(F.col("lines"), 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    x = x.select("upload_id", "file_name",
                 F.when(F.size("lines") > 0, header).alias("header"), data.alias("data"))
    too_wide = F.exists("data", lambda line: F.size(_fields(line)) > F.size("header"))
    reason = (F.when(F.col("header").isNull() | ~F.array_contains("header", "studentId"),
                     F.lit("missing_student_id"))
              .when(too_wide, F.lit("unparsable")))
    return x.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def parse_feature_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(data lines of accepted uploads, rejected uploads with reason).

    A data line becomes upload_id, line_no (1 = first data line), studentId
    and a map from each known feature column to its value as double (null
    for empty, 'n/a' or non-numeric cells). Unknown columns are ignored.
    """
    checked = check_uploads(uploads)
    rejected = checked.where(~F.col("accepted")).select("upload_id", "file_name", "reason")
    ok = checked.where(F.col("accepted"))
    rows = ok.select("upload_id", "header", F.posexplode("data").alias("pos", "line"))
    fields = _fields(F.col("line"))
    known = F.array(*[F.lit(c) for c in MODEL_FEATURES_WITH_SEQUENCE])
    pairs = F.transform("header", lambda h, i: F.struct(
        h.alias("key"), _number(F.try_element_at(F.col("__f"), i + 1)).alias("value")))
    # Of columns with the same name the first counts.
    features = F.map_from_entries(F.filter(pairs, lambda e, i: F.array_contains(known, e["key"])
                                           & (F.array_position("header", e["key"]) == i + 1)))
    sid_at = F.array_position("header", "studentId").cast("int")
    parsed = (rows.withColumn("__f", fields)
              .select("upload_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                      F.try_element_at(F.col("__f"), sid_at).alias("studentId"),
                      features.alias("features")))
    return parsed, rejected


def align_features(parsed: DataFrame) -> DataFrame:
    """Model-order vector of 38 doubles; absent or null features are 0."""
    x = F.array(*[F.coalesce(F.col("features")[c], F.lit(0.0))
                  for c in MODEL_FEATURES_WITH_SEQUENCE])
    return parsed.select("upload_id", "line_no", "studentId", x.alias("x"))
