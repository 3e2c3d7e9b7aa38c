"""Rows of the learning tables that would distort features or labels.

Equal rows are folded into one with their number before any rule is looked at, so a
table is scanned once whatever the number of rules, and a row repeated very often
is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnrisk.schema import OUTCOME_LABELS


def _known(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Add ``known_<column>``: whether the value occurs in ``other``."""
    values = other.select(column).distinct().withColumn(f"known_{column}", F.lit(True))
    return rows.join(values, column, "left").withColumn(f"known_{column}", F.col(f"known_{column}").isNotNull())


def audited_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every failing row with its check: ``table_name, check_name, record, n_rows``.

    ``record`` is the row as JSON and ``n_rows`` how many equal rows fail: all of them,
    but for ``repeated`` those beyond the first. A row that fails two checks is there twice.
    """
    distinct = {name: df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_equal")) for name, df in tables.items()}
    sites = tables["vle"].groupBy("id_site").agg(
        (F.count_distinct("activity_type") + F.max(F.col("activity_type").isNull().cast("int"))).alias("n_types"))
    marked = {
        "vle": distinct["vle"].join(sites, "id_site"),
        "student_info": _known(distinct["student_info"], tables["student_vle"], "id_student"),
        "student_vle": _known(_known(distinct["student_vle"], tables["vle"], "id_site"), tables["student_info"], "id_student"),
        "student_assessment": _known(_known(distinct["student_assessment"], tables["assessments"], "id_assessment"),
                                     tables["student_info"], "id_student"),
        "assessments": distinct["assessments"],
    }
    score = F.col("score")
    checks: dict[str, dict[str, Column]] = {
        "vle": {"missing_type": F.col("activity_type").isNull(), "conflicting_type": F.col("n_types") > 1},
        "student_info": {"unmapped_result": ~F.coalesce(F.col("final_result").isin(*OUTCOME_LABELS), F.lit(False)),
                         "no_activity": ~F.col("known_id_student")},
        "student_vle": {"unknown_site": ~F.col("known_id_site"), "unknown_student": ~F.col("known_id_student")},
        "student_assessment": {"unknown_assessment": ~F.col("known_id_assessment"), "unknown_student": ~F.col("known_id_student"),
                               "missing_score": score.isNull(), "score_out_of_range": (score < 0) | (score > 100)},
        "assessments": {},
    }
    found = None
    for name, rows in marked.items():
        n = F.col("n_equal")
        failed = [F.struct(F.lit("repeated").alias("check_name"), (n - 1).alias("n_rows"))]
        failed += [F.struct(F.lit(check).alias("check_name"), F.when(rule, n).otherwise(0).alias("n_rows"))
                   for check, rule in checks[name].items()]
        part = rows.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*tables[name].columns)).alias("record"),
                           F.explode(F.filter(F.array(*failed), lambda f: f["n_rows"] > 0)).alias("f")) \
            .select("table_name", "f.check_name", "record", "f.n_rows")
        found = part if found is None else found.unionByName(part)
    return found


CHECKS = [("vle", "missing_type"), ("vle", "conflicting_type"), ("student_info", "unmapped_result"),
          ("student_info", "no_activity"), ("student_vle", "unknown_site"), ("student_vle", "unknown_student"),
          ("student_assessment", "unknown_assessment"), ("student_assessment", "unknown_student"),
          ("student_assessment", "missing_score"), ("student_assessment", "score_out_of_range")]


def audit_summary(tables: dict[str, DataFrame], failing: DataFrame) -> DataFrame:
    """Failing rows per table and check, zero counts included, with their share of the table."""
    spark = failing.sparkSession
    sizes = {name: df.count() for name, df in tables.items()}
    every = [(t, c, sizes[t]) for t, c in [*((t, "repeated") for t in tables), *CHECKS]]
    counts = failing.groupBy("table_name", "check_name").agg(F.sum("n_rows").alias("n_rows"))
    return (spark.createDataFrame(every, "table_name string, check_name string, size bigint")
            .join(counts, ["table_name", "check_name"], "left")
            .select("table_name", "check_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.when(F.col("size") > 0, F.coalesce("n_rows", F.lit(0)) / F.col("size")).otherwise(0.0).alias("share")))
