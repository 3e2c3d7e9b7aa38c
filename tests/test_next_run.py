"""Accuracy on the next course run."""

from pyspark.sql import functions as F

from learnrisk.operators.features import early_warning_features, enrolment_features
from learnrisk.operators.labels import outcome_labels
from learnrisk.plans import evaluation_jobs
from learnrisk.sources.tables import load_tables


def test_terms_add_up(spark, sf001):
    found = evaluation_jobs.next_run_accuracy(spark, sf001).orderBy("code_presentation").collect()
    sizes = outcome_labels(load_tables(spark, sf001)["student_info"]).select(
        "id_student", "code_module", "code_presentation").distinct().groupBy("code_presentation").count()
    sizes = dict(map(tuple, sizes.collect()))
    assert [r.code_presentation for r in found] == sorted(sizes)[1:]
    seen = 0
    for before, r in zip(sorted(sizes), found):
        seen += sizes[before]
        assert (r.n_train, r.n_test) == (seen, sizes[r.code_presentation])
        assert min(r.n_train, r.n_test) < 200 or r.auc >= 0.85


def test_features_of_one_run_are_those_of_its_rows(spark, sf0001):
    tables = load_tables(spark, sf0001)
    run = tables["student_vle"].groupBy("code_module", "code_presentation").count().orderBy(F.desc("count")).first()
    here = (F.col("code_module") == run.code_module) & (F.col("code_presentation") == run.code_presentation)
    alone = {**tables, "student_vle": tables["student_vle"].where(here),
             "student_assessment": tables["student_assessment"].join(tables["assessments"].where(here), "id_assessment", "left_semi")}
    expected = early_warning_features(alone).toPandas().set_index("id_student").sort_index()
    found = enrolment_features(tables).where((F.col("id_student.code_module") == run.code_module)
                                             & (F.col("id_student.code_presentation") == run.code_presentation))
    found = found.withColumn("id_student", F.col("id_student.id_student")).toPandas().set_index("id_student").sort_index()
    assert len(found) and found.astype(float).round(6).equals(expected.astype(float).round(6))
