"""Jobs keep the tables that later steps need beside their result."""

import numpy as np
import pytest

from learnrisk.plans import feature_jobs
from learnrisk.session import scratch_path
from learnrisk.sources import uploads as up


@pytest.fixture
def out(spark):
    return scratch_path(spark, "outputs-test")


def test_learning_tables(spark, odd, out):
    feature_jobs.load_learning_tables(spark, odd, out)
    assert spark.read.parquet(f"{out}/log").count() == feature_jobs.enrich_activity(spark, odd).count()
    assert "due_date" in spark.read.parquet(f"{out}/submissions").columns


def test_vocabulary(spark, odd, out):
    codes = feature_jobs.label_encoding(spark, odd, out)
    assert sorted(spark.read.parquet(f"{out}/vocabulary").collect()) == sorted(codes.collect())


def test_upload_with_a_repeated_column(spark):
    uploads = spark.createDataFrame([(1, "f.csv", "studentId,max_gap,max_gap\n5,3,4\n")], "upload_id long, file_name string, content string")
    row = up.parse_feature_uploads(uploads)[0].first()
    assert row.studentId == "5" and row.features == {"max_gap": 3.0}
