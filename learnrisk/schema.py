"""Table schemas, feature names and fixed lookup values shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

EPS = 1e-6

VLE = T.StructType([
    T.StructField("id_site", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("week_from", T.IntegerType()),
    T.StructField("week_to", T.IntegerType()),
])

ASSESSMENTS = T.StructType([
    T.StructField("id_assessment", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("assessment_type", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

STUDENT_INFO = T.StructType([
    T.StructField("id_student", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("highest_education", T.StringType()),
    T.StructField("imd_band", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("num_of_prev_attempts", T.IntegerType()),
    T.StructField("studied_credits", T.IntegerType()),
    T.StructField("disability", T.StringType()),
    T.StructField("final_result", T.StringType()),
])

STUDENT_VLE = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("id_student", T.LongType()),
    T.StructField("id_site", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("sum_click", T.IntegerType()),
])

STUDENT_ASSESSMENT = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("id_assessment", T.LongType()),
    T.StructField("id_student", T.LongType()),
    T.StructField("date_submitted", T.IntegerType()),
    T.StructField("is_banked", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("date", T.IntegerType()),
    T.StructField("sumClick", T.IntegerType()),
    T.StructField("activityType", T.StringType()),
])

REQUEST_ASSESSMENT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("dateSubmitted", T.IntegerType()),
    T.StructField("dueDate", T.IntegerType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("studentId", T.StringType()),
    T.StructField("VLELogs", T.ArrayType(REQUEST_LOG)),
    T.StructField("assessments", T.ArrayType(REQUEST_ASSESSMENT)),
    T.StructField("gender", T.IntegerType()),
    T.StructField("ageBand", T.IntegerType()),
    T.StructField("highestEducation", T.IntegerType()),
    T.StructField("numPrevAttempts", T.IntegerType()),
    T.StructField("studiedCredits", T.IntegerType()),
    T.StructField("disability", T.IntegerType()),
])

FEATURE_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

ATTRIBUTION = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("shap", T.DoubleType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("id_student", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("stress_prob", T.DoubleType()),
    T.StructField("risk_threshold", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("attributions", T.ArrayType(ATTRIBUTION)),
])

RESPONSE_LOG = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("processedAt", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "student_info": STUDENT_INFO,
    "student_vle": STUDENT_VLE,
    "vle": VLE,
    "student_assessment": STUDENT_ASSESSMENT,
    "assessments": ASSESSMENTS,
    "score_requests": SCORE_REQUESTS,
    "feature_uploads": FEATURE_UPLOADS,
    "prediction_log": PREDICTION_LOG,
    "response_log": RESPONSE_LOG,
}

LEARNING_TABLES = ("student_info", "student_vle", "vle", "student_assessment", "assessments")

# The 23 activity features, in model order.
ACTIVITY_FEATURES = [
    "total_clicks", "mean_clicks", "std_clicks", "max_clicks", "min_clicks", "n_sessions",
    "mean_gap", "std_gap", "max_gap", "engagement_cliff",
    "first_access", "last_access", "active_span", "activity_rate",
    "late_drop", "click_slope", "cv_clicks",
    "n_activity_types", "activity_entropy", "quiz_ratio", "forum_ratio",
    "abandon_rate", "rolling_vol_7d",
]

# The 8 assessment features, in model order.
ASSESSMENT_FEATURES = [
    "mean_score", "std_score", "min_score", "max_score", "n_submitted", "fail_rate",
    "score_slope", "late_submit",
]

# The 6 profile features, in model order.
PROFILE_FEATURES = [
    "gender", "age_band", "highest_education", "num_of_prev_attempts", "studied_credits",
    "disability",
]

MODEL_FEATURES = ACTIVITY_FEATURES + ASSESSMENT_FEATURES + PROFILE_FEATURES
SEQUENCE_FEATURE = "LSTM_prob"
MODEL_FEATURES_WITH_SEQUENCE = MODEL_FEATURES + [SEQUENCE_FEATURE]

# Categorical profile columns coded by their sorted vocabulary.
CATEGORICAL_PROFILE = ["gender", "age_band", "highest_education", "disability"]

# Final results and the at-risk label they map to.
OUTCOME_LABELS = {"Pass": 0, "Distinction": 0, "Fail": 1, "Withdrawn": 1}

# Fixed activity codes used when scoring requests.
SERVING_ACTIVITY_CODES = {
    "resource": 0, "quiz": 1, "forumng": 2, "homepage": 3, "oucontent": 4, "subpage": 5,
    "dataplus": 6,
}

# Profile codes assumed for a request that leaves them out.
REQUEST_DEFAULTS = {
    "gender": 1, "age_band": 1, "highest_education": 1, "num_of_prev_attempts": 0,
    "studied_credits": 60, "disability": 0,
}

# Feature families for the ablation study.
FEATURE_FAMILIES = {
    "session": ["total_clicks", "mean_clicks", "std_clicks", "max_clicks", "min_clicks",
                "n_sessions", "cv_clicks", "abandon_rate"],
    "temporal": ["mean_gap", "std_gap", "max_gap", "engagement_cliff", "active_span",
                 "activity_rate", "late_drop", "click_slope", "rolling_vol_7d",
                 "first_access", "last_access"],
    "activity_type": ["n_activity_types", "activity_entropy", "quiz_ratio", "forum_ratio"],
    "assessment": list(ASSESSMENT_FEATURES),
    "demographics": list(PROFILE_FEATURES),
    "sequence": [SEQUENCE_FEATURE],
}

SEQUENCE_LENGTH = 30
SEQUENCE_CHANNELS = ["sum_click", "day_of_week", "week_num", "activity_enc"]
