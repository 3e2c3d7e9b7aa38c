"""Upload parsing against Python's csv module on made-up files."""

import csv
import io

from learnrisk.schema import MODEL_FEATURES_WITH_SEQUENCE
from learnrisk.sources.uploads import align_features, parse_feature_uploads

# Made-up uploads for the test: a BOM, CRLF endings, quotes, empty and n/a
# cells, a short line, a blank line, an unknown column and repeated ids.
GOOD = ('﻿studentId,total_clicks,"mean_clicks",unknown_col,LSTM_prob\r\n'
        '101,5,1.5,zzz,0.25\r\n'
        '"102",,n/a,x,\r\n'
        '\r\n'
        '101,7\r\n'
        '"10,3",abc,2e1,y,1\n')
NO_ID = "studentid,total_clicks\n1,2\n"
WRONG_DELIMITER = "studentId;total_clicks;mean_clicks\n1;2;3\n"
TOO_WIDE = "studentId,total_clicks\n1,2,3\n"


def _expected(content):
    text = content.lstrip("﻿")
    lines = [ln for ln in text.splitlines() if ln.strip()]
    rows = list(csv.reader(io.StringIO("\n".join(lines))))
    header, data = rows[0], rows[1:]
    out = []
    for i, r in enumerate(data, start=1):
        feats = {}
        for j, h in enumerate(header):
            if h in MODEL_FEATURES_WITH_SEQUENCE:
                cell = r[j].strip() if j < len(r) else None
                try:
                    feats[h] = float(cell) if cell not in (None, "", "n/a") else None
                except ValueError:
                    feats[h] = None
        out.append((i, r[header.index("studentId")], feats))
    return out


def test_parse_matches_csv_reader(spark):
    df = spark.createDataFrame(
        [(1, "good.csv", GOOD), (2, "noid.csv", NO_ID), (3, "semi.csv", WRONG_DELIMITER),
         (4, "wide.csv", TOO_WIDE)],
        "upload_id bigint, file_name string, content string")
    parsed, rejected = parse_feature_uploads(df)
    got = sorted((r.line_no, r.studentId, dict(r.features))
                 for r in parsed.where("upload_id = 1").collect())
    assert got == sorted(_expected(GOOD), key=lambda t: t[0])
    assert parsed.where("upload_id <> 1").count() == 0
    reasons = {r.upload_id: r.reason for r in rejected.collect()}
    assert reasons == {2: "missing_student_id", 3: "missing_student_id", 4: "unparsable"}


def test_align_is_column_order_free(spark):
    a = "studentId,total_clicks,mean_clicks\n7,3,4\n"
    b = "mean_clicks,studentId,total_clicks\n4,7,3\n"
    df = spark.createDataFrame([(1, "a", a), (2, "b", b)],
                               "upload_id bigint, file_name string, content string")
    rows = {r.upload_id: r.x for r in align_features(parse_feature_uploads(df)[0]).collect()}
    assert rows[1] == rows[2]
    assert len(rows[1]) == 38 and rows[1][0] == 3.0 and rows[1][1] == 4.0
    assert sum(rows[1]) == 7.0
