"""Design-matrix line parsing, including malformed lines made up for the test."""

from __future__ import annotations

from cohortlab.sources.matrix import parse_lines


def test_parse_lines_valid_and_malformed(spark):
    widths = {"w3": 3}
    lines = [
        (1, "w3", "7, 1, 0.5,1.5 , -2", ),       # valid, blanks around fields
        (2, "w3", "8,0,1,2,3,", ),               # one trailing comma is ignored
        (3, "w3", "9,1,1,2", ),                  # too few fields
        (4, "w3", "10,1,1,NaN,3", ),             # NaN field
        (5, "w3", "11,2,1,2,3", ),               # label not 0/1
        (6, "w3", "12,1,1,,3", ),                # empty inner field
        (7, "w3", "13,0,1,2,3,,", ),             # two trailing commas
        (8, "w3", "14,1,1,NA,3", ),              # NA field
    ]
    df = spark.createDataFrame(lines, "line_id long, dataset string, line string")
    out = {r["line_id"]: r for r in parse_lines(df, widths).collect()}
    assert out[1]["valid"] and out[1]["item_id"] == 7 and out[1]["features"] == [0.5, 1.5, -2.0]
    assert out[2]["valid"] and out[2]["label"] == 0 and out[2]["features"] == [1.0, 2.0, 3.0]
    for bad in (3, 4, 5, 6, 7, 8):
        assert not out[bad]["valid"] and out[bad]["features"] is None and out[bad]["item_id"] is None
