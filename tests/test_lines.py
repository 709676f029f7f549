"""Tests for line parsing and text file I/O. The malformed lines are synthetic test data."""

from __future__ import annotations

import math
import re
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from strayfinder.functions.properties import extract_json_number
from strayfinder.operators import parsing
from strayfinder.sources.tables import create_local_df
from strayfinder.sources.text import read_lines, write_lines, write_outliers
from tests.helpers import make_points_df
from tests.odd_tables import EDGE_CASE_LINES

# Each case is (raw line, lenient parser result, strict parser result, audit defect code).
PARSE_CASES = [
    ("1.0,2.0", (1.0, 2.0), (1.0, 2.0), None),
    ("3.5,-4e1", (3.5, -40.0), (3.5, -40.0), None),
    (" 5 , 6 ", (5.0, 6.0), (5.0, 6.0), None),
    (",7.0", "incomplete", "incomplete", 2),
    ("8.0,", "incomplete", "incomplete", 3),
    ("9.0", "incomplete", "incomplete", 1),
    ("", "incomplete", "incomplete", 1),
    (",", "incomplete", "incomplete", 2),
    ("1,2,3", (1.0, 2.0), "incomplete", None),
    ("1,2,", (1.0, 2.0), "incomplete", 3),
    (",1,2", "unparsable", "incomplete", 2),
    ("1,,2", "unparsable", "incomplete", None),
    ("x,y", "unparsable", "unparsable", None),
    ("NaN,1", "unparsable", "unparsable", None),
    ("1e999,1", "unparsable", "unparsable", None),
    ("1,,", "incomplete", "incomplete", 3),
    (",7,", "incomplete", "incomplete", 2),
]


def make_lines_df(spark, raw_lines):
    return create_local_df(spark, zip(raw_lines), "raw_line string")


def collect_parse_results(lines, strict=False):
    rows = parsing.classify_lines(lines, strict).collect()
    return {
        row.raw_line: (row.x, row.y) if row.kind == "point" else row.kind
        for row in rows
    }


def test_parsers_and_audit_classify_known_lines(spark):
    lines = make_lines_df(spark, [line for line, *_ in PARSE_CASES])
    lenient = collect_parse_results(lines)
    strict = collect_parse_results(lines, strict=True)
    defects = dict(parsing.classify_malformed_lines(lines).collect())
    assert [
        (line, lenient[line], strict[line], defects.get(line))
        for line, *_ in PARSE_CASES
    ] == PARSE_CASES
    assert parsing.count_lines(lines).first().n_lines == len(PARSE_CASES)


def test_parser_matches_split_reference_on_all_short_lines(spark):
    def parse_with_split(line):
        fields = line.rstrip(",").split(",")
        if len(fields) < 2 or (len(fields) == 2 and not fields[0]):
            return "incomplete"
        try:
            return float(fields[0]), float(fields[1])
        except ValueError:
            return "unparsable"

    raw_lines = [
        "".join(chars)
        for length in range(7)
        for chars in product(",1.e- ", repeat=length)
    ]
    assert collect_parse_results(make_lines_df(spark, raw_lines)) == {
        line: parse_with_split(line) for line in raw_lines
    }


def test_filter_complete_lines_is_idempotent(spark):
    filtered_df = parsing.filter_complete_lines(make_lines_df(spark, EDGE_CASE_LINES))
    assert parsing.filter_complete_lines(filtered_df).collect() == filtered_df.collect()


@pytest.mark.parametrize(
    ("parse", "line"),
    [
        (parsing.parse_points, "x,y"),
        (parsing.parse_points, ",1,2"),
        (parsing.parse_points, "1e999,1"),
        (parsing.parse_points_strict, "NaN,1"),
    ],
)
def test_fail_fast_raises_on_unparsable_line(spark, tmp_path, parse, line):
    (tmp_path / "in.txt").write_text(f"1,2\n{line}\n")
    with pytest.raises(
        SparkRuntimeException, match=re.escape(f"unparsable line: {line}")
    ):
        parse(read_lines(spark, str(tmp_path)), fail=True).collect()


@pytest.mark.parametrize("parse", [parsing.parse_points, parsing.parse_points_strict])
def test_fail_fast_skips_incomplete_lines(spark, parse):
    lines = make_lines_df(spark, ["8.0,", ",7", "", "1,2"]).repartition(2)
    assert parse(lines, fail=True).collect() == [(1.0, 2.0)]


def test_read_lines_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(b"1,2\r\n\n3,\r4,5")
    assert [line for (line,) in read_lines(spark, str(tmp_path)).collect()] == [
        "1,2",
        "",
        "3,",
        "4,5",
    ]


def test_lines_round_trip_through_text_files(spark, tmp_path):
    raw_lines = ["\N{BYTE ORDER MARK}1,2", *EDGE_CASE_LINES, ""]
    write_lines(make_lines_df(spark, raw_lines), str(tmp_path / "lines"))
    actual = read_lines(spark, str(tmp_path / "lines")).collect()
    assert sorted(line for (line,) in actual) == sorted(raw_lines)


def test_outliers_round_trip_without_precision_loss(spark, tmp_path):
    points = [(300.0, -9.0), (0.1 + 0.2, 1e7), (math.pi, -1e-9), (300.0, -9.0)]
    write_outliers(make_points_df(spark, points), str(tmp_path / "out"))
    lines = [line for (line,) in read_lines(spark, str(tmp_path / "out")).collect()]
    assert "(300.0,-9.0)" in lines
    assert sorted(tuple(map(float, line[1:-1].split(","))) for line in lines) == sorted(
        points
    )


def test_extract_json_number_accepts_only_top_level_numbers(spark):
    valid_cases = {'{"k": 7}': 7.0, ' {"a": [1], "a": 2, "k": -2.5e1} ': -25.0}
    invalid_cases = [
        '{"k": "7"}',
        '{"k": true}',
        '{"a": {"k": 7}}',
        '{"k": 7',
        '{"k": 7} x',
        "{'k': 7}",
    ]
    invalid_cases += [
        '[{"k": 7}]',
        '{"k": 7, "a": }',
        '{"k": 07}',
        '{"k": 7},{"_end": 0}]',
        "",
        None,
    ]
    invalid_cases += [
        '{"k": {"k": 7}}',
        '{"k": [{"k": 7}]}',
        '{"k": "NaN"}',
        '{"k": ""}',
        '{"k": 7,}',
    ]
    json_df = create_local_df(
        spark, zip([*valid_cases, *invalid_cases]), "props string"
    )
    actual = json_df.select("props", extract_json_number(col("props"), "k")).collect()
    assert dict(actual) == valid_cases | dict.fromkeys(invalid_cases)
