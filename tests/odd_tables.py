"""Small input tables that cover edge cases. All rows are synthetic test data."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from strayfinder.sources.tables import SCHEMAS, table_path

MARCH = datetime(2024, 3, 1, tzinfo=UTC)
APRIL = datetime(2024, 4, 1, tzinfo=UTC)

# Synthetic lines, deliberately corrupted for the tests.
_VALID_LINES = [
    "1.0,2.0",
    "3.5,-4e1",
    " 5 , 6 ",
    "\t+.5,007.\t",
    "1,2,3",
    "1,2,",
    "1,2,,,",
    "1e-999,-0",
]
_INCOMPLETE_LINES = [",7.0", "8.0,", "9.0", "", "   ", ",", ",,", "1,,", ",7,", "1;2"]
_EMPTY_FIELD_LINES = [",1,2", ",,2", "1,,2", " ,7"]
_NON_NUMERIC_LINES = [
    "x,y",
    "NaN,1",
    "1,Infinity",
    "1e999,1",
    '"1","2"',
    "1.2.3,4",
    "-,.",
]
_MALFORMED_NUMBER_LINES = [
    "1d,2",
    "0x1p3,2",
    "1_000,2",
    "1,2e",
    "1 2,3",
    "1,2\x0b",
    "1,2\x85",
]
_LONG_LINES = ["1,2," + "z" * 30_000, "0" * 20_000 + "1,2", "9" * 20_000 + "x,2"]
_NON_ASCII_LINES = [
    "1\N{FULLWIDTH COMMA}2",
    "1,2\N{LINE SEPARATOR}",
    "\N{BYTE ORDER MARK}1,2",
    "\N{MINUS SIGN}1,2",
    "\N{FULLWIDTH DIGIT ONE},2",
    "1,\N{NO-BREAK SPACE}2",
]
EDGE_CASE_LINES = (
    _VALID_LINES
    + _INCOMPLETE_LINES
    + _EMPTY_FIELD_LINES
    + _NON_NUMERIC_LINES
    + _MALFORMED_NUMBER_LINES
    + _LONG_LINES
    + _NON_ASCII_LINES
)

_NUMERIC_PROPS = ['{"k": 2.5e1}', ' {"a": 1, "k": -0.25} ', '{"\\u006b": 7}']
_MISSING_KEY_PROPS = [None, "null", "7", "[7]", "{}", '{"K": 7}', '{"a": {"k": 7}}']
_NON_NUMERIC_PROPS = [
    '{"k": "7"}',
    '{"k": null}',
    '{"k": true}',
    '{"k": [7]}',
    '{"k": 1e999}',
]
_MALFORMED_PROPS = [
    "",
    '{"k": 7',
    '{"k": 7} x',
    '{"k": 7}]',
    "{'k': 7}",
    '{"k": 7}, {"k": 8}',
]
EDGE_CASE_PROPS = (
    _NUMERIC_PROPS + _MISSING_KEY_PROPS + _NON_NUMERIC_PROPS + _MALFORMED_PROPS
)

_INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (1.0, math.inf),
    (-math.inf, 1e9),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_arrow_table(name: str, records: list[tuple]) -> pa.Table:
    fields = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def catalog() -> dict[str, list[tuple]]:
    """Build models with duplicate and distant centres, cluster ID gaps, and tied deployment times."""
    rng = np.random.default_rng(1)
    main_centers = {
        0: (0.25, 0.25),
        1: (0.75, 0.25),
        2: (0.25, 0.25),
        4: (0.25, 0.75),
        7: (0.75, 0.75),
    }
    main_centers |= {
        8: (3.0, 3.0),
        9: (-3.0, -3.0),
        11: (-3.0, 3.0),
        12: (3.0, -3.0),
        9000: (90.0, 90.0),
    }
    models = [("main", MARCH + timedelta(20), 0.0, 128.0, 0.0, 1024.0)]
    centers = [
        ("main", cluster_no, *center) for cluster_no, center in main_centers.items()
    ]
    other_model_specs = {
        "previous": (12, 10),
        "early": (6, 10),
        "k5": (5, 2),
        "k10": (10, 0),
        "k20": (20, 0),
        "k50": (50, 0),
    }
    for name, (k, deploy_day) in other_model_specs.items():
        models.append(
            (
                name,
                MARCH + timedelta(deploy_day) if deploy_day else None,
                -8.0,
                120.0,
                16.0,
                1000.0,
            )
        )
        centers += [
            (name, cluster_no, *center)
            for cluster_no, center in enumerate(rng.random((k, 2)).tolist())
        ]
    return {"models": models, "model_centers": centers}


def rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(2)
    points = _make_points(rng)
    return catalog() | {
        "points": points,
        "point_lines": _make_lines(rng),
        "point_stream": _make_messages(rng),
        "point_reviews": _make_reviews(rng, [point[0] for point in points]),
        "feature_vectors": _make_vectors(rng),
        "events": _make_events(rng),
    }


def _make_coordinates(rng: np.random.Generator) -> list[tuple]:
    blobs = [
        center + rng.standard_t(3, (150, 2)) * (2, 16)
        for center in [(32, 256), (96, 256), (96, 768)]
    ]
    duplicates = [(30.1, 250.3)] * 300
    equal_scores = [(400.3, 3000.7)] * 40
    borderline_cluster = [(-384.1, -3072.1)] * 16 + [(-300.0, -2900.0)]
    equidistant = [(64.0, 256.0), (64.0, 512.0), (0.0, 0.0), (-0.0, 0.0)]
    singleton_cluster = [(-380.0, 3000.0)]
    coordinates = [
        *map(tuple, np.concatenate(blobs).tolist()),
        *duplicates,
        *equal_scores,
        *borderline_cluster,
    ]
    coordinates += equidistant + singleton_cluster + _INVALID_COORDINATES
    return [coordinates[i] for i in rng.permutation(len(coordinates))]


def _make_source_id(index: int) -> int | None:
    return [None, 1, 1, 1, 2, 2**40, -5][index % 7] if index > 2 else 100 + index


def _make_points(rng: np.random.Generator) -> list[tuple]:
    return [
        (
            (i - 400) * 3**29,
            _make_source_id(i),
            MARCH + timedelta(hours=i) if i % 31 else None,
            *position,
        )
        for i, position in enumerate(_make_coordinates(rng))
    ]


def _make_lines(rng: np.random.Generator) -> list[tuple]:
    lines = [
        "\N{BYTE ORDER MARK},1",
        *EDGE_CASE_LINES,
        *(f"{x},{y}" for x, y in _make_coordinates(rng)),
        *EDGE_CASE_LINES,
    ]
    return [
        (
            i // 40,
            i % 40 + 1,
            _make_source_id(i // 20),
            MARCH + timedelta(minutes=345 * (i // 40 * 7 % 11)),
            line,
        )
        for i, line in enumerate(lines)
    ]


def _make_messages(rng: np.random.Generator) -> list[tuple]:
    delays = [
        timedelta(0),
        timedelta(hours=2),
        timedelta(hours=2, microseconds=1),
        timedelta(3),
        timedelta(-1),
    ]
    messages = []
    for i, position in enumerate(_make_coordinates(rng)):
        arrival_time = APRIL + timedelta(minutes=10 * i) + timedelta(3) * (i > 500)
        messages.append(
            (
                i,
                _make_source_id(i),
                arrival_time - delays[i % 5] if i % 23 else None,
                arrival_time,
                *position,
            )
        )
    # Alerts in a cluster with no baseline. The last one arrives late and merges the first two bursts.
    for i, minutes in enumerate([0, 0, 60, 90, 120.001, 30]):
        event_time = APRIL + timedelta(minutes=minutes)
        messages.append(
            (-1 - i, 77, event_time, APRIL + timedelta(1.5 * i), 384.0 + i, -3072.0)
        )
    return messages + messages[::9] + messages[-1:] * 400


def _make_reviews(rng: np.random.Generator, point_ids: list[int]) -> list[tuple]:
    reviewed_ids = [*rng.choice(point_ids, 1500).tolist(), 12345]
    return [
        (
            i,
            point_id,
            MARCH + timedelta(int(rng.integers(19, 23))),
            [True, False, False, None][i % 4],
        )
        for i, point_id in enumerate(reviewed_ids)
    ]


def _make_vectors(rng: np.random.Generator) -> list[tuple]:
    valid = (rng.standard_t(2, (900, 12)) * np.arange(12) + 5).tolist()
    invalid = [
        None,
        [],
        [1.0] * 11,
        [1.0] * 13,
        *([invalid_value] + [1e9] * 11 for invalid_value in (None, math.nan, math.inf)),
    ]
    return [
        (i, _make_source_id(i), features)
        for i, features in enumerate(valid + invalid + valid[:50])
    ]


def _make_events(rng: np.random.Generator) -> list[tuple]:
    event_types = ["click", "Click", "click ", None]
    events = [
        (
            i // 2,
            event_types[i % 4],
            float(rng.lognormal(0, 1.2)),
            f'{{"k": {rng.integers(100)}}}',
        )
        for i in range(800)
    ]
    events += [(900 + i, "odd", 1.5, props) for i, props in enumerate(EDGE_CASE_PROPS)]
    events += [
        (950, "click", value, '{"k": 1}') for value in (None, math.nan, math.inf)
    ]
    return events + events[:1] + [(960, None, 90.0, '{"k": 50}')] * 2
