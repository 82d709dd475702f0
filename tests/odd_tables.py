"""Small synthetic wine tables that cover edge cases.

A third of the vectors are duplicates of one vector, ties are common, one feature is constant, ids
are negative or exceed double precision, and timestamps fall on UTC day and month boundaries.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neighborframe.sources.tables import SCHEMAS
from neighborframe.wine import FEATURES

HEADER = ";".join([*FEATURES, "quality"])
INVALID_VALUES = (None, math.nan, math.inf, -math.inf)
COLORS = ("red", "white", "white", "white", " Red ", "WHITE", "rosé", "", None)
CONTROL_WINE = [7.0, 0.3, 0.0, 2.0, 0.05, 30.0, 100.0, 0.99, 3.2, 0.5, 10.0]
# Deliberately malformed fields and lines, plus valid numbers in unusual formats.
EDGE_CASE_FIELDS = (
    "",
    "NaN",
    "1e999",
    "7,5",
    '"7"',
    "1d",
    "0x1p3",
    "٣",
    ".",
    "1.2.3",
    " +7. ",
    "-.5E1",
)
EDGE_CASE_LINES = (
    HEADER,
    HEADER + " ",
    "",
    "# note",
    ";" * 15,
    "1;2;3",
    "1;2;3;4;5;6;7;8;9;10;11;",
)

_ALL_SCHEMAS = {
    **SCHEMAS,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
_START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of the named table to a Parquet file. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(_ALL_SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    sample_ids = [n * (2**53 + 1) for n in range(-40, 200)]
    feed = [generator.assay(n) for n in range(300)]
    tables = {
        "red_lines": generator.lines(160),
        "white_lines": generator.lines(260),
        "wine_samples": [generator.sample(n) for n in sample_ids],
        "sample_changes": generator.repeated(
            [generator.change(n, sample_ids) for n in range(70)]
        ),
        "panel_wines": [generator.panel_wine(n) for n in range(60)],
        "assay_feed": generator.repeated(feed),
        "taster_grades": generator.repeated(
            [generator.tasting(n, feed) for n in range(500)]
        ),
        "score_log": generator.repeated([generator.score(n) for n in range(600)]),
        "model_configs": list(CONFIGS),
        "embeddings": [generator.embedding(n) for n in range(80)],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


def make_minimal_tables(size: int) -> dict[str, list[tuple]]:
    """Generate data tables with ``size`` valid rows each, plus model configs if ``size`` > 0."""
    generator = _RowGenerator(1)
    wines = [(n, generator.vector(), 4.0 + n) for n in range(size)]
    lines = [(-1, HEADER), *((n, ";".join(map(str, [*x, y]))) for n, x, y in wines)]
    return {
        "red_lines": lines,
        "white_lines": lines if size else [],
        "wine_samples": [
            (n, 1, "red", generator.instant(), *x, y) for n, x, y in wines
        ],
        "sample_changes": [
            (n, "upsert", _START, n, 1, "red", _START, *x) for n, x, _ in wines
        ],
        "panel_wines": [(n, "red", *x, y) for n, x, y in wines],
        "assay_feed": [(n, 1, "red", _START, _START, x, None) for n, x, _ in wines],
        "taster_grades": [(n, n, 1, _START, 5) for n in range(size)],
        "score_log": [(n, "only", n, _START, 6.5, y) for n, _, y in wines],
        "model_configs": CONFIGS if size else [],
        "embeddings": [(n, [float(n)] * 64, n) for n in range(size)],
    }


CONFIGS = [
    (1, "red", list(range(11)), 10, 0.9, True),
    (2, " White", [10, 5, 1], 7, 0.7, True),
    (3, "white", [10, 5, 1], 7, 0.7, False),
    (4, "white", [10, 5, 1], 2**31 - 1, 0.7, True),
    (5, "rosé", [7], 1, 0.5, False),
    (6, "orange", [0], 3, 0.9, False),
    (7, "red", [0], 3, 1e-9, False),
    (8, "red", [0, None], 3, 0.9, False),
    (9, "red", [4, 4], 3, 0.9, False),
    (10, "red", [-1], 3, 0.9, False),
    (11, "red", [], 3, 0.9, False),
    (12, "red", [0], 0, 0.9, False),
    (13, "red", [0], 3, math.nan, False),
    (14, "red", [0], 3, 1.0, False),
    (15, None, None, None, None, None),
]


class _RowGenerator(random.Random):
    def sometimes(self, probability, edge_cases, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def repeated(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def instant(self):
        day = self.choice([0, 31, 60, 121, self.randrange(130)])
        return _START + timedelta(
            days=day, microseconds=self.choice([0, -1, 40_000_000_000])
        )

    def vector(self):
        if self.random() < 1 / 3:
            return [
                self.choice([0.0, -0.0]) if value == 0 else value
                for value in CONTROL_WINE
            ]
        features = [
            round((value or 0.2) * self.randint(6, 14) / 10, 3)
            for value in CONTROL_WINE
        ]
        features[7] = CONTROL_WINE[7]
        features[3] = self.sometimes(0.02, [900.0], features[3])
        return features

    def gappy_vector(self):
        return [self.sometimes(0.012, INVALID_VALUES, value) for value in self.vector()]

    def grade(self):
        return self.choice([3.0, 5.0, 5.0, 6.0, 6.0, 6.5, 7.0, 7.0, 8.0, 11.0])

    def lines(self, count):
        def make_line():
            values = [*self.vector(), self.grade()]
            fields = [
                self.sometimes(0.02, EDGE_CASE_FIELDS, str(value)) for value in values
            ]
            return ";".join(fields) + self.sometimes(0.1, [";", ";;é;x"], "")

        body = [
            (9 + 3 * n, self.sometimes(0.1, EDGE_CASE_LINES, make_line()))
            for n in range(count)
        ]
        return [(5, HEADER), *body]

    def sample(self, sample_id):
        lab_id = self.choice([1, 1, 2, None, self.randrange(30)])
        timestamp = self.sometimes(0.05, [None], self.instant())
        quality = self.sometimes(0.25, INVALID_VALUES, self.grade())
        return (
            sample_id,
            lab_id,
            self.choice(COLORS),
            timestamp,
            *self.gappy_vector(),
            quality,
        )

    def change(self, change_id, sample_ids):
        change_type = self.choice(
            ["upsert", "upsert", "upsert", "delete", "UPSERT", "review"]
        )
        sample_id = self.choice(
            [sample_ids[0], self.choice(sample_ids), self.randrange(1, 9)]
        )
        row = (sample_id,) if change_type == "delete" else self.sample(sample_id)
        return (change_id, change_type, self.instant(), *row)

    def panel_wine(self, panel_id):
        quality = math.nan if panel_id == 3 else self.grade()
        return (panel_id, self.choice(["red", "white"]), *self.vector(), quality)

    def assay(self, assay_id):
        timestamp = self.instant()
        received_at = timestamp + timedelta(
            hours=24, microseconds=self.choice([-(10**11), 0, 1])
        )
        malformed_vectors = [
            None,
            [],
            [1.0],
            [None] * 11,
            [1.0] * 40,
            [math.nan] * 10 + [9.0],
        ]
        features = self.sometimes(0.1, malformed_vectors, self.gappy_vector())
        lab_id = self.choice([1, 1, 2, None])
        measured_at = self.sometimes(0.05, [None], timestamp)
        return (
            assay_id,
            lab_id,
            self.choice(COLORS),
            measured_at,
            received_at,
            features,
            None,
        )

    def tasting(self, grade_id, feed):
        assay = self.choice([feed[1], self.choice(feed[:60]), self.choice(feed[:60])])
        delay = timedelta(
            hours=self.choice([0, 100, 336]), microseconds=self.choice([-1, 0, 1])
        )
        grade = self.sometimes(0.1, [None, -1, 11], self.randint(0, 10))
        assay_id = self.sometimes(0.05, [9999], assay[0])
        return (
            grade_id,
            assay_id,
            self.randrange(7),
            (assay[3] or _START) + delay,
            grade,
        )

    def score(self, score_id):
        model = self.choice(["a", "a", "A", "ß", "￮", "😀", "flat", "level", "silent"])
        default_prediction = self.sometimes(
            0.15, [0.0, -0.0, -2.5, 1e30, *INVALID_VALUES], self.randint(16, 32) / 4
        )
        prediction = {"flat": 5.8, "silent": None}.get(model, default_prediction)
        actual = (
            6.1
            if model == "level"
            else self.sometimes(0.1, INVALID_VALUES, self.grade())
        )
        query_id = self.choice([0, self.randrange(80), self.randrange(80)])
        return (score_id, model, query_id, self.instant(), prediction, actual)

    def embedding(self, vec_id):
        values = [
            self.sometimes(0.001, INVALID_VALUES, self.gauss(0, 1)) for _ in range(64)
        ]
        values = self.sometimes(0.4, [None, [1.0], *[[0.5] * 64] * 6], values)
        return (vec_id, values, self.sometimes(0.1, [None], self.randrange(10)))
