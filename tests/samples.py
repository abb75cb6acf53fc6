"""Sample tables for tests. All data is synthetic, and unusual spellings are intentional."""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN = float("nan")
MAX_INT = 2**31 - 1

_REPORT = {
    "id": pa.int64(),
    "updated": pa.date32(),
    "country_region": pa.string(),
    "admin_region_1": pa.string(),
    "admin_region_2": pa.string(),
    "latitude": pa.float64(),
    "longitude": pa.float64(),
    "confirmed_change": pa.int32(),
    "deaths_change": pa.int32(),
}
_EXTRAS = {
    "confirmed_total": pa.int32(),
    "deaths_total": pa.int32(),
    "recovered_change": pa.int32(),
    "load_time": pa.timestamp("us"),
    "note": pa.string(),
}
_STORED = {"id": pa.int64(), "updated": pa.date32()}
_POSITION = {"latitude": pa.float64(), "longitude": pa.float64()}
_MEASURES = {"death": pa.int32(), "confirmed": pa.int32()}

SCHEMAS = {
    "reports": _REPORT | _EXTRAS,
    "reports_prior": _REPORT | _EXTRAS,
    "snapshot_rows": {"file_id": pa.int64()} | _REPORT,
    "snapshot_files": {
        "file_id": pa.int64(),
        "checked_at": pa.timestamp("us"),
        "modified_at": pa.timestamp("us"),
        "is_complete": pa.bool_(),
    },
    "regional_based": _STORED | {"region": pa.string()} | _POSITION | _MEASURES,
    "country_based": _STORED | {"country": pa.string()} | _MEASURES,
    "dashboard_views": {
        "view_id": pa.int64(),
        "viewed_at": pa.timestamp("us"),
        "country": pa.string(),
        "range_from": pa.string(),
        "range_to": pa.string(),
    },
}


def day(day_of_year: int) -> date:
    """Return the date for a 1-based day of 2024. Day 1 is a Monday and day 91 is March 31."""
    return date(2023, 12, 31) + timedelta(day_of_year)


def make_timestamp(day_of_year: int, **offset: float) -> datetime:
    return datetime(2023, 12, 31) + timedelta(day_of_year, **offset)


def report(
    on: int | None, cases: int | None = 1, *place: str | None, **columns
) -> dict:
    """Build a report row with ``cases`` on day ``on``, by default at country level for Arda."""
    place_columns = ("country_region", "admin_region_1", "admin_region_2")
    return {
        "updated": None if on is None else day(on),
        **dict(zip(place_columns, place or ("Arda",), strict=False)),
        "latitude": 10.5,
        "longitude": 20.25,
        "confirmed_change": cases,
        "deaths_change": 0,
    } | columns


def regional_row(
    on: int, cases: int, region: str = "Arda", at=(10.5, 20.25), **columns
) -> dict:
    """Build a row for the regional serving table."""
    row = {"updated": day(on), "region": region, "latitude": at[0], "longitude": at[1]}
    return row | {"death": 0, "confirmed": cases} | columns


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. IDs default to the row number."""
    rows_with_ids = [{"id": row_number} | row for row_number, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(rows_with_ids, pa.schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_name: str = "reports"
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_reports(path: Path, rows: list[dict]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table("reports", rows), path)
    return path


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet, using an empty table for any that are not provided."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_COUNTRIES = [
    "Veldoria",
    "veldoria",
    "Veldoria ",
    "Veldo\u0301ria",
    "Worldwide",
    "worldwide",
    "",
    "L'Isle, 100%",
    "\uffee",
    "\U0001d538" * 32,
    "X" * 33,
]
_PLACES = [
    *product(["Veldoria"], [None, "North", "", "North, Lake"], [None, "North", "Lake"]),
    *((country, None, None) for country in [*_COUNTRIES, None]),
    ("Worldwide", "North", None),
    ("Veldoria, North", "Lake", None),
    (None, "North", "Lake"),
    ("Borea", "Y" * 121, None),
    ("Borea", "Y" * 122, None),
    *(("Borea", "East", f"Town {i}") for i in range(12)),
]
_POSITIONS = [
    (10.5, 20.25),
    (10.8, 20.25),
    (11.1234567, 20.5),
    (-0.125, -8.0),
    (12.0, 179.9),
    (12.0, -179.9),
    (90.0, 180.0),
    (89.9, -5.0),
    (0.0, 5.0),
    (-0.0, 5.0),
    (NAN, 5.0),
    (95.0, 9999.5),
]
_INVALID_POSITIONS = [
    (None, None),
    (1.0, None),
    (-10000.0, 1.0),
    (1.0, float("inf")),
    (NAN, NAN),
]
_BOUNDS = [
    *(
        None,
        "now",
        "now-0d",
        "now-2d",
        "now-30d",
        "now-9999d",
        "now-10000d",
        "now-7d\n",
        "NOW",
    ),
    *(
        "now-\u0667d",
        "",
        "2024-03-01",
        "2024-03-31",
        "2024-02-30",
        "2024-3-1",
        "2024-03-01 ",
    ),
    *("0000-01-01", "0001-01-01", "9999-12-31"),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables covering edge cases: nulls, duplicates, ties, outliers and orphaned rows."""
    rng = random.Random(seed)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def random_case_count() -> int:
        return maybe_edge_case(
            rng.choice([0, 1, 5, 20, 50]), -7, 100, 1000, 5000, MAX_INT, -MAX_INT - 1
        )

    def random_report(report_id: int, place: tuple, on: int) -> dict:
        default_position = _POSITIONS[_PLACES.index(place) % len(_POSITIONS)]
        latitude, longitude = maybe_edge_case(
            default_position, *_POSITIONS, *_INVALID_POSITIONS * 2
        )
        loaded_at = make_timestamp(
            on + maybe_edge_case(0, -1, 30), hours=rng.choice([0, 2.51])
        )
        return report(
            maybe_edge_case(on, None, on - 1, on + 1),
            maybe_edge_case(random_case_count(), None),
            *place,
            id=report_id,
            latitude=latitude,
            longitude=longitude,
            deaths_change=maybe_edge_case(rng.randrange(3), None, -1, 500, MAX_INT),
            confirmed_total=maybe_edge_case(on * 5, None, MAX_INT, -MAX_INT),
            deaths_total=maybe_edge_case(on, None),
            load_time=maybe_edge_case(loaded_at, None),
            note=maybe_edge_case(None, 'a "note",\nin two lines'),
        )

    def generate_history(days: list[int]) -> list[dict]:
        report_keys = [
            key
            for key in product(_PLACES, days)
            for _ in range(maybe_edge_case(1, 0, 0, 2))
        ]
        rng.shuffle(report_keys)
        return [
            random_report(report_id, *key)
            for report_id, key in enumerate(report_keys, -5)
        ]

    def apply_revisions(rows: list[dict], cutoff_day: int) -> list[dict]:
        def revise_row(row: dict) -> list[dict]:
            if row["updated"] and row["updated"] <= day(cutoff_day):
                return [row]
            return maybe_edge_case(
                [row],
                [],
                [row | {"confirmed_change": random_case_count()}],
                [row | {"note": "new"}],
            )

        return [version for row in rows for version in revise_row(row)]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 20)

    days = [-3, *range(5, 17), *range(56, 93), 400]
    reports = add_duplicates(generate_history(days))

    file_ids = rng.sample(range(100, 120), 8)
    modified_times = [
        datetime(1970, 1, 1),
        make_timestamp(74),
        make_timestamp(74),
        make_timestamp(74, microseconds=1),
        None,
    ]
    modified_times += [
        make_timestamp(80, hours=23),
        make_timestamp(80, hours=23),
        make_timestamp(88),
    ]
    snapshot_files = [
        {
            "file_id": file_id,
            "checked_at": make_timestamp(checked_day),
            "modified_at": modified_at,
            "is_complete": is_complete,
        }
        for file_id, checked_day, modified_at, is_complete in zip(
            file_ids,
            [73, 75, 75, 76, 77, 81, 82, 89],
            modified_times,
            [True] * 5 + [False, True, True],
            strict=True,
        )
    ]
    base_snapshot = generate_history(list(range(70, 90, 2)))
    # One file in snapshot_files has no rows, and one file has rows but no snapshot_files entry.
    snapshot_rows = [
        row | {"file_id": file_id}
        for file_id in [*file_ids[:3], *file_ids[4:], 999]
        for row in add_duplicates(apply_revisions(base_snapshot, 0))
    ]

    labels = [
        ", ".join(name for name in place if name is not None)[:128] for place in _PLACES
    ]
    regional_rows = [
        regional_row(
            day_of_year,
            random_case_count(),
            label,
            _POSITIONS[(i + (i % 7 == 0 and day_of_year > 87)) % len(_POSITIONS)],
            death=maybe_edge_case(rng.randrange(6), -1, 100),
        )
        for (i, label), day_of_year in product(enumerate(labels), days)
        for _ in range(maybe_edge_case(1, 0, 0, 2))
    ]
    country_rows = [
        {
            "updated": day(day_of_year),
            "country": name,
            "death": rng.randrange(3),
            "confirmed": random_case_count(),
        }
        for name, day_of_year in product(_COUNTRIES, days)
        for _ in range(maybe_edge_case(1, 0, 2))
    ]
    dashboard_views = [
        {
            "view_id": view_id,
            "viewed_at": make_timestamp(
                rng.choice([85, 91]), microseconds=rng.randrange(2)
            ),
            "country": rng.choice([None, "%", *_COUNTRIES]),
            "range_from": range_from,
            "range_to": range_to,
        }
        for view_id, (range_from, range_to) in enumerate(product(_BOUNDS, repeat=2))
    ]
    return {
        "reports": reports,
        "reports_prior": _one_version_per_id(apply_revisions(reports, 16))
        + [report(95, id=10**6)],
        "snapshot_files": snapshot_files,
        "snapshot_rows": snapshot_rows,
        "regional_based": add_duplicates(regional_rows),
        "country_based": add_duplicates(country_rows),
        "dashboard_views": add_duplicates(dashboard_views),
    }


def _one_version_per_id(rows: list[dict]) -> list[dict]:
    last_row_by_id = {row["id"]: row for row in rows}
    return [last_row_by_id[row["id"]] for row in rows]
