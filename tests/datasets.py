"""Builders for small test datasets. All people, songs and corrupted lines are synthetic."""

from __future__ import annotations

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from playlake.sources import staging

# A Monday that falls in ISO week 1 of the following year.
MONDAY = datetime.date(2024, 12, 30)
T0 = midnight_ms(MONDAY)

NAN, INFINITY = float("nan"), float("inf")

_TITLES = [
    "Rain",
    "rain",
    " Rain  ",
    "Rein",
    "Sun",
    "Café",
    "Café",
    "Ａ",
    "\U0001f3b5",
    "Fog",
    "",
    None,
]
_ARTIST_NAMES = [
    "Ana",
    "ANA",
    "Bo",
    "Ana & Bo",
    "Ana  & Bo",
    "Various",
    "Жук",
    "",
    None,
]

# Offsets at and adjacent to every time threshold used by the jobs.
_BOUNDARY_OFFSETS_MS = [
    0,
    1,
    29_999,
    30_000,
    5 * MINUTE_MS,
    5 * MINUTE_MS + 1,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS,
]


def _to_arrow(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from records, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow(records, schema))


def date_from_ts(ts: int) -> datetime.date:
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=ts // DAY_MS)


def make_play(ts: int | None = T0, **overrides) -> dict:
    """Build an on-time play of Rain by Ana, with ``overrides`` replacing the defaults."""
    defaults = {
        "userid": "1",
        "sessionid": 10,
        "page": "NextSong",
        "song": "Rain",
        "artist": "Ana",
        "level": "free",
    }
    return {
        **defaults,
        "ts": ts,
        "location": "Rome",
        "file_date": date_from_ts(T0 if ts is None else ts),
        **overrides,
    }


def record(
    song_id: str | None,
    title: str | None,
    artist_id: str | None,
    artist_name: str | None,
    **fields,
) -> dict:
    return {
        "song_id": song_id,
        "title": title,
        "artist_id": artist_id,
        "artist_name": artist_name,
        **fields,
    }


def make_log_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return make_df(spark, events, schemas.ACTIVITY_LOG)


def make_catalog_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return make_df(spark, records, schemas.CATALOG)


def format_log_line(event: dict) -> str:
    """Serialize an event in the app's JSON log format."""
    field_names = StructType.fromDDL(schemas.LOG_LINE).fieldNames()
    return json.dumps(
        {name: event[name.lower()] for name in field_names if name.lower() in event}
    )


def write_files(root: Path, contents: dict[str, list[str]]) -> None:
    for name, lines in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_data_dir(output_dir: Path, **tables: list[dict]) -> str:
    """Write every staging table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in staging.SCHEMAS.items():
        pq.write_table(
            _to_arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality rows so that nulls, ties, duplicates and boundary cases occur in combination."""
    rng = random.Random(seed)
    catalog = [_make_messy_record(rng) for _ in range(70)]
    log = [_make_messy_event(rng, catalog) for _ in range(2500)]
    redelivered = [
        {
            **event,
            "file_date": event["file_date"]
            + datetime.timedelta(rng.choice([0, 1, 40])),
        }
        for event in log
    ]
    delivery_times = [
        datetime.datetime(2025, 1, day, tzinfo=datetime.timezone.utc)
        for day in (1, 2, 3)
    ]
    return {
        "song_catalog": catalog + catalog[:10],
        "activity_log": log + redelivered[:250],
        "catalog_updates": [
            {
                **_make_messy_record(rng, songs=60),
                "track_id": f"T{i}",
                "delivered_at": rng.choice(delivery_times),
            }
            for i in range(80)
        ],
        "log_lines": _make_messy_log_lines(rng, log[:600]),
        "song_files": _make_messy_song_files(rng, catalog),
    }


def _make_messy_record(rng: random.Random, songs: int = 45) -> dict:
    return {
        "song_id": rng.choice([None, None, "", *(f"S{i}" for i in range(songs))]),
        "artist_id": rng.choice(
            [None, "", "007", "a/b=c", *(f"A{i}" for i in range(14))]
        ),
        "artist_name": rng.choice(_ARTIST_NAMES),
        "artist_location": rng.choice([None, "", "Oslo", "Lima"]),
        "artist_latitude": rng.choice([None, -3.0, -0.0, 0.0, 90.0, 91.0, NAN, 59.9]),
        "artist_longitude": rng.choice([None, -180.0, 10.7, 181.0, 179.9]),
        "duration": rng.choice(
            [None, 0.0, -1.0, 200.5, 86400.0, 86400.5, NAN, INFINITY]
        ),
        "num_songs": rng.choice([None, 1]),
        "title": rng.choice(_TITLES),
        "year": rng.choice([None, 0, -5, 1999, 2000]),
    }


def _make_messy_event(rng: random.Random, catalog: list[dict]) -> dict:
    ts = T0 + rng.choice([-35, -28, -7, -6, -1, 0, 0, 1, 2, 2, 3, 9, 33, 34]) * DAY_MS
    ts += (
        rng.choice([0, 0, 6, 13]) * HOUR_MS
        + rng.choice(_BOUNDARY_OFFSETS_MS)
        - rng.choice(_BOUNDARY_OFFSETS_MS)
    )
    catalog_record = rng.choice(catalog)
    return {
        "userid": rng.choice(
            [
                "77",
                "77",
                "77",
                "77",
                "9",
                "10",
                "3",
                "4",
                str(rng.randrange(100, 160)),
                "",
                None,
            ]
        ),
        "ts": rng.choice([ts] * 40 + [None, None, 0, -1]),
        "sessionid": rng.choice([1, 1, 1, 2, 3, 4, 5_000_000_000, None]),
        "page": rng.choice(
            ["NextSong"] * 14
            + ["nextsong", "NextSong ", "Home", "Upgrade", "SubmitUpgrade", None]
        ),
        "song": (
            catalog_record["title"]
            if rng.random() < 0.8
            else rng.choice([*_TITLES, "Unlisted"])
        ),
        "artist": (
            catalog_record["artist_name"]
            if rng.random() < 0.9
            else rng.choice([*_ARTIST_NAMES, "Nobody"])
        ),
        "level": rng.choice(["free", "free", "paid", "", None]),
        "firstname": rng.choice(["Kim", None]),
        "lastname": rng.choice(["Lee", "Li", None]),
        "gender": rng.choice(["F", "M", None]),
        "location": rng.choice(["Rome", "Oslo", "Lima", "", None]),
        "useragent": rng.choice(['"quoted/1"', "x" * 2000, None]),
        "iteminsession": rng.choice([0, 1, None]),
        "length": rng.choice(
            [
                None,
                NAN,
                -1.0,
                -0.0,
                0.0,
                0.9,
                1.0,
                30.9,
                300.0,
                3600.0,
                86400.0,
                86400.1,
            ]
        ),
        "file_date": date_from_ts(ts)
        + datetime.timedelta(rng.choice([0, 0, 0, 1, 2, 2, 3, -1, 30])),
    }


def _maybe_corrupt(rng: random.Random, line: str) -> str:
    """Return the line unchanged or, occasionally, a deliberately corrupted version of it."""
    corrupt_lines = [
        "",
        " \t",
        "WARN stalled",
        "null",
        "12",
        "{}",
        f"[{line}]",
        f"{line} trailing",
        line + line,
    ]
    return rng.choice(
        [line] * 50 + corrupt_lines + [line[: rng.randrange(1, len(line))]] * 4
    )


def _drop_non_finite(fields: dict) -> dict:
    return {
        name: value for name, value in fields.items() if value not in (NAN, INFINITY)
    }


def _make_messy_log_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    valid_paths = ["2024/12/a.json", "2024/12/b c+d.json", "2025/01/a.json"]
    invalid_paths = [
        "2025/high.json",
        "2025/01/retry/deep.json",
        "2025/01/a.json.tmp",
        "2025/01/upper.JSON",
    ]
    type_mismatches = [{}] * 12 + [
        {"userid": 77},
        {"ts": "1735516800000"},
        {"ts": 1.5},
        {"sessionid": True},
        {"length": 9},
    ]
    extra_fields = [
        '"status":200',
        '"status":"ok"',
        '"geo":{"ts":1}',
        '"tags":[1]',
        '"beta":true',
        '"gain":1',
        '"gain":2.0',
    ]
    lines = [
        format_log_line(_drop_non_finite({**event, **rng.choice(type_mismatches)}))
        for event in events
    ]
    bodies = [
        _maybe_corrupt(rng, f'{line[:-1]}, {rng.choice(extra_fields)}, "never": null}}')
        for line in lines
    ]
    return [
        {
            "file_path": f"log_data/{rng.choice(valid_paths * 6 + invalid_paths)}",
            "line_no": line_no,
            "body": body,
        }
        for line_no, body in enumerate(bodies, start=1)
    ]


def _make_messy_song_files(rng: random.Random, catalog: list[dict]) -> list[dict]:
    path_templates = (
        ["A/B/C/{}.json"] * 9
        + ["A/B/D/{}.json"] * 9
        + ["A/B/{}.json", "A/B/C/old/{}.json", "A/B/C/{}.json.bak"]
    )
    type_mismatches = [{}] * 8 + [
        {"year": "old"},
        {"year": 2**40},
        {"title": 1999},
        {"duration": "NaN"},
        {"x": {"year": 1}},
    ]
    bodies = [
        _maybe_corrupt(
            rng, json.dumps(_drop_non_finite({**fields, **rng.choice(type_mismatches)}))
        )
        for fields in catalog
    ]
    return [
        {
            "file_path": f"song_data/{rng.choice(path_templates).format(f'TR{i}')}",
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
