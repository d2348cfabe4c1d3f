"""Small synthetic test tables with ties, boundary values, nulls and malformed data."""

import random
from datetime import datetime, timedelta

from farelake.schema import (
    DROPOFF_TIME,
    NUMERIC_COLUMNS,
    PICKUP_TIME,
    RAW_SOURCE_COLUMNS,
    TRIP_KEY,
)
from tests.support import as_raw, trip

# A year boundary, a leap day, a daylight-saving gap and overlap, and the Unix epoch.
EDGE_CASE_TIMESTAMPS = [
    datetime(2016, 1, 1),
    datetime(2016, 3, 1),
    datetime(2016, 3, 27, 2, 30),
    datetime(2015, 10, 25, 2, 30),
    datetime(2015, 1, 20, 12),
    datetime(1970, 1, 1),
]

# Grid cell boundaries, points just under and over 300 metres apart, and bounding box corners.
EDGE_CASE_COORDINATES = [
    (40.745, -73.985),
    (40.745, -73.985),
    (40.745, -73.985),
    (40.7455, -73.9845),
    (40.747697, -73.985),
    (40.747699, -73.985),
    (40.744999, -73.984999),
    (40.65, -73.75),
    (40.40, -74.40),
    (41.10, -73.50),
]

BAD_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "inf",
        "n/a",
        "12,50",
        "$7.5",
        "5f",
        "0x10",
        "1e999",
        "1.2.3",
        "-",
    ),
    *(
        " 2 ",
        "1.0",
        "+3",
        ".7",
        "2.",
        "1e1",
        "-0",
        "0",
        "-1",
        "7",
        "99999999999",
        "6.9",
    ),
]
BAD_TIMES = [
    *(
        None,
        "",
        "n/a",
        "2016",
        "17/02/2016 08:30",
        "2016-02-30 10:00:00",
        "0000-00-00 00:00:00",
    ),
    *(" 2016-03-01 00:00:01 ", "2016-03-01T00:00:02.5", "2016-03-01T01:30:00+02:00"),
]


def generate_edge_case_trips(count=700, seed=1):
    """Generate valid stored trips with unique keys, clustered in a few locations and hours."""
    rng = random.Random(seed)
    choice = rng.choice
    trips_by_key = {}
    for i in range(count):
        offset_seconds = choice([0, 60, 300, 600, 3600]) * rng.randint(-3, 3) + choice(
            [0, 0, 0, 0.5, 1, -1]
        )
        pickup = choice(EDGE_CASE_TIMESTAMPS[:2] + EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=offset_seconds
        )
        origin = choice(EDGE_CASE_COORDINATES)
        destination = choice(EDGE_CASE_COORDINATES)
        row = trip(
            pickup,
            choice([1, 59.5, 60, 300, 600, 601, 3600, 14_399]),
            trip_id=choice([1, -1]) * (i * 7919 % count + 1) * 10**15,
            vendor_id=choice([1, 1, 1, 2, None]),
            passenger_count=choice([1, 1, 1, 2, 3, 4, 6]),
            trip_distance=choice(
                [1.0, 1.0, 1.0, 1.0, 0.01, 1.005, 2.0, 19.99, 20.0, 1989.0]
            ),
            pickup_latitude=origin[0],
            pickup_longitude=origin[1],
            dropoff_latitude=destination[0],
            dropoff_longitude=destination[1],
            ratecode_id=choice([1, 2, 99, None]),
            payment_type=choice([1, 1, 1, 2, 0, 7, -1, None]),
            fare_amount=choice([9.0, 9.0, 9.0, 9.5, 10.0, 0.0, 500.0]),
            surcharge_amount=choice([0.5, 0.005, None]),
            tip_amount=choice([0.0, 1.0, 1.005, 1.62]),
            tolls_amount=(
                None if pickup.year < 1970 else choice([0.0, -2.675, -0.004, None])
            ),
            total_amount=choice([10.5, 10.5, 10.5, 10.5, 10.51, 1.005, 0.0]),
            ingestion_timestamp=pickup
            + timedelta(choice([-1, 45, 45]), microseconds=choice([0, 1])),
        )
        trips_by_key.setdefault(tuple(row[name] for name in TRIP_KEY), row)
    return list(trips_by_key.values())


def generate_edge_case_raw_rows(trips, seed=2):
    """Generate raw rows from sampled and new trips, with duplicates, edits, refunds and errors."""
    rng = random.Random(seed)
    choice = rng.choice
    rows = []
    for original in trips[::3] + generate_edge_case_trips(200, seed):
        for _ in range(choice([1, 1, 2, 4])):
            month = choice(["2016-01", "2016-03", "2015-99", "unknown"])
            loaded_at = original["ingestion_timestamp"]
            row = original | {
                "ref_month": month,
                "source_file": f"trips_{month}{choice(['', '_b'])}.csv",
                "ingestion_timestamp": loaded_at + timedelta(choice([-1, 0, 1])),
            }
            row |= choice(
                [
                    {},
                    {},
                    {"payment_type": choice([1, 2, None])},
                    {"total_amount": -row["total_amount"]},
                    {choice(NUMERIC_COLUMNS): choice(BAD_NUMBERS)},
                    {choice([PICKUP_TIME, DROPOFF_TIME]): choice(BAD_TIMES)},
                    {"trip_note": choice([" left, right ", 'said "go"', "такси 🚕"])},
                ]
            )
            rows.append(as_raw(row))
    return rows


def _build_file_tables(raw_rows):
    standard_columns = list(RAW_SOURCE_COLUMNS)
    headers = {
        "trips_2016-01.csv": standard_columns,
        "trips 2016-01 (1) [a+b] 100%.csv": [
            name.upper() for name in reversed(standard_columns)
        ],
        "trips_2015-99_2016-02.csv": [
            "extra.column",
            *standard_columns[:-1],
            "VendorID",
        ],
        "ohne Mönat.csv": standard_columns[:5] + standard_columns[10:],
        "trips_2016-03.csv": standard_columns,
        "trips_2016-04.CSV": standard_columns,
        "old/trips_2016-05.csv": standard_columns,
    }

    def format_csv_field(text):
        if text and ("," in text or '"' in text):
            return '"' + text.replace('"', '\\"') + '"'
        return text or ""

    files, lines = [], []
    for file_id, (name, columns) in enumerate(headers.items()):
        header = ",".join(columns)
        files.append({"file_id": file_id, "file_name": name, "header": header})
        csv_lines = [
            ",".join(format_csv_field(row.get(c.lower())) for c in columns)
            for row in raw_rows[file_id::5]
        ]
        if file_id == 0:
            csv_lines += [
                "",
                "   ",
                header,
                "1,2",
                csv_lines[0] + ",,",
                csv_lines[0],
                '1,"never closed, 2',
            ]
        if name != "trips_2016-03.csv":
            lines += [
                {"file_id": file_id, "line_no": 2 * i, "line_text": text}
                for i, text in enumerate(csv_lines)
            ]
    return files, [*lines, {"file_id": 99, "line_no": 1, "line_text": "of no file"}]


def _build_zones():
    def build_zone(zone_id, name, vertices, district=None):
        boundary = vertices and [v and {"lon": v[0], "lat": v[1]} for v in vertices]
        return {
            "zone_id": zone_id,
            "zone_name": name,
            "district": district,
            "boundary": boundary,
        }

    concave_polygon = [
        (-74, 40.7),
        (-73.9, 40.7),
        (-73.9, 40.8),
        (-73.9851, 40.7461),
        (-74, 40.8),
    ]
    return [
        build_zone(1, "No boundary", None),
        build_zone(2, "Two corners", [(-75, 40), (-73, 42)]),
        build_zone(
            3, "Missing corner", [(-75, 40), (-73, 40), None, (-73, 42), (-75, 42)]
        ),
        build_zone(
            4, "Missing latitude", [(-75, 40), (-73, 40), (-73, None), (-75, 42)]
        ),
        build_zone(6, "Twin", [(-80, 40.5), (-73.6, 40.5), (-73.6, 50), (-80, 50)]),
        build_zone(5, "Twin", concave_polygon, "Centre"),
    ]


def build_edge_case_tables():
    """Build all input tables, keyed by table name."""
    trips = generate_edge_case_trips()
    raw_rows = generate_edge_case_raw_rows(trips)
    files, lines = _build_file_tables(raw_rows)
    labels = [
        ("payment_type", 1, "en", "Card"),
        ("payment_type", 2, "de", "Bar"),
        ("payment_type", 7, "EN", "Other locale"),
        ("ratecode_id", 1, "en", 'Town "meter"'),
        ("vendor_id", 2, "en", ""),
        ("Vendor_id", 1, "en", "Other code set"),
    ]
    label_columns = ("code_set", "code", "locale", "label_text")
    return {
        "stored_trips": trips,
        "raw_trips": raw_rows,
        "trip_files": files,
        "trip_file_lines": lines,
        "city_zones": _build_zones(),
        "code_labels": [
            dict(zip(label_columns, label, strict=True)) for label in labels
        ],
    }
