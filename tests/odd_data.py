"""Edge-case rows and files to append to a sample dataset. All data is synthetic, including the corrupt data.

IDs, dates and row numbers are sampled from small pools to produce many duplicates, ties and conflicts.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [*map(str, range(1, 16))] * 3 + [
    *(
        None,
        "0",
        "-5",
        " 3",
        "004",
        "5.0",
        "5.5",
        "+7",
        "8.",
        ".9",
        "1e1",
        "x",
        "",
        "\t2",
        "2\n",
        "٣",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
]
INVALID_DATES = [
    None,
    "2025-02-30",
    "2025-3-01",
    "2025-03-01 ",
    "2025-03-01T00",
    "0000-01-01",
    "20250301",
]
BOUNDARY_DATES = [
    "1969-12-31",
    "1970-01-01",
    "2009-12-31",
    "2010-01-01",
    "2027-12-09",
    "2027-12-10",
    "2028-02-29",
]
NIGHTS = (
    [str(date(2026, 7, 27) + timedelta(n)) for n in range(12)] * 5
    + BOUNDARY_DATES
    + INVALID_DATES
)
REVIEW_DAYS = (
    [str(date(2025, 1, 31) + timedelta(23 * n)) for n in range(27)] * 2
    + BOUNDARY_DATES
    + INVALID_DATES
)
PRICES = ["$80.00", "$90.00", "$100.01", "$1,250.00", "110"] * 4 + [
    *(
        None,
        "$0.00",
        "$0.004",
        "$0.005",
        "-$5.00",
        "$-0.005",
        " $64.505 ",
        "1,2,3$",
        "free",
        "NaN",
    ),
    *("$99,999,999.99", "$99,999,999.995"),
]
COUNTS = ["1", "2"] * 12 + [None, "0", "-1", "2.5", "30", "many", "1,000", "2147483648"]
FLAGS = ["t", "f"] * 4 + [None, "T", " t", ""]
RATES = ["100%"] * 12 + [None, "97.5%", "%9%7", "-0.5%", "high", "150"]
AMENITIES = [
    '["Wifi", "wifi", "Wifi"]',
    ' [ "Caf\\u00e9","a\\"b" ]\n',
    '["Café", ""]',
    "[]",
] * 3 + [
    *(None, "", "Wifi", '["Wifi", 1]', '["Wifi", null]', '["Wifi",]', "['Wifi']"),
    *('["Wifi"] x', '[["Wifi"]]', '["a\tb"]'),
]
SNAPSHOTS = [
    "2025-03-17",
    "2025-09-22",
    "2025-12-20",
    "2026-01-15",
    "2026-06-24",
    "2026-06-24",
]
FOLDERS = [f"dt={day}" for day in SNAPSHOTS] * 2 + [
    *(
        "manual",
        "dt=2025-02-30",
        "dt=0000-01-01",
        "dt=soon/dt=2025-06-19",
        "dt=2025-03-17/dt=2025-06-19",
    ),
    *("dt=2025-13-01/dt=2025-09-22", "dt=2025-12-20/copy_of_dt=2026-06-24"),
]
LOAD_TIMES = [
    datetime(2025, 10, 1),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 6, 25),
    datetime(2026, 7, 9),
]

VALUE_POOLS = {
    "calendar": {
        "listing_id": IDS,
        "date": NIGHTS,
        "available": FLAGS,
        "price": PRICES,
        "minimum_nights": COUNTS,
        "maximum_nights": COUNTS,
    },
    "listings": {
        "id": IDS,
        "name": ["Loft", "Lòft 🏠", "x" * 31, "x" * 32, "x" * 32 + "y", None],
        "host_id": IDS,
        "host_since": ["2020-01-01"] * 30 + INVALID_DATES,
        "host_response_time": ["within a day"] * 8 + [None, ""],
        "host_response_rate": RATES,
        "host_is_superhost": FLAGS,
        "neighbourhood_cleansed": ["North"] * 8 + ["north", "North ", "", None],
        "room_type": ["Private room"] * 10
        + ["Hotel room", "private room", "～", "😀", "", None],
        "accommodates": COUNTS,
        "beds": ["1"] * 30 + COUNTS,
        "price": PRICES,
        "minimum_nights": ["2"] * 30 + COUNTS,
        "availability_365": COUNTS,
        "number_of_reviews": COUNTS,
        "review_scores_rating": ["4.87", "9.994", "9.995", "10.0", "new", None],
        "latitude": [
            "0",
            "0.0000004",
            "0.001",
            " 0.0179 ",
            "89.9999",
            "90",
            "90.0000005",
            "north",
            None,
        ]
        + ["0"] * 9,
        "longitude": ["180", "-180", "179.999", "-179.9995", "180.1", None]
        + ["179.99"] * 6,
        "amenities": AMENITIES,
        "license": [None] * 8 + ["Exempt", " str-1 ", "STR-1", "é1", "É1", "\tSTR-1"],
    },
    "reviews": {
        "listing_id": IDS,
        "id": IDS + [*map(str, range(100, 200))],
        "date": REVIEW_DAYS,
        "reviewer_id": IDS,
        "comments": ["Fine"] * 6
        + ["fine", "Fine ", "", None, "z" * 500, "z" * 500 + "!"],
    },
}
ROW_COUNTS = {"calendar": 2500, "listings": 300, "reviews": 500}

FILES = {
    "calendar/dt=2026-10-01/mixed ends.csv.gz": "date,listing_id\r\n\n2026-10-02,1\n\r\n2026-10-03,2",
    "calendar/dt=2026-10-01/_hidden.csv.gz": '"listing_id","price"\n"1","$1,000.00"\n"","N/A"\nNULL, NULL\n',
    "calendar/dt=2026-10-01/a:b*[c]%20é+.csv.gz": 'listing_id\n""\n \n7\n',
    "calendar/dt=2026-10-01/blank.csv.gz": "\n\r\n",
    "calendar/dt=2026-10-01/deeper/short.csv.gz": "listing_id,date\n1\n",
    "calendar/../outside//.csv.gz": "listing_id\n9\n",
    "calendar/dt=2026-06-24/extra.csv.gz": "listing_id,date\n3,2026-08-01\n",
    "calendar.csv.gz": "listing_id\n1\n",
    "Calendar/dt=2026-10-01/a.csv.gz": "listing_id\n1\n",
    "listings/dt=2026-10-01/few.csv.gz": "host_id,id,price,room_type\n1,2,$5,Hotel room\n",
    "listings/dt=2026-10-02/twice.csv.gz": "id,id\n1,1\n",
    "listings/dt=2026-10-02/marked.csv.gz": "\ufeffid\n1\n",
    "listings/dt=2026-10-02/spaced.csv.gz": "id, name,,\n1\n",
    "listings/dt=2026-10-02/sound.csv.gz": "id\n1\n",
    "reviews/dt=2026-10-01/texts.csv.gz": (
        'id,comments\n1,"a,b\r\nc\n\nd"\n2,"say ""hi"""\n3,ends in \\\n4,"ends in \\"\n'
        '5,5" tall "x"\n6,lone\rreturn\n7,"\r"\n8, "spaced"\n9,#\x00\x1c\u2028😀\n'
    ),
    "reviews/dt=2026-10-02/open.csv.gz": 'id,comments\n1,"never closed\n2,b\n',
    "reviews/dt=2026-10-02/trailing.csv.gz": 'id,comments\n1,"closed" early\n',
    "reviews/dt=2026-10-02/long.csv.gz": "id,comments\n1,a,\n",
}


def _generate_raw_rows(rng: Random, feed: str) -> list[dict]:
    rows_by_lineage = {}
    for _ in range(ROW_COUNTS[feed]):
        lineage = {
            "_source_file": f"{feed}/{rng.choice(FOLDERS)}/odd-{rng.choice('aB')}.csv.gz",
            "_file_row": rng.randint(1, ROW_COUNTS[feed] // 60),
            "_loaded_at": rng.choice(LOAD_TIMES),
        }
        payload = {
            column: rng.choice(pool) for column, pool in VALUE_POOLS[feed].items()
        }
        rows_by_lineage[tuple(lineage.values())] = payload | lineage
    return [*rows_by_lineage.values(), *rng.choices([*rows_by_lineage.values()], k=20)]


def _generate_log_rows(rng: Random) -> list[dict]:
    return [
        {
            "load_id": -index,
            "file_name": f"calendar/{rng.choice(FOLDERS)}/odd-a.csv.gz",
            "table_name": rng.choice(["CALENDAR", "CALENDAR", "calendar", "REVIEWS"]),
            "status": rng.choice(["Loaded", "loaded", "Load failed", "Load skipped"]),
            "row_count": rng.choice([None, 0, 3]),
            "last_load_time": rng.choice(LOAD_TIMES),
        }
        for index in range(1, 40)
    ]


def write_edge_case_dataset(sample_dir: Path, output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    extra_rows = {f"raw_{feed}": _generate_raw_rows(rng, feed) for feed in VALUE_POOLS}
    extra_rows["load_log"] = _generate_log_rows(rng)
    extra_rows["landing_files"] = [
        {"path": path, "modified_at": rng.choice(LOAD_TIMES), "body": body}
        for path, body in FILES.items()
    ]
    for name, rows in extra_rows.items():
        sample_table = pq.read_table(sample_dir / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
