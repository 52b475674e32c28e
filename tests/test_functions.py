from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from staylake.functions import parsing
from staylake.functions.dates import timestamp_ntz_literal
from staylake.functions.keys import surrogate_key, text_identity
from staylake.operators.frames import create_local_df
from tests.rows import JAN

CONVERSIONS = {
    parsing.parse_whole: {
        "1234567890123456789": 1234567890123456789,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [" 12", "0012", "12.0", "+12", "12 ", "11.5", "0" * 50 + "12"], 12
        ),
        "-2.5": -3,
        "2.4" + "9" * 50: 2,
        **dict.fromkeys(
            [
                "many",
                "",
                "1e3",
                "1 2",
                "\t1",
                "1\n",
                "1,000",
                "9223372036854775808",
                "9" * 50,
            ]
        ),
    },
    parsing.parse_money: {
        "$1,250.00": Decimal("1250.00"),
        " -$64.505 ": Decimal("-64.51"),
        **dict.fromkeys(["free", "$", "€90,00", "$100,000,000.00"]),
    },
    parsing.parse_rating: {"4.87": Decimal("4.87"), "9.995": None, "10.0": None},
    parsing.parse_percent: {
        "97%": Decimal("0.97"),
        "97.5%": Decimal("0.98"),
        "high": None,
        "9" * 36: None,
    },
    parsing.parse_flag: {"t": True, "f": False, "T": False, "true": False},
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025-1-15",
                "2025",
                " 2025-01-15",
                "2025-01-15\n",
                "0000-01-01",
            ]
        ),
    },
    parsing.snapshot_date_from_path: {
        "calendar/dt=2025-01-15/c.csv.gz": JAN,
        "dt=soon/dt=2025-01-15/dt=2025-02-15": JAN,
        **dict.fromkeys(["calendar/manual/c.csv.gz", "dt=2025-02-30/dt=2025-01-15"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CONVERSIONS)
def test_parsers_return_expected_values(spark, settings, parse, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = CONVERSIONS[parse] | {None: None}
    df = create_local_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", parse("text")).collect()) == expected


def test_surrogate_keys_are_stable(spark):
    df = create_local_df(
        spark, "id bigint, night date, snapshot date", [(1, date(2025, 2, 1), JAN)]
    )
    keys = df.select(
        surrogate_key("id", "snapshot"), surrogate_key("id", "night", "snapshot")
    ).first()
    assert tuple(keys) == (
        "97b49f1cf281c5bcc07f0ced1632496b",
        "238f37078edaca0b3da4f7fe5b14742e",
    )


def test_surrogate_key_depends_on_null_position(spark):
    df = create_local_df(spark, "a date, b date", [(JAN, None), (None, JAN)])
    assert len(set(df.select(surrogate_key("a", "b")).collect())) == 2


def test_text_identity_distinguishes_long_strings_by_suffix(spark):
    texts = ["", "a", "x" * 30_000, "x" * 30_000 + "!", None]
    df = create_local_df(spark, "text string", [(text,) for text in texts * 2])
    assert len(set(df.select(text_identity("text")).collect())) == len(texts)


def test_timestamp_ntz_literal_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    assert (
        spark.range(1).select(timestamp_ntz_literal(dst_gap_time)).first()[0]
        == dst_gap_time
    )
