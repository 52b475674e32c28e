"""Tests for the generic operators, checked against brute-force Python implementations."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby, pairwise
from random import Random
from statistics import median

from hypothesis import Phase, example, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylake.functions.dates import month_start
from staylake.operators.components import connected_components
from staylake.operators.day_sets import (
    day_counts,
    find_day_gaps,
    find_day_ranges,
    collect_day_mask,
    anti_join_days,
)
from staylake.operators.dedup import keep_first
from staylake.operators.frames import create_local_df
from staylake.operators.history import build_scd2
from staylake.operators.joins import null_safe_join, lookup_join, point_in_time_join
from staylake.operators.quantiles import exact_median, with_running_count
from tests.rows import JAN, row_multiset

# Each example triggers Spark jobs, so generate only a few, with many groups in each.
few_examples = search_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)


def test_keep_first_takes_all_values_from_one_row(spark):
    rows = [(1, 2, "late"), (1, 1, None), (None, 1, "x"), (None, 2, "y")]
    ranked_df = create_local_df(spark, "k int, rank int, a string", rows)
    deduplicated_df = keep_first(ranked_df, ["k"], ["rank"], ["a"], F.count("*"))
    assert row_multiset(deduplicated_df.collect()) == row_multiset(
        [(1, None, 2), (None, "x", 2)]
    )


def test_null_keys_match_in_null_safe_join_but_not_lookup_join(spark):
    left_df = create_local_df(spark, "k int", [(0,), (None,)])
    right_df = create_local_df(spark, "k int, v string", [(0, "zero"), (None, "null")])
    assert row_multiset(null_safe_join(left_df, right_df, ["k"])) == row_multiset(
        [(0, "zero"), (None, "null")]
    )
    assert row_multiset(lookup_join(left_df, right_df, ["k"])) == row_multiset(
        [(0, "zero"), (None, None)]
    )


@few_examples
@example(
    {
        (1, 0): ("a-b", "c"),
        (1, 1): ("a", "b-c"),
        (1, 2): ("a-b", "c"),
        (2, 0): (None, None),
    }
)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 9), st.integers(0, 9)),
        st.tuples(st.sampled_from(["a", "", None]), st.sampled_from(["a", None])),
        min_size=20,
    )
)
def test_each_snapshot_row_matches_exactly_one_scd2_version(spark, states):
    rows = [
        (key, JAN + timedelta(day), *state)
        for (key, day), state in sorted(states.items())
    ]
    snapshots_df = create_local_df(
        spark, "k int, snapshot_date date, a string, b string", rows
    )
    versions_df = build_scd2(snapshots_df, "k", ["a", "b"])

    starts = [next(run) for _, run in groupby(rows, lambda row: (row[0], row[2:]))]
    ends = [
        next_start[1] if next_start[0] == start[0] else None
        for start, next_start in pairwise([*starts, (None,)])
    ]
    expected = [
        (*start, end, end is None) for start, end in zip(starts, ends, strict=True)
    ]
    assert row_multiset(
        versions_df, "k", "valid_from", "a", "b", "valid_to", "is_current"
    ) == row_multiset(expected)

    keys_df = snapshots_df.select("k", "snapshot_date")
    assert row_multiset(
        point_in_time_join(keys_df, versions_df, "k", "snapshot_date", ["a", "b"])
    ) == row_multiset(rows)


def test_exact_medians_and_running_counts(spark):
    rng = Random(1)
    samplers = (
        lambda: rng.uniform(-1e9, 1e9),
        lambda: rng.gauss(1, 1e-4),
        lambda: rng.randint(-2, 2),
    )
    groups = {
        size: [float(samplers[size % 3]()) for _ in range(size)]
        for size in (*range(1, 30), 1000, 1001)
    }
    groups[None] = [-1e300, 0.0, 1e-300, 1e300]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(-1, None)]
    histogram_df = (
        create_local_df(spark, "k int, v double", rows).groupBy("k", "v").count()
    )
    actual = {
        row.k: (row.n, row.median)
        for row in exact_median(histogram_df, ["k"], "v").collect()
    }
    assert actual == {
        key: (len(values), median(values)) for key, values in groups.items()
    }
    assert row_multiset(
        with_running_count(histogram_df.dropna(subset="v"), ["k"], "v"),
        "k",
        "v",
        "reached",
        "n",
    ) == row_multiset(
        (key, value, sum(other <= value for other in values), len(values))
        for key, values in groups.items()
        for value in set(values)
    )


def test_day_ranges_and_gaps_span_month_boundaries(spark):
    rng, start = Random(2), date(1967, 12, 20)
    flags_by_key = {
        k: [rng.random() < density for _ in range(120)]
        for k, density in enumerate((0.02, 0.5, 0.97, 1))
    }
    expected_ranges, expected_gaps = [], []
    for key, flags in flags_by_key.items():
        for is_present, run in groupby(range(120), flags.__getitem__):
            offsets = list(run)
            date_range = (
                key,
                start + timedelta(offsets[0]),
                start + timedelta(offsets[-1]),
            )
            if is_present:
                expected_ranges.append(date_range)
            elif offsets[0] > 0 and offsets[-1] < 119:
                expected_gaps.append(date_range)

    days = [
        (k, start + timedelta(n))
        for k, flags in flags_by_key.items()
        for n in range(120)
        if flags[n]
    ]
    masks_df = (
        create_local_df(spark, "k int, day date", days * 2)
        .groupBy("k", month_start("day").alias("month_start"))
        .agg(collect_day_mask("day").alias("days"))
    )
    assert row_multiset(find_day_ranges(masks_df, ["k"], "days")) == row_multiset(
        expected_ranges
    )
    assert row_multiset(find_day_gaps(masks_df, ["k"], "days")) == row_multiset(
        expected_gaps
    )


def test_day_counts_and_anti_join_match_row_level_results(spark):
    rng = Random(4)
    days = [None, *(date(2024, 1, 25) + timedelta(n) for n in range(70))]
    left_rows = [(rng.choice([None, 1, 2]), rng.choice(days)) for _ in range(300)] + [
        (1, None),
        (2, None),
    ]
    right_rows = [(rng.choice([None, 1]), rng.choice(days)) for _ in range(150)] + [
        (1, None)
    ]
    left_df, right_df = (
        create_local_df(spark, "k int, day date", rows)
        for rows in (left_rows, right_rows)
    )
    assert row_multiset(day_counts(left_df, ["k"], "day")) == row_multiset(
        (*row, count) for row, count in row_multiset(left_rows).items()
    )
    assert row_multiset(
        anti_join_days(left_df, right_df, ["k"], "day")
    ) == row_multiset(row for row in left_rows if row not in right_rows)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(-50, 50), 100)
    edges = [
        *pairwise(path_nodes),
        *((200, leaf) for leaf in range(100, 200)),
        *pairwise([301, 302, 300, 301]),
    ]
    edges += [(400, 400), (500, None)]
    expected_components = [range(-50, 50), range(100, 201), range(300, 303)]
    components_df = connected_components(
        create_local_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert row_multiset(components_df) == row_multiset(
        (node, component[0])
        for component in expected_components
        for node in component[1:]
    )
