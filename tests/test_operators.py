"""Tests for operators against brute-force results, on skewed data where one key has at least a third of the rows."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from bounceback.operators import joins, ordered
from bounceback.operators.graph import connected_components
from bounceback.operators.intervals import merge_spans, with_covering_spans
from bounceback.operators.ordered import LeadColumn, look_ahead
from bounceback.operators.quantiles import exact_percentiles
from bounceback.operators.timeline import day_range_window, with_nearby_events
from tests.support import assert_same_rows, make_df, to_sorted_rows


def _random_events(seed, count, days):
    rng = Random(seed)
    keys = ["hot"] * 10 + [f"k{i}" for i in range(15)]
    return [
        (rng.choice(keys), date(2008, 1, 1) + timedelta(rng.randrange(days)), row_id)
        for row_id in range(count)
    ]


def _random_spans(seed, count, days, max_length):
    rng = Random(seed)
    return [
        (key, day, day + timedelta(rng.randrange(max_length)), row_id)
        for key, day, row_id in _random_events(seed, count, days)
    ]


@pytest.mark.parametrize(
    ("days", "tasks"), [(1, 4), (8, 4), (300, 4), (1, 40), (8, 100), (8, 10_000)]
)
def test_look_ahead_matches_lead(spark, monkeypatch, days, tasks):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: tasks)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(joins, "PIECES_PER_PARTITION", 1)
    rows = [
        (key, day, str(row_id), None if row_id % 4 == 0 else -row_id)
        for key, day, row_id in _random_events(1, 400, days)
    ]
    lead_cols = {
        "next_no": LeadColumn("no"),
        "next_value": LeadColumn("value"),
        "third_no": LeadColumn("no", 3),
    }
    actual_df = look_ahead(
        make_df(spark, "key string, day date, no string, value int", rows),
        "key",
        "day",
        "no",
        lead_cols,
    )

    expected = []
    for row in rows:
        following = (
            sorted(
                other for other in rows if other[0] == row[0] and other[:3] > row[:3]
            )
            + [[None] * 4] * 3
        )
        expected.append((*row, following[0][2], following[0][3], following[2][2]))
    assert_same_rows(actual_df, expected)


def test_skewed_day_is_bucketed_evenly_when_ids_share_prefix(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 40)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, string(id), 'house') AS key",
        "DATE '2009-05-05' AS day",
        "string(101000000000000 + id) AS no",
    )
    bucketed_df, bucket_cols = ordered.with_range_buckets(df, "key", "day", "no")
    assert (
        bucketed_df.groupBy("key", *bucket_cols).count().agg(F.max("count")).first()[0]
        < 30_000 / 40
    )
    expected_df = df.selectExpr(
        "*", "lead(no) OVER (PARTITION BY key ORDER BY day, no)"
    )
    assert_same_rows(
        look_ahead(df, "key", "day", "no", {"next_no": LeadColumn("no")}), expected_df
    )


@pytest.mark.parametrize("gap_days", [0, 5])
def test_merge_spans_matches_sweep_line(spark, gap_days):
    spans = _random_spans(2, 300, 900, 12)
    expected = []
    for key, start, end, _ in sorted(spans):
        if (
            expected
            and expected[-1][0] == key
            and (start - expected[-1][2]).days <= gap_days
        ):
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    spans_df = make_df(spark, "key string, start date, end date, no int", spans)
    assert_same_rows(
        merge_spans(
            spans_df, "key", gap_days, [F.count("*").alias("spans")], [F.sum("spans")]
        ),
        expected,
    )


def test_covering_spans_match_range_join(spark):
    spans = _random_spans(3, 150, 300, 100)
    key_days = {event[:2] for event in _random_events(4, 1500, 420)}
    actual_df = with_covering_spans(
        make_df(spark, "key string, day date", key_days),
        "key",
        "day",
        make_df(spark, "key string, start date, end date, no int", spans),
        col("no"),
    )
    covering_ids = {
        (key, day): [
            span_id
            for span_key, start, end, span_id in spans
            if span_key == key and start <= day <= end
        ]
        for key, day in key_days
    }
    assert_same_rows(
        actual_df,
        [
            (*key_day, len(ids), max(ids, default=None))
            for key_day, ids in covering_ids.items()
        ],
    )


def test_nearby_events_match_range_join(spark):
    rows = _random_events(5, 200, 200)
    events = _random_events(6, 500, 200)
    actual_df = with_nearby_events(
        make_df(spark, "key string, asked date, no int", rows),
        "key",
        "asked",
        make_df(spark, "key string, day date, amount int", events),
        daily=[F.sum("amount").alias("amount")],
        figures=[
            coalesce(
                F.sum("amount").over(day_range_window("key", -2, 9)), lit(0)
            ).alias("total")
        ],
        spread_by="no",
    )
    expected = [
        (
            key,
            anchor_day,
            row_id,
            sum(
                amount
                for event_key, day, amount in events
                if event_key == key and -2 <= (day - anchor_day).days <= 9
            ),
        )
        for key, anchor_day, row_id in rows
    ]
    assert_same_rows(actual_df, expected)


def test_exact_percentiles_match_numpy(spark):
    rng = Random(7)
    groups = {
        "one": [5.0],
        "two": [-1.0, 1e12],
        "equal": [3.0] * 50,
        "close": [1000 + rng.random() for _ in range(500)],
        "mixed": [0.0] * 300
        + [float(int(rng.gauss(0, 1) ** 3 * 1000)) for _ in range(601)],
    }
    counts = [
        (name, *value_count)
        for name, values in groups.items()
        for value_count in Counter(values).items()
    ]
    quantiles = {"least": 0.0, "p50": 0.5, "p99": 0.99, "greatest": 1.0}
    actual_df = exact_percentiles(
        make_df(spark, "name string, value double, occurrences long", counts),
        ["name"],
        quantiles,
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_connected_components_of_long_path_star_and_ring(spark):
    nodes = Random(8).sample(range(1000), 260)
    path = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    edges += [edges[0], edges[1][::-1], (2000, 2000)]
    actual_df = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for component in (path, star, ring)
            for node in component
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    events_df = make_df(
        spark,
        "key string, day date, no int",
        [*_random_events(9, 300, 10), (None, None, None), ("hot", None, None)],
    )
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    salted_df = joins.salted_join(
        events_df, lookup_df, ["key"], how, hot={"hot": 16, "k2": 3}, spread_by="no"
    )
    assert to_sorted_rows(salted_df) == to_sorted_rows(
        events_df.join(lookup_df, "key", how)
    )


def test_find_hot_keys_returns_keys_exceeding_partition_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 0)
    df = make_df(
        spark, "key string", [("hot",)] * 150 + [("warm",)] * 100 + [(None,)] * 150
    )
    assert joins.find_hot_keys(df, "key") == {"hot": 1.5 * joins.PIECES_PER_PARTITION}
    assert joins.find_hot_keys(df.limit(0), "key") == {}


@pytest.mark.parametrize("limit", [0, 100])
def test_broadcasts_only_below_row_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    events = _random_events(10, 100, 10)
    batch_df = make_df(spark, "key string", [("hot",), ("hot",), ("k1",)])
    assert (joins.broadcast_if_small(batch_df) is batch_df) == (limit == 0)
    matched_df = joins.rows_sharing(
        make_df(spark, "key string, day date, no int", events),
        batch_df,
        "key",
        spread_by="no",
    )
    assert_same_rows(
        matched_df, [event for event in events if event[0] in ("hot", "k1")]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(joins.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        joins.collect_bounded(spark.range(3), 2, "things")
