"""Bucketed merge tables: what a batch reads and writes, replays and failed writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freightline.plans import shipments
from freightline.plans.tenders import apply_tender_batch, tender_fact
from freightline.sources import buckets
from freightline.sources.buckets import BucketedTable
from freightline.sources.tables import read_table
from freightline.streaming import running_totals as streams

KEYS = ["id", "part"]


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.collect())


def table(spark, root):
    schema = spark.createDataFrame([], "id string, part int, n int").schema
    return BucketedTable(spark, str(root), schema, KEYS, 16)


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, part int, n int")


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    t = table(spark, tmp_path)
    first = [(str(i), i % 3, i) for i in range(200)] + [(None, None, -1), (None, None, -2), ("7", None, -3)]
    t.merge(frame(spark, first), 1)
    before = t._folders()
    batch = frame(spark, [(None, None, 5), ("3", 0, 6), ("3", 0, 7), ("new", 1, 8)])
    touched = t.touched(batch)
    got = t.merge(batch, 2)
    assert rows_of(got) == rows_of(frame(spark, [r for r in first if r[:2] not in ((None, None), ("3", 0))]).union(batch))
    after = t._folders()
    assert {b for b, _ in after - before} == touched and len(touched) < 4 < len({b for b, _ in after & before})
    # A replay, also one with other rows, changes nothing.
    t.merge(frame(spark, [("3", 0, 99)]), 2)
    assert t._folders() == after
    # Folders that the object wrote itself go when two versions do without them.
    assert all(os.path.exists(t._path(*f)) for f in before)
    t.merge(batch, 3)
    assert all(os.path.exists(t._path(*f)) for f in after)
    assert not any(os.path.exists(t._path(*f)) for f in before - after)


def test_empty_batches_and_emptied_buckets(spark, tmp_path):
    t = table(spark, tmp_path)
    assert t.merge(frame(spark, []), 1).count() == 0
    t.append(frame(spark, [("a", 1, 1)]), 2)
    t.replace(frame(spark, []), range(16), 3)
    assert t.rows().count() == 0 and t.rows(before=3).count() == 1


def test_append_joins_the_folders_of_a_full_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_FOLDERS", 2)
    t = table(spark, tmp_path)
    for version in range(1, 5):
        t.append(frame(spark, [("a", 1, version)]), version)
        assert len(t._folders()) <= 2
    assert sorted(r.n for r in t.rows().collect()) == [1, 2, 3, 4]


def test_a_failed_write_leaves_the_rows(spark, tmp_path):
    t = table(spark, tmp_path)
    t.merge(frame(spark, [("a", 1, 1), ("b", 1, 1)]), 1)
    broken = frame(spark, [("a", 1, 2)]).withColumn("n", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception, match="made up for the test"):
        t.merge(broken, 2)
    with pytest.raises(ValueError):
        t.replace(frame(spark, [("a", 1, 2)]), [], 2)
    assert rows_of(t.rows()) == rows_of(frame(spark, [("a", 1, 1), ("b", 1, 1)]))
    assert rows_of(t.merge(frame(spark, [("a", 1, 3)]), 2)) == rows_of(frame(spark, [("a", 1, 3), ("b", 1, 1)]))
    with pytest.raises(ValueError, match="16 buckets"):
        BucketedTable(spark, str(tmp_path), t.schema, KEYS, 8).rows()


def test_tender_batches_equal_one_run(spark, sf0001, tmp_path):
    events, calendar = read_table(spark, sf0001, "tender_events"), read_table(spark, sf0001, "ship_calendar")
    part = F.pmod(F.xxhash64("load_id", "event_ts"), F.lit(3))  # events of one tender come in several batches
    for version in (1, 2, 3, 3):
        fact = apply_tender_batch(spark, str(tmp_path), events.filter(part == version - 1), calendar, version, buckets=4)
    assert rows_of(fact) == rows_of(tender_fact(events, calendar).select(*fact.columns))


def test_tender_batches_drop_exact_duplicates_only(spark, sf0001, tmp_path):
    """Events that differ in the stored service or in a column that the fact lacks stay apart, within and across batches."""
    calendar = read_table(spark, sf0001, "ship_calendar")
    event = (read_table(spark, sf0001, "tender_events").limit(1)
             .withColumns({"load_id": F.lit("000000001"), "service": F.lit("TL"), "ship_date": F.lit("2019-01-07").cast("date"),
                           "customer_id": F.lit(None).cast("string"), "customer_name": F.lit("x")}))
    retired = event.withColumn("service", F.lit("TLX"))
    moved = event.withColumns({"customer_id": F.lit("x"), "customer_name": F.lit(None).cast("string")})
    first, second = event.union(event).union(retired), event.union(moved).union(moved)
    apply_tender_batch(spark, str(tmp_path), first, calendar, 1, buckets=4)
    fact = apply_tender_batch(spark, str(tmp_path), second, calendar, 2, buckets=4)
    assert fact.count() == 3
    assert rows_of(fact) == rows_of(tender_fact(first.union(second), calendar).select(*fact.columns))


def test_on_time_totals_follow_shipments_that_move(spark, tmp_path):
    """Micro-batches written out by hand: shipments change carrier, week and outcome, and one batch comes twice."""
    day = lambda d: F.to_date(F.lit(f"2020-01-{d:02d}"))
    state = lambda rows: spark.createDataFrame(rows, "shipment_id string, a int, d int, carrier_id string").select(
        "shipment_id", *[F.when(F.col(c) > 0, F.date_add(day(1), F.col(c))).alias(n) for c, n in (("a", "appointment"), ("d", "delivered"))],
        "carrier_id")
    batches = [[("1", 5, 5, "x"), ("2", 5, 9, "x"), (None, 6, 6, None)],
               [("1", 5, 8, "x"), ("2", 15, 9, "y"), ("3", 5, 0, "x")], [("1", 20, 8, "z"), (None, 6, 7, None)]]
    sink, latest = streams.on_time_sink(spark, str(tmp_path)), {}
    for i in (0, 1, 1, 2):
        sink(state(batches[i]), i)
        latest |= {r[0]: r for r in batches[i]}
    got = streams.result_table(spark, f"{tmp_path}/result", streams.ON_TIME_KEYS, streams.ON_TIME_SCHEMA).rows()
    want = shipments.on_time_rates(state(list(latest.values())).filter("appointment is not null and delivered is not null"))
    assert rows_of(got) == rows_of(want)
