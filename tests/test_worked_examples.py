"""Hand-computed cases on small rows built here.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from freightline.functions.dates import fiscal_year, iso_week_key, iso_week_label
from freightline.plans import awards, costs, hierarchy, products, quality, tenders
from freightline.sources.tables import TENDER_EVENTS_SCHEMA

D = dt.date
T = dt.datetime


def tender_rows(spark, rows):
    names = TENDER_EVENTS_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, TENDER_EVENTS_SCHEMA)


def calendar(spark, days):
    rows = [(d, d - dt.timedelta(days=d.weekday()), d.year, d.isocalendar()[1]) for d in days]
    return spark.createDataFrame(rows, "day date, week_start date, year int, week int")


def test_acceptance_measures(spark):
    """Award 3: L1 offered twice and accepted, L2 accepted then cancelled,
    L3 accepted, L4 never answered."""
    ship = D(2019, 1, 9)
    base = dict(carrier_id="00000001", service="TL", freight_type="INTERPLANT", origin_site="S1",
                dest_site="S2", ship_date=ship, weekday_name="Wednesday",
                weekly_award=Decimal("3.0000"), customer_id="C1")
    ev = []
    for load, types in [("000000001", ["TENDFRST", "TENDOTHER", "TENDACC"]),
                        ("000000002", ["TENDFRST", "TENDACC", "TENDCNCL"]),
                        ("000000003", ["TENDFRST", "TENDACC"]),
                        ("000000004", ["TENDFRST"])]:
        for i, t in enumerate(types):
            ev.append(dict(base, load_id=load, event_type=t, event_ts=T(2019, 1, 7, 8 + i)))
    ev.append(dict(ev[0]))  # an exact duplicate counts once
    resolved = tenders.resolve_tenders(tender_rows(spark, ev), calendar(spark, [ship]))
    row = tenders.tender_scorecard(resolved).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.total_count, r.accept_count, r.reject_count) == (4, 2, 2)
    assert r.accept_percent == pytest.approx(0.5)
    assert r.expected_volume == Decimal("3.0000")
    assert r.rejects_below_award == Decimal("1.0000")
    assert r.weekly_tac == pytest.approx(2 / 3)
    assert r.customer_id == "C1"


def test_ties_survive_and_null_keys_drop(spark):
    ship = D(2019, 1, 9)
    base = dict(carrier_id="00000001", service="TL", load_id="000000009", ship_date=ship)
    ev = [dict(base, event_type="TENDFRST", event_ts=T(2019, 1, 7, 8)),
          dict(base, event_type="TENDOTHER", event_ts=T(2019, 1, 7, 8)),
          dict(base, event_type="TENDOTHER", event_ts=T(2019, 1, 7, 9)),
          dict(base, event_type="TENDACC", event_ts=T(2019, 1, 7, 12)),
          dict(base, event_type="TENDREJ", event_ts=T(2019, 1, 7, 12)),
          dict(base, event_type=None, event_ts=T(2019, 1, 7, 11)),
          dict(base, service=None, event_type="TENDFRST", event_ts=T(2019, 1, 7, 8))]
    fact = tenders.tender_fact(tender_rows(spark, ev), calendar(spark, [ship])).collect()
    kinds = sorted((r.event_type, r.event_ts.hour) for r in fact)
    assert kinds == [("TENDACC", 12), ("TENDFRST", 8), ("TENDOTHER", 8), ("TENDREJ", 12)]


def test_service_remap_respects_effective_date(spark):
    ev = [dict(load_id="000000001", carrier_id="1", service="TLX", ship_date=D(2018, 5, 27),
               event_ts=T(2018, 5, 20)),
          dict(load_id="000000002", carrier_id="1", service="TLX", ship_date=D(2018, 5, 28),
               event_ts=T(2018, 5, 20)),
          dict(load_id="000000003", carrier_id="1", service="TLX", ship_date=None,
               event_ts=T(2018, 5, 20))]
    out = {r.load_id: r.service for r in tenders.remap_service_codes(tender_rows(spark, ev)).collect()}
    assert out == {"000000001": "TLX", "000000002": "TL", "000000003": "TLX"}


def test_lane_award_sums_each_award_once(spark):
    """(zone 1, A) has awards 5 and 7; (zone 2, A) has 3; (zone 1, B) has 4."""
    rows = [("Z1", "A", "5"), ("Z1", "A", "7"), ("Z2", "A", "3"), ("Z1", "B", "4")]
    df = spark.createDataFrame(
        [(D(2019, 1, 7), z, "D1", "S1", "SF_X1", c, "TL", "DST", Decimal("1"), Decimal(a),
          "Weekly", None, None) for z, c, a in rows],
        "report_date date, origin_zone string, dest_zone string, origin_site string, "
        "dest_site string, carrier_id string, service string, charge_code string, "
        "rate decimal(18,4), award decimal(18,4), allocation_type string, "
        "min_daily_loads int, max_daily_loads int")
    out = awards.tariff_report(df).collect()
    assert {r.lane_award for r in out} == {Decimal("14.0000")}
    assert len(out) == 4


def test_daily_allocation_expected_volume(spark):
    """Monday to Wednesday caps 2, 2, NULL; offers 3, NULL, 1."""
    base = dict(lane="S1-S2", week_start=D(2019, 1, 7), carrier_id="1", service="TL",
                allocation_type="Daily", cap_mon=2, cap_tue=2, cap_wed=None,
                cap_thu=None, cap_fri=None, cap_sat=None, cap_sun=None, accept_count=0)
    rows = [dict(base, weekday_name="Monday", total_count=1) for _ in range(3)]
    rows.append(dict(base, weekday_name="Wednesday", total_count=1))
    schema = ("lane string, week_start date, carrier_id string, service string, "
              "allocation_type string, cap_mon int, cap_tue int, "
              "cap_wed int, cap_thu int, cap_fri int, cap_sat int, cap_sun int, "
              "accept_count int, weekday_name string, total_count int")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    award = spark.createDataFrame(
        [("S1-S2", D(2019, 1, 7), "1", "TL", Decimal("5"))],
        "lane string, report_week date, carrier8 string, service string, award decimal(18,4)")
    r = awards.award_compliance(df, award).collect()[0]
    assert r.award == Decimal("5")
    assert r.expected_volume == Decimal("3.0000")
    assert r.shortfall is None


def charge_rows(spark, rows):
    cols = ["voucher_id", "load_id", "delivery_id", "product_group", "subsector", "charge_code",
            "ship_date", "service", "freight_type", "country_to", "currency", "cost_usd",
            "cost_local", "accrual", "su", "steps", "distance", "contract_rate"]
    schema = ", ".join(f"{c} {'date' if c == 'ship_date' else 'string'}" for c in cols)
    base = dict(voucher_id="V1", delivery_id="D1", product_group="P1", ship_date=D(2019, 3, 1),
                service="TL", freight_type="Customer", country_to="US", currency="USD",
                accrual=None, su="1", distance="500")
    data = []
    for r in rows:
        full = dict(base, **r)
        full.setdefault("cost_local", full["cost_usd"])
        data.append(tuple(full.get(c) for c in cols))
    return spark.createDataFrame(data, schema)


def test_carrier_mix_and_auction(spark):
    """Rate 2, fx 1, distance 500; X has 30 of 40 steps, DST 900 and fuel 90;
    Y has 10 steps, DST 300 and FA_A 50."""
    lines = charge_rows(spark, [
        dict(load_id="0000000001", subsector="X", charge_code="DST", cost_usd="900", steps="30",
             contract_rate="2"),
        dict(load_id="0000000001", subsector="X", charge_code="FSC", cost_usd=" 90 ", steps="0",
             contract_rate="2"),
        dict(load_id="0000000001", subsector="Y", charge_code="DST", cost_usd="300", steps="10",
             contract_rate="2"),
        dict(load_id="0000000001", subsector="Y", charge_code="FA_A", cost_usd="50", steps="0",
             contract_rate="2"),
    ])
    out = {r.subsector: r for r in costs.cost_decomposition(lines).collect()}
    x, y = out["X"], out["Y"]
    assert (x.rule, x.line_haul, x.carrier_mix, x.auction, x.total) == (
        2, Decimal("750.000000"), Decimal("150.000000"), Decimal("0.000000"), Decimal("990.000000"))
    assert (y.line_haul, y.carrier_mix, y.auction, y.total) == (
        Decimal("250.000000"), Decimal("0.000000"), Decimal("100.000000"), Decimal("350.000000"))


def test_other_rules_and_unallocated(spark):
    lines = charge_rows(spark, [
        dict(load_id="0000000002", subsector="X", charge_code="DST", cost_usd="100", steps="1",
             contract_rate=None),
        dict(load_id="0000000003", subsector="X", charge_code="DST", cost_usd="100", steps="1",
             contract_rate="0"),
        dict(load_id="0000000004", subsector="X", charge_code="DST", cost_usd="100", steps="1",
             contract_rate="-1"),
        dict(load_id="MISSING", subsector="X", charge_code="DST", cost_usd="100", steps="1",
             contract_rate="1"),
    ])
    out = {r.load_id: r for r in costs.cost_decomposition(lines).collect()}
    assert set(out) == {"0000000002", "0000000003", "0000000004"}
    assert (out["0000000002"].rule, out["0000000002"].unsourced) == (0, Decimal("100.000000"))
    assert (out["0000000003"].rule, out["0000000003"].line_haul) == (1, Decimal("100.000000"))
    r3 = out["0000000004"]
    assert (r3.rule, r3.total, r3.unallocated) == (3, Decimal("0.000000"), Decimal("100.000000"))


def test_pack_ratios(spark):
    ts = T(2019, 1, 1)
    units = spark.createDataFrame(
        [("M1", u, Decimal(n), Decimal(d), None, "", ts)
         for u, n, d in [("IT", 1, 12), ("SW", 1, 2), ("CS", 1, 1), ("SU", 5, 2)]],
        "material_id string, unit string, numerator decimal(5,0), denominator decimal(5,0), "
        "barcode string, change_code string, modified_ts timestamp")
    r = products.product_pack_ratios(units).collect()[0]
    assert (r.gu_in_it, r.it_in_sw, r.sw_in_cs, r.it_in_cs) == (0, 6, 2, 12)
    assert r.su_factor == Decimal("0.4000")


def test_active_products_from_change_feed(spark):
    ts = T(2019, 1, 1)
    rows = [("A", "FERT", "", ts), ("B", "FERT", "I", ts), ("B", "FERT", "D", T(2019, 2, 1)),
            ("C", "FERT", "D", ts), ("E", "FERT", None, ts), ("F", "HALB", "I", ts)]
    m = spark.createDataFrame(rows, "material_id string, material_type string, "
                                    "change_code string, modified_ts timestamp")
    got = sorted(r.material_id for r in products.active_finished_products(m).collect())
    assert got == ["A", "B"]


def test_bucket_labels(spark):
    df = spark.createDataFrame([(5000,), (5001,), (55000,), (55001,)], "rn int")
    labels = [r.b for r in df.select(hierarchy.bucket_label(F.lit("P"), F.col("rn"), 5000, 11)
                                     .alias("b")).orderBy("rn").collect()]
    assert labels == ["P-LIST-01", "P-LIST-02", "P-LIST-11", "LIST-NEW"]


def test_bucket_level_insert(spark):
    """Path R, P, C, X at depth 4, padded with X, under the wide parent P."""
    ids = ["R", "P", "C"] + ["X"] * 9
    row = {"customer_id": "X", "hierarchy_id": "656", "is_current": "Y", "depth": 4}
    for k in range(1, 13):
        row[f"id_{k}"] = ids[k - 1]
        row[f"name_{k}"] = ids[k - 1].lower()
    used = spark.createDataFrame([Row(**row)])
    buckets = hierarchy.hierarchy_buckets(used, wide_parents=["P"])
    out = hierarchy.insert_bucket_level(used, buckets, wide_parents=["P"]).collect()[0]
    levels = [out[f"l{k}_id"] for k in range(1, 13)]
    assert levels == ["R", "P", "P-LIST-01", "C", "X"] + [""] * 7
    assert out.customer_id == "X"
    assert out.l3_name == "P-LIST-01"


def test_bucket_numbering_spans_tasks(spark):
    """Children numbered across several range partitions stay consecutive."""
    rows = [("P", f"C{i:05d}", None if i % 7 == 0 else f"name {i % 50:02d}") for i in range(3000)]
    rows += [("Q", f"D{i:05d}", f"n{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "id_2 string, id_3 string, name_3 string") \
              .withColumn("hierarchy_id", F.lit("656")).repartition(7)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        got = hierarchy.hierarchy_buckets(df, wide_parents=["P", "Q"], size=100).collect()
    finally:
        spark.conf.unset(key)
    for parent in ("P", "Q"):
        mine = sorted((r.rn, r.child_name, r.child_id) for r in got if r.parent_id == parent)
        assert [r[0] for r in mine] == list(range(1, len(mine) + 1))
        order = [(n is not None, n or "", c) for _, n, c in mine]
        assert order == sorted(order)


def test_fiscal_year_and_week_keys(spark):
    df = spark.createDataFrame([(D(2024, 6, 30),), (D(2024, 7, 1),), (D(2000, 1, 15),),
                                (D(2024, 12, 30),), (D(2021, 1, 1),)], "d date")
    out = df.select(fiscal_year("d").alias("fy"), iso_week_key("d").alias("k"),
                    iso_week_label("d").alias("l")).collect()
    assert [r.fy for r in out[:3]] == ["FY2324", "FY2425", "FY9900"]
    assert [(r.k, r.l) for r in out[3:]] == [(202501, "1/2025"), (202053, "53/2020")]


def test_business_days(spark):
    days = spark.createDataFrame([(D(2024, 1, d),) for d in (1, 3, 5, 6)], "day date")
    out = quality.business_day_gate(days).orderBy("day").collect()
    assert [r.working_day for r in out] == [0, 2, 4, 4]
    assert [r.run for r in out] == [False, True, True, False]
    assert {r.prior_period for r in out} == {"202312"}
