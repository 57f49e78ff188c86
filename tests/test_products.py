"""Classification values, planning units and the joined product dimension."""

from __future__ import annotations

import os

from freightline.plans import products


def classified(spark, label="LANGUAGE ON PACK"):
    """Made-up classification: A and B are in a class that offers the characteristic, C is not."""
    frame = spark.createDataFrame
    return products.classification_values(
        frame([("LANG", "LANGUAGE ON PACK"), ("TINT", "COLOUR")], "characteristic_name string, label string"),
        frame([("1", "7", "LANG"), ("1", "8", "TINT")],
              "client string, characteristic_id string, characteristic_name string"),
        frame([("1", "A", "k", "7", 2, "fr"), ("1", "A", "k", "7", 1, "en"), ("1", "A", "k", "8", 1, "red"),
               ("1", "B", "k", "7", 1, None), ("1", "B", "k", "7", 2, "de"), ("1", "C", "k", "7", 1, "es")],
              "client string, object_id string, class_type string, characteristic_id string, position int, value string"),
        frame([("1", "A", "k", "x"), ("1", "A", "k", "y"), ("1", "B", "k", "x"), ("1", "C", "k", "z")],
              "client string, object_id string, class_type string, class_id string"),
        frame([("1", "k", "x", "7"), ("1", "k", "y", "7"), ("1", "k", "x", "8")],
              "client string, class_type string, class_id string, characteristic_id string"), label)


def planned(spark):
    """Made-up requests: 12 is posted twice, 13 is not posted, 14 has no node, 15 has no hierarchy."""
    frame, full = spark.createDataFrame, lambda n: str(n).zfill(18)
    return products.planning_units(
        frame([(full(12), "NA", "POSTED"), (full(12), "NA", "POSTED"), (full(13), "NA", "OPEN"),
               (full(14), "NA", "POSTED"), (full(15), "EU", "POSTED")], "material_id string, region string, status string"),
        frame([("NA", "ATTRIBUTES", "HIERARCHY_STUB", "H1"), ("NA", "ATTRIBUTES", "OTHER", "H2")],
              "region string, screen string, field string, hierarchy_id string"),
        frame([("H1", "P1", "12"), ("H2", "P2", "12"), ("H1", "P1", "13"), ("H1", "P1", "15")],
              "hierarchy_id string, parent_node string, child_node string"))


def test_values_of_a_labelled_characteristic(spark):
    assert {tuple(r) for r in classified(spark).collect()} == {("A", "LANG", "en,fr"), ("B", "LANG", "de")}
    assert {tuple(r) for r in classified(spark, "COLOUR").collect()} == {("A", "TINT", "red")}
    assert classified(spark, "none").count() == 0


def test_planning_unit_of_posted_products(spark):
    assert [tuple(r) for r in planned(spark).collect()] == [("12".zfill(18), "NA", "H1", "P1")]


def test_dimension_has_one_row_per_material(spark, data_root):
    read = lambda t: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet"))
    materials, units, values = map(read, ("materials", "material_units", "material_values"))
    got = products.product_dimension(materials, units, values, classified(spark), planned(spark)).collect()
    assert sorted(r.material_id for r in got) == sorted(r.material_id for r in materials.select("material_id").distinct().collect())
    by_id = {r.material_id: r.asDict() for r in got}
    for part in (products.product_coded_attributes(values), products.product_launch_dates(values),
                 products.product_attribute_pivot(values), products.product_barcodes(units),
                 products.product_pack_ratios(units), products.product_flags(materials)):
        for r in part.filter("material_id is not null").collect():
            if r.material_id in by_id:
                assert r.asDict().items() <= by_id[r.material_id].items()
    for r in products.product_lineage(materials).filter("material_id is not null").collect():
        assert r.copied_from in by_id[r.material_id]["copied_from"].split(",")
