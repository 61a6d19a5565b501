"""Contracts on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from mercato.plans.contracts import accepted_rows, quarantine, shop_contracts, write_contracted
from mercato.sources.raw import SCHEMAS

from .made_up import made_up


def tables(spark):
    rows = {"shop_orders": [{"order_id": "a", "customer_id": "c", "order_status": " Shipped "}, {"order_id": "b", "customer_id": "?", "order_status": "lost"},
                            {"order_id": "c", "customer_id": "d"}],
            "buyers": [{"customer_id": "c", "customer_city": "x", "customer_state": "SP"}, {"customer_id": "d"}],
            "products": [{"product_id": "p"}, {"product_id": "q", "product_weight_g": 50_000}, {"product_id": "r", "product_photos_qty": 101}],
            "order_reviews": [{"review_id": "r", "order_id": "a", "review_score": s} for s in (5,)] + [{"review_id": "s", "order_id": "a", "review_score": 0}]}
    return {name: spark.createDataFrame([made_up(name, **r) for r in data], SCHEMAS[name]) for name, data in rows.items()}


def test_bad_rows_are_set_aside_and_good_rows_stay_unchanged(spark, tmp_path):
    given, contracts = tables(spark), shop_contracts()
    write_contracted(given, contracts, str(tmp_path / "gold"))
    assert {tuple(r) for r in quarantine(spark, str(tmp_path / "gold"), contracts).collect()} == {
        ("shop_orders", "b", "customer_unknown, status_unknown"), ("buyers", "d", "city_missing, state_missing"),
        ("products", "r", "size_out_of_range"), ("order_reviews", "s-a", "score_out_of_range")}
    good = accepted_rows(spark, str(tmp_path / "gold"), "shop_orders", contracts["shop_orders"])
    assert sorted(good.collect()) == sorted(given["shop_orders"].filter("order_id <> 'b'").collect())


def test_a_table_with_other_columns_is_refused_before_anything_is_written(spark, tmp_path):
    given = tables(spark)
    given["products"] = given["products"].withColumn("product_weight_g", F.lit("heavy")).drop("product_photos_qty").withColumn("remark", F.lit(1))
    with pytest.raises(ValueError, match="product_photos_qty is missing.*product_weight_g is string, declared int.*remark is int, declared nowhere"):
        write_contracted(given, shop_contracts(), str(tmp_path / "gold"))
    assert not (tmp_path / "gold").exists()
