"""Text exports and nested documents, on small tables made up for the tests."""

import json
from decimal import Decimal

import pytest

from mercato.plans.loads import load_by_mode
from mercato.sources.nested import load_order_documents
from mercato.sources.raw import SCHEMAS
from mercato.sources.typed import stage_typed


def test_malformed_text_becomes_null_and_is_kept_aside(spark, tmp_path):
    names = SCHEMAS["order_payments"].names
    rows = [{"order_id": "a", "payment_sequential": "1", "payment_installments": "2", "payment_value": "10.50", "_sdc_sequence": "9"},
            {"order_id": "a", "payment_sequential": "1", "payment_installments": "two", "payment_value": "11.00", "_sdc_sequence": "10"},
            {"order_id": "b", "payment_sequential": None, "payment_installments": None, "payment_value": "", "_sdc_sequence": "1"}]
    text = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} string" for n in names))
    report = {r.column_name: (r.malformed_values, r.staged_rows, r.null_values)
              for r in stage_typed(spark, {"order_payments": text}, str(tmp_path / "staged")).collect()}
    assert report == {"payment_installments": (1, 2, 2), "payment_value": (1, 2, 1)}
    staged = spark.read.parquet(str(tmp_path / "staged" / "order_payments"))
    assert staged.schema["payment_value"].dataType == SCHEMAS["order_payments"]["payment_value"].dataType
    # Load 10 follows load 9, though its text sorts before it.
    assert staged.filter("order_id = 'a'").first().payment_value == Decimal("11.00")
    kept = spark.read.parquet(str(tmp_path / "staged" / "malformed"))
    assert {tuple(r) for r in kept.select("table_name", "column_name", "original").collect()} == {
        ("order_payments", "payment_installments", "two"), ("order_payments", "payment_value", "")}


def test_order_documents_split_into_orders_and_lines(spark, tmp_path):
    line = {"order_item_id": 1, "product_id": "p", "seller_id": None, "price": 1.5, "freight_value": 0}
    documents = [
        {"order_id": "a", "order_status": " new\n", "customer": {"customer_unique_id": "u", "customer_city": 'são "x"'}, "lines": [line, line | {"order_item_id": 2}]},
        {"order_id": "b", "order_status": None, "customer": None, "lines": [line]},
        {"order_id": "c", "order_status": "new", "customer": None, "lines": []}]
    (tmp_path / "documents.json").write_text("\n".join(map(json.dumps, documents)))
    loaded = load_order_documents(spark, str(tmp_path / "documents.json"), str(tmp_path / "tables"))
    got = {(r.order_id, r.order_item_id): (r.order_status, r.customer__customer_city, r.price) for r in loaded.collect()}
    price = Decimal("1.50")
    assert got == {("a", 1): (" new\n", 'são "x"', price), ("a", 2): (" new\n", 'são "x"', price), ("b", 1): (None, None, price)}
    assert spark.read.parquet(str(tmp_path / "tables" / "orders")).count() == 3


@pytest.mark.parametrize("request_", [{"modes": ("append", "merge")}, {"tables": ("shop_orders", "nothing")}])
def test_unknown_modes_and_tables_are_refused_before_any_load(spark, tmp_path, request_):
    with pytest.raises(ValueError, match="unknown"):
        load_by_mode(spark, str(tmp_path), **request_)
