"""Jobs without reference SQL, checked by invariants on the sf0.001 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import business, history, metrics, model, profile, quality, reports, staging, text, warehouse
from mercato.plans.refresh import fact_orders
from mercato.sources.raw import KEYS


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_fact_orders_one_row_per_line_and_flags_never_null(spark, small):
    f = fact_orders(spark, small)
    assert f.groupBy("id", "order_item_id").count().filter("count > 1").count() == 0
    flags = [c for c in f.columns if c.startswith(("has_", "is_"))]
    assert len(flags) == 7
    assert f.filter(" OR ".join(f"{c} IS NULL" for c in flags)).count() == 0
    assert f.filter("has_no_items AND order_item_id IS NOT NULL").count() == 0


def test_fact_sales_allocation_sums_to_payment(spark, small):
    s = warehouse.fact_sales(spark, small)
    per = (s.filter("allocated_payment IS NOT NULL").groupBy("order_id")
             .agg(F.sum("allocated_payment").alias("a"), F.first("total_payment").alias("t")))
    assert per.filter(F.abs(F.col("a") - F.col("t").cast("double")) > 1e-6).count() == 0


def test_cohort_month_zero_retention_is_one(spark, small):
    c = metrics.cohort_retention(spark, small)
    assert c.filter("months_since = 0 AND retention <> 1.0").count() == 0
    m = metrics.cohort_matrix(spark, small)
    assert m.filter("m0 <> 1.0").count() == 0


def test_rfm_quartile_scores_in_range_and_one_segment_per_person(spark, small):
    r = metrics.rfm_quartile_segments(spark, small)
    assert r.groupBy("customer_unique_id").count().filter("count > 1").count() == 0
    for c in ["r_score", "f_score", "m_score"]:
        assert r.filter(~F.col(c).between(1, 4)).count() == 0
    shares = metrics.rfm_rule_segments(spark, small).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)


def test_history_has_one_open_version_per_key(spark, small):
    h = history.scd2_reviews_timestamp(spark, small)
    assert h.filter("is_current").groupBy("review_id", "order_id").count().filter("count <> 1").count() == 0
    p = history.scd2_products_check(spark, small)
    assert p.filter("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0


def test_reconciliation_passes_on_consistent_data(spark, small):
    assert quality.dq_reconcile_totals(spark, small).filter("NOT passed").count() == 0


def test_odd_tables_run_through_key_jobs(spark, odd):
    for fn in [staging.stage_orders, staging.clean_products, business.vip_customers, metrics.headline_kpis,
               metrics.cohort_matrix, text.comment_length_profile, profile.missing_value_profile,
               warehouse.dim_location, quality.dq_key_checks]:
        fn(spark, odd).collect()


def test_scorecards_and_distributions_hold_their_invariants_on_odd_tables(spark, odd):
    card = reports.seller_scorecard(spark, odd).collect()
    assert len(card) == len({r.seller_id for r in card})
    ranks = {}
    for r in card:
        ranks.setdefault(r.seller_state, []).append(r.state_rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())
    facts = warehouse.fact_reviews(spark, odd).collect()
    assert len(facts) == len({r.order_id for r in facts}) and all(r.reviews_on_order >= 1 for r in facts)
    for df, part, share in [(reports.basket_size_distribution(spark, odd), "measure", "share"),
                            (reports.category_seasonality(spark, odd), "order_month", "month_share"),
                            (reports.review_response_lag(spark, odd), "review_score", "share")]:
        totals = df.groupBy(part).agg(F.sum(share).alias("t")).collect()
        assert totals and all(abs(r.t - 1.0) < 1e-9 for r in totals)


def test_nightly_refresh_passes_its_gates_on_odd_tables(spark, odd):
    from mercato.plans.refresh import nightly_full_refresh
    rows = nightly_full_refresh(spark, odd).collect()
    models = {r.model: r for r in rows}
    assert {"stg_order_items", "fact_orders", "fact_sales", "dim_reviews", "mart_customer_360"} <= set(models)
    # Lines without an item number pass the gate, so the published fact is the whole job result.
    assert models["fact_sales"].rows == warehouse.fact_sales(spark, odd).count()
    assert models["stg_order_items"].rows == staging.stage_order_items(spark, odd).count()


@pytest.mark.parametrize("job", [warehouse.fact_sales, warehouse.dim_customers, warehouse.dim_products, warehouse.dim_sellers, business.mart_monthly_revenue])
def test_jobs_read_latest_versions_like_raw_logs(spark, odd, tmp_path, job):
    shop = model.Shop(spark, odd)
    for table, keys in KEYS.items():
        (shop.latest(table) if keys and table != "category_translation" else shop.raw(table)).write.parquet(f"{tmp_path}/{table}.parquet")
    got, want = job(spark, model.LatestVersions(tmp_path)), job(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_missing_product_sizes_take_the_exact_median(spark, odd):
    sizes = list(staging.PRODUCT_RANGES)
    products = staging.Shop(spark, odd).products
    stated = products.select("product_id", *[
        staging.clean_numeric(c, *limits).cast("double").alias(c) for c, limits in staging.PRODUCT_RANGES.items()])
    medians = stated.agg(*[F.median(c).alias(c) for c in sizes]).first().asDict()
    got = staging.clean_products(spark, odd).select("product_id", *sizes)
    want = stated.fillna(medians)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_pair_of_categories_reads_the_same_both_ways(spark, odd):
    pairs = {(r.category, r.other_category): r for r in business.category_affinity(spark, odd).collect()}
    assert pairs
    for (a, b), r in pairs.items():
        assert a != b and (r.orders_together, r.support, r.lift) == tuple(getattr(pairs[b, a], c) for c in (
            "orders_together", "support", "lift"))
