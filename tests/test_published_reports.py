"""Published reports on small made-up extracts with hand-computed answers."""

from decimal import Decimal as D

from shelfwise.plans import anomalies, inventory, quotes, segmentation
from tests.tiny import line, sale, t, write_extract


def _move(number, product_id, balance, when="2025-06-30 10:00"):
    return dict(movement_id=number, product_id=product_id, store_id=1, movement_ts=t(when), seq=number,
                movement_type="E", origin="C", quantity=D(balance), balance_after=D(balance))


def _count(product_id, on_hand, supplier=None):
    return dict(product_id=product_id, store_id=1, snapshot_ts=t("2025-06-30 22:00"), on_hand=D(on_hand), default_supplier_id=supplier)


def _bought(purchase_id, when, price, supplier):
    return dict(purchase_id=purchase_id, product_id=1, purchase_ts=t(when), unit_price=D(price), quantity=D(1), supplier_id=supplier)


def _demand_extract(spark):
    """Product 1 sells in four months, product 2 on both sides of the start of the last 364 days."""
    return write_extract(spark, {
        "sale_orders": [
            sale(1, 1, "2025-06-05 10:00"), sale(2, 1, "2025-05-05 10:00"), sale(3, 2, "2025-04-05 10:00"),
            sale(4, 2, "2024-05-05 10:00"), sale(5, 2, "2024-07-01 10:00"), sale(6, 2, "2024-07-02 10:00"),
        ],
        "order_lines": [
            line(1, 1, 1, 24, 240), line(2, 2, 1, 12, 120), line(3, 2, 1, 12, 110), line(4, 3, 1, 12, 120),
            line(5, 4, 1, 100, 900), line(6, 5, 2, 12, 10), line(7, 6, 2, 12, 10),
        ],
        "stock_moves": [_move(1, 1, "2")],
        "stock_counts": [_count(1, "2", supplier=8)],
        "purchase_lines": [_bought(1, "2025-01-01 10:00", "3", 8), _bought(2, "2025-02-01 10:00", "4", 7)],
    })


def test_inventory_report_and_its_indicators(spark, tmp_path):
    root = write_extract(spark, {
        "sale_orders": [sale(1, 1, "2025-06-05 10:00")],
        "order_lines": [line(1, 1, 1, 90, 80), line(2, 1, 2, 9, 20)],
        "stock_counts": [_count(1, "30"), _count(2, "-5"), _count(3, "10")],
        "purchase_lines": [_bought(1, "2025-01-01 10:00", "3", 8)],
    })
    report = {r.product_id: r for r in inventory.inventory_report(spark, root, target=str(tmp_path)).collect()}
    assert [(report[k].abc, report[k].status, report[k].cover_days, report[k].stock_value) for k in (1, 2, 3)] == [
        ("A", "Active", 30.0, 90), ("C", "Active", 0.0, 0), ("No sales", "Never sold", 0.0, 0)
    ]
    for _ in range(2):
        rows = inventory.inventory_kpis(spark, root, target=str(tmp_path)).collect()
    assert len(rows) == 1
    k = rows[0]
    assert (k.skus, k.active_share, k.active_in_stock_share, k.inactive_share, k.never_sold_in_stock_share) == (3, 66.67, 33.33, 0.0, 33.33)
    assert (k.a_sku_share, k.a_value_share, k.a_mean_stock, k.a_cover_days) == (33.33, 80.0, 30.0, 30.0)
    assert (k.b_sku_share, k.b_value_share, k.b_mean_stock, k.b_cover_days) == (0.0, 0.0, None, None)
    assert (k.c_value_share, k.c_mean_stock, k.c_cover_days) == (20.0, -5.0, -50.0)
    assert (k.positive_stock_cost, k.negative_stock_cost) == (90, 0)


def test_consolidated_outliers_need_an_empty_shelf(spark):
    """Both products sell singly, then 100 at once; only product 1 has no stock left."""
    days = [f"2025-03-{d:02d} 10:00" for d in range(1, 11)] + ["2025-06-10 10:00", "2025-06-25 10:00"]
    sizes = [1] * 11 + [100]
    root = write_extract(spark, {
        "sale_orders": [sale(i, i, day) for i, day in enumerate(days)],
        "order_lines": [line(10 * i + p, i, p, n) for i, n in enumerate(sizes) for p in (1, 2)],
        "stock_moves": [_move(1, 1, "0"), _move(2, 2, "1000")],
    })
    rows = anomalies.consolidated_outliers(spark, root).collect()
    assert [(r.sale_id, r.product_id, r.quantity, r.method_names, r.methods) for r in rows] == [(11, 1, 100, "trailing,tukey,zscore", 3)]
    r = rows[0]
    assert (round(r.z, 4), r.tukey_distance, r.trailing_ratio, r.mad_score, r.cover_days, r.stock) == (3.3166, 99.0, 100.0, None, 0.0, 0)
    kept = anomalies.consolidated_outliers(spark, root, max_days=10_000).collect()
    assert {r.product_id for r in kept} == {1, 2}
    gated = anomalies.stockout_gated_outliers(spark, root).collect()
    assert [(r.product_id, r.side, r.distance, r.cover_days) for r in gated] == [(1, "high", 99.0, 0.0)]


def test_top_quote_categories_break_ties_by_name(spark):
    root = write_extract(spark, {
        "shoppers": [dict(customer_id=1, name="Made-up shopper", created_ts=t("2020-01-01 00:00"))],
        "categories": [dict(category_id=k, name=n) for k, n in enumerate("BACD")],
        "skus": [dict(product_id=k, category_id=k) for k in range(4)],
        "sale_orders": [
            sale(1, 1, "2025-06-01 10:00", sale_type="QUOTE", status="OPEN"),
            sale(2, 1, "2025-06-01 10:00", sale_type="QUOTE", status="CANCELLED"),
            sale(3, 1, "2025-06-02 10:00"), sale(4, 9, "2025-06-02 10:00"),
        ],
        "order_lines": [line(k, 1, k, line_total=v) for k, v in enumerate((50, 50, 30, 20))]
        + [line(4, 2, 3, line_total=500), line(5, 3, 77, line_total=5), line(6, 4, 1, line_total=5)],
    })
    rows = quotes.quote_top_categories(spark, root).orderBy("kind", "rank").collect()
    assert [(r.customer_id, r.kind, r.rank, r.category, r.value, r.share) for r in rows] == [
        (1, "order", 1, "Uncategorised", 5, 100.0),
        (1, "quote", 1, "A", 50, 33.3), (1, "quote", 2, "B", 50, 33.3), (1, "quote", 3, "C", 30, 20.0),
    ]
    values = quotes.quote_vs_order_value(spark, root).collect()
    assert [(r.customer_id, r.quoted, r.ordered) for r in values] == [(1, 650, 5)]


def test_segment_metrics_of_a_date_are_replaced(spark, tmp_path):
    root = write_extract(spark, {
        "shoppers": [dict(customer_id=k, person_type=p, created_ts=t("2020-01-01 00:00")) for k, p in ((1, "F"), (2, "J"))],
        "sale_orders": [sale(1, 1, "2025-06-01 10:00"), sale(2, 2, "2025-06-11 10:00")],
    })
    for _ in range(2):
        rows = segmentation.segment_daily_metrics(spark, root, target=str(tmp_path)).collect()
    assert len(rows) == 10 and {str(r.snapshot_date) for r in rows} == {"2025-07-01"}
    every = next(r for r in rows if r.segment == "All")
    assert (every.individuals, every.companies, every.total, every.mean_recency) == (1, 1, 2, 24.0)
    assert sum(r.total for r in rows if r.segment != "All") == 2
