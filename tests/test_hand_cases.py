"""Reports on tiny made-up extracts with hand-computed answers."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfwise.config import SegmentRules
from shelfwise.plans import anomalies, baskets, costing, crosssell, demand, forecast, inventory, questions, quotes, retention, revenue
from shelfwise.plans.segmentation import segment_expr
from tests.tiny import line, sale, t, write_extract


def test_segment_rules_profile_c(spark):
    rows = [(180, 7, 10, 800), (181, 7, 10, 800), (361, 7, 10, 800)]
    df = spark.createDataFrame(rows, "recency int, frequency bigint, monetary_score int, age int")
    got = [r[0] for r in df.select(segment_expr(SegmentRules())).collect()]
    assert got == ["Champion", "Lapsed", "Inactive"]


def test_monthly_retention_compares_with_previous_observed_month(spark):
    root = write_extract(spark, {"sale_orders": [
        sale(1, 1, "2025-01-05 10:00"), sale(2, 2, "2025-01-06 10:00"),
        sale(3, 1, "2025-03-05 10:00"), sale(4, 3, "2025-03-06 10:00"),
    ]})
    rows = retention.monthly_retention(spark, root).collect()
    assert [(r.month, r.retained, r.previous_customers, r.retention_rate) for r in rows] == [
        (dt.date(2025, 3, 1), 1, 2, 50.0)
    ]


def test_latest_version_decides_status(spark):
    root = write_extract(spark, {"sale_orders": [
        sale(1, 1, "2025-01-05 10:00", status="OPEN", loaded=t("2025-01-05 11:00")),
        sale(1, 1, "2025-01-05 10:00", status="COMPLETED", loaded=t("2025-01-20 11:00")),
        sale(2, 2, "2025-01-06 10:00", status="COMPLETED", loaded=t("2025-01-06 11:00")),
        sale(2, 2, "2025-01-06 10:00", status="CANCELLED", loaded=t("2025-02-06 11:00")),
    ]})
    rows = questions.year_ticket(spark, root).collect()
    assert [(r.year, r.sales) for r in rows] == [(2025, 1)]


def test_weekly_cadence_and_next_purchase(spark):
    sales = [sale(i, 7, (dt.datetime(2025, 3, 3, 10) + dt.timedelta(days=7 * i)).isoformat(sep=" ")) for i in range(6)]
    root = write_extract(spark, {"sale_orders": sales})
    cad = forecast.purchase_cadence(spark, root, as_of="2025-04-20").first()
    assert (cad.orders, cad.per_week, cad.cadence, cad.regularity) == (6, 1.2, "weekly", "very regular")
    nxt = forecast.next_purchase_date(spark, root, as_of="2025-04-20").first()
    assert nxt.next_purchase == dt.datetime(2025, 4, 14, 10) and nxt.status == "active"


def test_half_month_slots_need_three_months(spark):
    sales = [sale(i, 7, f"2025-0{1 + i // 3}-{10 + i:02d} 10:00") for i in range(6)]
    sales[-1] = sale(5, 7, "2025-03-20 10:00")
    root = write_extract(spark, {"sale_orders": sales})
    assert forecast.half_month_probability(spark, root, as_of="2025-04-01").count() == 0


def test_quote_conversion_rate(spark):
    root = write_extract(spark, {
        "shoppers": [dict(customer_id=1, name="Cliente Teste", created_ts=t("2020-01-01 00:00")),
                     dict(customer_id=2, name="Outro", created_ts=t("2020-01-01 00:00"))],
        "sale_orders": [
            sale(1, 1, "2025-06-01 10:00", total=100, sale_type="QUOTE", status="OPEN"),
            sale(2, 1, "2025-06-02 10:00", total=300),
            sale(3, 2, "2025-06-02 10:00", total=50),
        ],
        "order_lines": [line(1, 1, 10, line_total=100), line(2, 2, 10, line_total=300), line(3, 3, 10, line_total=50)],
    })
    rows = quotes.quote_conversion(spark, root).collect()
    assert [(r.customer_id, r.conversion, r.quote_cat_1, r.quote_share_1, r.quote_cat_2) for r in rows] == [
        (1, 75.0, "Uncategorised", 100.0, "N/A")
    ]


def test_abc_running_share_includes_the_row(spark):
    for values, want in (([80, 15, 5], ["A", "B", "C"]), ([90, 10], ["B", "C"])):
        df = spark.createDataFrame([(i, D(v), 1) for i, v in enumerate(values)], "product_id long, value_90 decimal(28,2), qty_90 long")
        got = [r.abc for r in inventory.abc_of(df).orderBy("product_id").collect()]
        assert got == want


def test_reconciliation_product_passes_if_any_store_does(spark):
    root = write_extract(spark, {
        "stock_counts": [
            dict(product_id=1, store_id=1, snapshot_ts=t("2025-06-30 22:00"), on_hand=D("10.01")),
            dict(product_id=1, store_id=2, snapshot_ts=t("2025-06-30 22:00"), on_hand=D("15")),
        ],
        "stock_moves": [
            dict(movement_id=1, product_id=1, store_id=1, movement_ts=t("2025-06-01 10:00"), seq=1, movement_type="E",
                 origin="C", quantity=D("10"), balance_after=D("10")),
            dict(movement_id=2, product_id=1, store_id=2, movement_ts=t("2025-06-01 10:00"), seq=2, movement_type="E",
                 origin="C", quantity=D("10"), balance_after=D("10")),
        ],
    })
    rec = {r.store_id: r.consistent for r in inventory.stock_reconciliation(spark, root).collect()}
    assert rec == {1: True, 2: False}
    summary = inventory.reconciliation_summary(spark, root).first()
    assert (summary.products, summary.consistent_products, summary.largest_gap) == (1, 1, D("5.000"))


def _lines(spark, quantities, recent_qty):
    base = dt.datetime(2025, 3, 1, 10)
    rows = [(i, i, 1, base + dt.timedelta(days=i), 100 + i, D(q)) for i, q in enumerate(quantities)]
    rows.append((99, 99, 1, dt.datetime(2025, 6, 25, 10), 999, D(recent_qty)))
    return spark.createDataFrame(rows, "line_id long, sale_id long, product_id long, sale_ts timestamp_ntz, customer_id long, quantity decimal(18,3)")


def test_zscore_flags_only_above_three(spark):
    cut = F.lit("2025-07-01").cast("timestamp_ntz")
    flagged = anomalies.zscore_of(_lines(spark, [1] * 10, 100), cut).collect()
    assert len(flagged) == 1 and round(flagged[0].z, 2) == 3.16
    assert anomalies.zscore_of(_lines(spark, [1] * 8, 100), cut).count() == 0


def test_tukey_fences(spark):
    cut = F.lit("2025-07-01").cast("timestamp_ntz")
    row = anomalies.tukey_of(_lines(spark, [1, 2, 3, 4], 100), cut).first()
    assert (row.lower, row.upper, row.side, row.distance) == (-1.0, 7.0, "high", 93.0)


def test_pair_rule_support_confidence_lift(spark):
    baskets = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 3), (4, 2), (4, 3), (5, 1), (5, 2), (5, 3)]
    items = spark.createDataFrame(baskets, "sale_id long, product_id long")
    rules = {(r.base, r.recommended): r for r in crosssell.pair_rules(items, "sale_id", 0.0, 0.0).collect()}
    r = rules[(1, 2)]
    assert (r.support, r.confidence, r.lift, r.both) == (0.6, 0.75, 0.94, 3)
    assert rules[(2, 1)].lift == r.lift


def test_personal_basket_finds_the_closure(spark):
    rows = [(1, s, p) for s, ps in enumerate([[1, 2, 3], [1, 2, 3], [1, 2, 3], [1, 4], [5]]) for p in ps]
    items = spark.createDataFrame(rows, "customer_id long, sale_id long, product_id long")
    best = baskets.best_patterns(items, baskets.basket_counts(items)).first()
    assert (best.items, best.support) == ([1, 2, 3], 3)


def test_stock_value_vs_prior_year_aggregates_each_side_first(spark):
    counts = []
    for when in ("2024-06-30 22:00", "2025-06-30 22:00"):
        counts += [dict(product_id=1, store_id=1, snapshot_ts=t(when), on_hand=D(1)),
                   dict(product_id=1, store_id=2, snapshot_ts=t(when), on_hand=D(2))]
    root = write_extract(spark, {
        "skus": [dict(product_id=1, name="Produto", code="1", created_ts=t("2020-01-01 00:00"), price=D(1), active=True, deleted=False)],
        "stock_counts": counts,
    })
    row = questions.stock_value_vs_prior_year(spark, root).first()
    assert (row.value_now, row.value_prior) == (D(3), D(3))


def _levelwise_itemsets(baskets, min_support):
    """Exact frequent sets by counting every candidate against every basket."""
    need = D(str(min_support)) * len(baskets)
    level = {frozenset([p]) for b in baskets for p in b}
    found = {}
    while level:
        kept = {s: c for s in level if (c := sum(1 for b in baskets if s <= b)) >= need}
        found.update(kept)
        sets = list(kept)
        level = {a | b for i, a in enumerate(sets) for b in sets[i + 1:] if len(a | b) == len(a) + 1}
    return found


def test_sale_itemsets_match_an_exact_levelwise_count(spark, sf0001):
    lines = crosssell.CrossSellPlan(spark, sf0001).lines.select("sale_id", "product_id").distinct().collect()
    sales = {}
    for line in lines:
        sales.setdefault(line.sale_id, set()).add(line.product_id)
    want = _levelwise_itemsets([frozenset(s) for s in sales.values()], 0.01)
    rows = crosssell.sale_itemsets(spark, sf0001, min_support=0.01).collect()
    assert {frozenset(r["items"]): r.freq for r in rows} == want
    assert len(rows) == len(want)


def test_customer_products_count_sales_and_sizes(spark, sf0001):
    rows = crosssell.customer_products(spark, sf0001).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.customer_id, []).append(r)
    assert rows and all(r.basket_size == len(own) for own in sizes.values() for r in own)


def test_empty_text_and_empty_results_survive_the_layers(spark, tmp_path):
    from shelfwise.sources import lake

    schema = "k long, name string"
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x")], schema)
    landed = lake.land_transient(df, str(tmp_path), "t")
    bronze = lake.to_bronze(spark, landed, schema, str(tmp_path), "t", "2025-07-01")
    assert {r.k: r.name for r in bronze.collect()} == {1: "", 2: None, 3: "x"}
    silver = lake.to_silver(bronze, ["k"], str(tmp_path), "t")
    assert {r.k for r in lake.to_gold(silver, str(tmp_path), "t", "2025-07-01").collect()} == {1, 3}
    assert lake.to_gold(silver.where("false"), str(tmp_path), "t", "2025-07-02").count() == 0
    assert lake.to_gold(silver.where("false"), str(tmp_path), "t", "2025-07-01").count() == 0
    assert lake.to_gold(silver, str(tmp_path), "t", "2025-07-02").count() == 2


def test_best_pattern_matches_subset_enumeration(spark):
    import itertools
    import random

    rng = random.Random(3)
    rows, baskets_of = [], {}
    for customer in range(1, 9):
        baskets_of[customer] = []
        for s in range(rng.randint(4, 9)):
            products = sorted(p for p in range(1, 8) if rng.random() < 0.5) or [rng.randint(1, 7)]
            baskets_of[customer].append(set(products))
            rows += [(customer, customer * 100 + s, p) for p in products]
    items = spark.createDataFrame(rows, "customer_id long, sale_id long, product_id long")
    got = {r.customer_id: (list(r.items), r.support) for r in baskets.best_patterns(items, baskets.basket_counts(items)).collect()}
    want = {}
    for customer, bs in baskets_of.items():
        n = len(bs)
        if n < 5:
            continue
        need = max(2, n // 3)
        union = sorted(set().union(*bs))
        found = [
            (sum(1 for b in bs if set(c) <= b), list(c))
            for k in range(2, 6) for c in itertools.combinations(union, k)
        ]
        found = [(s, c) for s, c in found if s >= need]
        if found:
            s, c = min(found, key=lambda x: (-x[0], -len(x[1]), x[1]))
            want[customer] = (c, s)
    assert got == want


def test_backtest_counts_forecasts_that_came_true(spark):
    weekly = [sale(i, 1, str(dt.datetime(2025, 1, 6, 10) + dt.timedelta(days=7 * i))) for i in range(12)]
    # The last sale before the cut (2 April) is on 24 March, so 31 March is forecast.
    root = write_extract(spark, {"sale_orders": [*weekly, sale(50, 1, "2025-04-05 09:00"), sale(51, 2, "2025-04-05 09:00")]})
    rows = forecast.return_forecast_backtest(spark, root).collect()
    assert [tuple(r) for r in rows] == [("weekly", 1, 1, 1, 5.0)]


def test_wide_baskets_count_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(crosssell, "PRODUCTS_PER_SLICE", 3)
    items = spark.createDataFrame([(1, p) for p in range(20)] + [(2, 4), (2, 9)], "customer_id long, product_id long")
    got = {(r.a, r.b): r.both for r in crosssell.count_pairs(items, "customer_id").collect()}
    assert got == {(a, b): 2 if (a, b) == (4, 9) else 1 for a in range(20) for b in range(a + 1, 20)}


def test_favourites_are_the_products_on_most_lines(spark):
    rows = [(1, 5)] * 3 + [(1, 2)] * 2 + [(1, 9)] * 2 + [(1, 10)] * 2 + [(2, 1)]
    lines = spark.createDataFrame(rows, "customer_id long, product_id long")
    wanted = spark.createDataFrame([(1,)], "customer_id long")
    assert sorted(tuple(r) for r in baskets.favourite_products(lines, wanted).collect()) == [(1, 2), (1, 5), (1, 9)]


def test_category_review_ranks_ties_together(spark):
    skus = [dict(product_id=p, name=f"P{p}", category_id=1, created_ts=t("2020-01-01 00:00"), active=True, deleted=False) for p in (1, 2, 3, 4)]
    root = write_extract(spark, {
        "categories": [dict(category_id=1, name="Hidráulica")], "skus": skus,
        "sale_orders": [sale(1, 1, "2025-05-01 10:00"), sale(2, 1, "2024-05-01 10:00")],
        "order_lines": [line(1, 1, 1, line_total=10), line(2, 1, 2, line_total=10), line(3, 1, 3, line_total=4), line(4, 2, 3, line_total=8)],
    })
    rows = questions.category_review(spark, root).collect()
    assert [(r.product_id, r.rank, r.value_q, r.change_pct) for r in rows] == [
        (1, 1, D(10), 100.0), (2, 1, D(10), 100.0), (3, 3, D(4), -50.0), (4, 4, D(0), 0.0)
    ]


def test_segment_tables_follow_the_tenant_profile(spark, tmp_path):
    from shelfwise.config import PROFILE_A, PROFILE_B
    from shelfwise.plans import segmentation

    people = [dict(customer_id=c, person_type=k, name="N", created_ts=t("2020-01-01 00:00")) for c, k in ((1, "F"), (2, None))]
    # Both last bought 200 days before: recent for profile B only, which leaves out customers of no known type.
    root = write_extract(spark, {"shoppers": people, "sale_orders": [sale(c, c, "2024-12-13 00:00") for c in (1, 2)]})
    got = {
        p.name: {r.customer_id: r.segment for r in segmentation.segment_table_refresh(spark, root, target=str(tmp_path / p.name), profile=p).collect()}
        for p in (PROFILE_A, PROFILE_B)
    }
    assert got == {"A": {1: "Lapsed", 2: "Lapsed"}, "B": {1: "Recent low"}}


def test_this_year_is_compared_with_the_same_months_of_last_year(spark):
    root = write_extract(spark, {"sale_orders": [
        sale(1, 1, "2024-06-30 10:00", total=100), sale(2, 1, "2025-06-30 10:00", total=150),
        sale(3, 1, "2024-07-01 00:00", total=7), sale(4, 1, "2023-12-31 23:00", total=7),
    ]})
    assert tuple(questions.ytd_vs_prior_year(spark, root).first()) == (D(100), D(150), D(50), 50.0)
    assert tuple(questions.ytd_vs_prior_year(spark, root, "2025-01-15").first()) == (None,) * 4


def _bought(purchase_id, when, price, quantity, product_id=5):
    return dict(purchase_id=purchase_id, supplier_id=1, purchase_ts=t(when), product_id=product_id, unit_price=D(price), quantity=D(quantity))


def test_a_margin_uses_the_price_known_at_the_sale(spark):
    root = write_extract(spark, {
        "purchase_lines": [_bought(1, "2025-05-01 00:00", "2.00", 9), _bought(2, "2025-06-01 08:00", "3.00", 9), _bought(3, "2025-06-01 08:00", "4.00", 9)],
        "sale_orders": [sale(i, 1, when) for i, when in enumerate(["2025-05-20 10:00", "2025-06-01 08:00", "2025-06-01 07:59", "2025-04-30 10:00"])],
        "order_lines": [line(i, i, 5, quantity=2, line_total=5) for i in range(4)] + [line(9, 0, 5, line_total=0), line(0, 0, 5, quantity=2, line_total=5)],
    })
    rows = {r.line_id: (r.purchase_price, r.cost, r.margin, r.margin_pct) for r in costing.sale_margins(spark, root).collect()}
    assert rows == {0: (2, 4, 1, 20.0), 1: (4, 8, -3, -60.0), 2: (2, 4, 1, 20.0), 3: (None,) * 4, 9: (2, 2, -2, None)}


def test_stock_is_valued_by_the_latest_lots(spark):
    count = lambda product_id, on_hand: dict(product_id=product_id, store_id=1, snapshot_ts=t("2025-06-30 22:00"), on_hand=D(on_hand))
    root = write_extract(spark, {
        "stock_counts": [count(5, 8), count(6, -2), count(7, 4)],
        "purchase_lines": [
            _bought(1, "2025-01-01 00:00", "2.00", 10), _bought(2, "2025-05-01 00:00", "3.00", 5), _bought(3, "2025-07-02 00:00", "9.00", 5),
            _bought(4, "2025-05-01 00:00", "1.00", 5, 6), _bought(5, "2025-05-01 00:00", "1.00", 1, 7), _bought(5, "2025-05-01 00:00", "1.00", 1, 7),
        ],
    })
    rows = {r.product_id: tuple(r)[1:] for r in costing.fifo_stock_value(spark, root).collect()}
    assert rows == {5: (8, 2, 8, 0, 21, t("2025-01-01 00:00")), 6: (-2, 0, 0, 0, 0, None), 7: (4, 2, 2, 2, 2, t("2025-05-01 00:00"))}


def test_revenue_changes_when_a_sale_is_completed_late(spark):
    root = write_extract(spark, {"sale_orders": [
        sale(1, 1, "2025-05-30 10:00", total=10, status="OPEN"), sale(1, 1, "2025-05-30 10:00", total=12, loaded=t("2025-06-03 10:00")),
        sale(2, 1, "2025-05-02 10:00", total=5), sale(2, 1, "2025-05-02 10:00", total=5, status="CANCELLED", loaded=t("2025-07-01 00:00")),
    ]})
    rows = [tuple(r) for r in revenue.revenue_as_known(spark, root, "2025-08-01").orderBy("known_at").collect()]
    day = lambda m: dt.date(2025, m, 1)
    assert rows == [(day(5), day(6), 1, 5, None), (day(5), day(7), 2, 17, 12), (day(5), day(8), 1, 12, -5)]


def test_customers_are_counted_once_in_every_subtotal(spark, sf001):
    from tests.compare import duckdb_rows

    _, rows = duckdb_rows(sf001, """
        WITH cur AS (SELECT * FROM sale_orders QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_ts DESC) = 1),
        l AS (SELECT DISTINCT line_id, sale_id, product_id, line_total FROM order_lines WHERE product_id IS NOT NULL)
        SELECT grouping(store_id) = 0, grouping(category_id) = 0, grouping(month) = 0, store_id, category_id, month, count(DISTINCT customer_id), sum(line_total)
        FROM (SELECT store_id, category_id, CAST(date_trunc('month', sale_ts) AS DATE) AS month, customer_id, line_total
              FROM l JOIN cur USING (sale_id) LEFT JOIN skus USING (product_id)
              WHERE sale_type = 'ORDER' AND status = 'COMPLETED' AND customer_id IS NOT NULL) GROUP BY CUBE (store_id, category_id, month)""")
    got = {tuple(r)[:6]: (r.customers, r.value) for r in revenue.customer_reach(spark, sf001).collect()}
    assert got.keys() == {r[:6] for r in rows}
    for *key, customers, value in rows:
        assert got[tuple(key)][1] == value and abs(got[tuple(key)][0] - customers) <= 0.05 * customers


def test_demand_is_forecast_without_the_month_itself(spark, sf001):
    rows = demand.demand_forecast(spark, sf001).collect()
    checked = [r for r in rows if r.actual is not None]
    assert {r.month for r in checked} == {dt.date(2025, 6, 1)} and {r.month for r in rows} == {dt.date(2025, 6, 1), dt.date(2025, 7, 1)}
    off = lambda name: sum(abs(float(r.actual) - r[name]) for r in checked)
    assert off("forecast") < off("moving_avg")
    sales = [sale(i, 1, f"2025-0{m}-10 10:00") for i, m in enumerate([3, 4, 5, 6])]
    root = write_extract(spark, {"sale_orders": sales, "order_lines": [line(i, i, 5, quantity=q) for i, q in enumerate([3, 6, 3, 1000])]})
    first, second = sorted(demand.demand_forecast(spark, root).collect(), key=lambda r: r.month)
    assert (first.moving_avg, first.actual, second.actual) == (4.0, 1000, None) and 0 <= first.forecast <= 6
