"""Customer segmentation: RFMA metrics, decile scores and value segments.

Per customer over completed sales: recency (days since the latest sale),
frequency (sales), monetary (header value) and age (days since the first
sale). Deciles score them; first-match rules turn scores into segments.
Everything is one plan: one aggregate by customer, one small edges row per
scoring group joined back by broadcast, and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.config import DEFAULT_PROFILE, PROFILES, SegmentRules, TenantProfile
from shelfwise.functions import conform, half_up, ts, whole_days
from shelfwise.functions.columns import as_datetime
from shelfwise.operators.quantiles import exact_percentiles, quantile_edges, quantile_scores
from shelfwise.operators.sales import completed_sales
from shelfwise.session import materialize
from shelfwise.sources.tables import Extract

SEGMENTS = [
    "New", "Champion", "Loyal high", "Loyal low", "Recent high",
    "Recent low", "Lapsed", "Inactive", "Unclassified",
]

RFMA_DDL = "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2), age int"
METRICS = ("recency", "frequency", "monetary")


# ---------------------------------------------------------------- operators

def rfma(sales: DataFrame, as_of: Column) -> DataFrame:
    """Recency, frequency, monetary and age per customer.

    `sales` are current completed sales with a customer, cut at `as_of`
    (one row per sale_id, so a plain count is the distinct count).
    """
    agg = sales.groupBy("customer_id").agg(
        F.max("sale_ts").alias("_last"),
        F.min("sale_ts").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("monetary"),
    )
    return agg.select(
        "customer_id",
        whole_days("_last", as_of).alias("recency"),
        "frequency",
        "monetary",
        whole_days("_first", as_of).alias("age"),
    )


def score_rfma(metrics: DataFrame, by: tuple[str, ...] = (), approx: bool = False) -> DataFrame:
    """Decile scores and bin ranges; recency scores high when recent."""
    return quantile_scores(metrics, METRICS, by=by, reverse=("recency",), approx=approx)


def segment_expr(rules: SegmentRules = DEFAULT_PROFILE.segments) -> Column:
    """First matching rule wins; see `SegmentRules` for the thresholds."""
    r, f, a, m = F.col("recency"), F.col("frequency"), F.col("age"), F.col("monetary_score")
    return (
        F.when((r <= rules.new_days) & (a <= rules.new_days), "New")
        .when((r <= rules.champion_recency) & (f >= rules.champion_frequency) & (m == rules.champion_decile), "Champion")
        .when((r <= rules.loyal_recency) & (a >= rules.loyal_age) & (f >= rules.loyal_frequency) & (m <= rules.loyal_decile), "Loyal low")
        .when((r <= rules.loyal_recency) & (a >= rules.loyal_age) & (f >= rules.loyal_frequency) & (m > rules.loyal_decile), "Loyal high")
        .when((r <= rules.recent_recency) & (f >= rules.recent_frequency) & (m > rules.recent_decile), "Recent high")
        .when((r <= rules.recent_recency) & (f >= rules.recent_frequency) & (m <= rules.recent_decile), "Recent low")
        .when((r > rules.lapsed_after) & (r <= rules.inactive_after), "Lapsed")
        .when(r > rules.inactive_after, "Inactive")
        .otherwise("Unclassified")
    )


def segment_customers(
    sale_orders: DataFrame,
    as_of,
    shoppers: DataFrame | None = None,
    rules: SegmentRules = DEFAULT_PROFILE.segments,
    approx: bool = False,
) -> DataFrame:
    """Metrics, scores and segment per customer.

    With `shoppers`, individuals (F) and companies (J) are scored against
    their own kind and every other customer drops out.
    """
    cut = ts(as_of)
    sales = completed_sales(sale_orders, cut, cols=("customer_id", "sale_ts", "total"), with_customer=True)
    metrics = rfma(sales, cut)
    by: tuple[str, ...] = ()
    if shoppers is not None:
        kinds = shoppers.select("customer_id", "person_type").where(F.col("person_type").isin("F", "J"))
        metrics = metrics.join(kinds, "customer_id")
        by = ("person_type",)
    # Scoring reads the metrics three times (value counts, groups, join back).
    scored = score_rfma(materialize(metrics), by=by, approx=approx)
    return scored.withColumn("segment", segment_expr(rules))


def segments_of_tenant(x: Extract, as_of, profile: TenantProfile) -> DataFrame:
    """Segments under a tenant's own limits, with person_type, scored by it or all together."""
    if profile.split_person_type:
        return segment_customers(x.sale_orders, as_of, x.shoppers, profile.segments)
    kinds = x.shoppers.select("customer_id", "person_type")
    return segment_customers(x.sale_orders, as_of, rules=profile.segments).join(kinds, "customer_id", "left")


def roll_segment_history(new: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Carry the prior run's segment and previous segment one step back.

    Newcomers get NULL history; customers only in the prior run drop out.
    """
    if previous is None:
        return new.withColumn("previous_segment", F.lit(None).cast("string")).withColumn(
            "second_previous_segment", F.lit(None).cast("string")
        )
    prior = previous.select(
        "customer_id",
        F.col("segment").alias("previous_segment"),
        F.col("previous_segment").alias("second_previous_segment"),
    )
    return new.join(prior, "customer_id", "left")


def enrich_segments(seg: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Contacts and tax ids; kind from which tax id is present."""
    contacts = shoppers.select("customer_id", "name", "email", "phone", "cpf", "cnpj")
    kind = (
        F.when(F.col("cpf").isNotNull(), "individual")
        .when(F.col("cnpj").isNotNull(), "company")
        .otherwise("unidentified")
    )
    return seg.join(contacts, "customer_id", "left").withColumn("customer_kind", kind)


def segment_profile_of(seg: DataFrame) -> DataFrame:
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        half_up(F.avg("recency")).alias("mean_recency"),
        half_up(F.avg("frequency")).alias("mean_frequency"),
        half_up(F.avg(F.col("monetary").cast("double"))).alias("mean_monetary"),
        half_up(F.avg("age")).alias("mean_age"),
    )


def segment_snapshot(seg: DataFrame, as_of) -> DataFrame:
    """One dated row per segment of the fixed list plus 'All'.

    The fixed label list is a tiny literal table, so segments with no
    customers still get a row (counts 0, means NULL).
    """
    spark = seg.sparkSession
    labels = spark.createDataFrame([(s,) for s in [*SEGMENTS, "All"]], "segment string")
    per = seg.groupBy("segment").agg(*_snapshot_aggs())
    total = seg.groupBy().agg(*_snapshot_aggs()).withColumn("segment", F.lit("All"))
    stats = per.unionByName(total)
    out = labels.join(F.broadcast(stats), "segment", "left").select(
        F.to_date(ts(as_of)).alias("snapshot_date"),
        "segment",
        F.coalesce("individuals", F.lit(0)).alias("individuals"),
        F.coalesce("companies", F.lit(0)).alias("companies"),
        (F.coalesce("individuals", F.lit(0)) + F.coalesce("companies", F.lit(0))).alias("total"),
        "mean_recency", "mean_frequency", "mean_monetary", "mean_age",
    )
    return out


def _snapshot_aggs():
    return [
        F.count_if(F.col("person_type") == "F").alias("individuals"),
        F.count_if(F.col("person_type") == "J").alias("companies"),
        half_up(F.avg("recency")).alias("mean_recency"),
        half_up(F.avg("frequency")).alias("mean_frequency"),
        half_up(F.avg(F.col("monetary").cast("double"))).alias("mean_monetary"),
        half_up(F.avg("age")).alias("mean_age"),
    ]


# ---------------------------------------------------------------- jobs

def customer_rfma(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFMA metrics per customer over completed sales up to `as_of`."""
    x = Extract(spark, root)
    cut = ts(as_of)
    sales = completed_sales(x.sale_orders, cut, cols=("customer_id", "sale_ts", "total"), with_customer=True)
    return conform(rfma(sales, cut), RFMA_DDL)


def rfma_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decile scores and readable bin ranges of recency, frequency, monetary."""
    scored = score_rfma(customer_rfma(spark, root, as_of))
    return conform(
        scored,
        "customer_id bigint, recency_score int, frequency_score int, monetary_score int, "
        "recency_range string, frequency_range string, monetary_range string",
    )


def rfma_scores_approx(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """Decile edges from `percentile_approx`, one row per (metric, p).

    Bounded memory per group, for customer bases too large for exact
    quantiles; the rank error is about 1/accuracy.
    """
    metrics = customer_rfma(spark, root, as_of)
    probs = [i / 10 for i in range(11)]
    aggs = [
        F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m) for m in METRICS
    ]
    wide = metrics.groupBy().agg(*aggs)
    rows = [
        F.struct(F.lit(m).alias("metric"), F.lit(p).alias("p"), F.element_at(F.col(m), i + 1).alias("edge"))
        for m in METRICS
        for i, p in enumerate(probs)
    ]
    out = wide.select(F.inline(F.array(*rows)))
    return conform(out, "metric string, p double, edge double")


def customer_segments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Value segment per customer, all customers scored together."""
    x = Extract(spark, root)
    seg = segment_customers(x.sale_orders, as_of)
    return conform(
        seg,
        "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2), age int, "
        "monetary_score int, segment string",
    )


SEGMENT_BY_TYPE_DDL = (
    "customer_id bigint, person_type string, recency int, frequency bigint, "
    "monetary decimal(28,2), age int, monetary_score int, segment string"
)


def customer_segments_by_person_type(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segments with individuals and companies scored against their own kind."""
    x = Extract(spark, root)
    return conform(segment_customers(x.sale_orders, as_of, x.shoppers), SEGMENT_BY_TYPE_DDL)


def segment_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Size and mean metrics per segment, largest first."""
    seg = customer_segments_by_person_type(spark, root, as_of)
    out = segment_profile_of(seg).orderBy(F.desc("customers"), "segment")
    return conform(
        out,
        "segment string, customers bigint, mean_recency double, mean_frequency double, "
        "mean_monetary double, mean_age double",
    )


def rfma_checks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distribution of each metric and the count of rows with age < recency."""
    m = customer_rfma(spark, root, as_of)
    aggs = [F.count_if(F.col("age") < F.col("recency")).alias("bad_rows")]
    names = ("recency", "frequency", "monetary", "age")
    for c in names:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max"), F.avg(v).alias(f"{c}_mean")]
    quartiles = exact_percentiles(m, names, probs=(0.25, 0.5, 0.75))
    wide = m.groupBy().agg(*aggs).crossJoin(quartiles)
    rows = [
        F.struct(
            F.lit(c).alias("metric"),
            F.col(f"{c}_min").alias("min"),
            F.col(f"{c}_q")[0].alias("q25"),
            F.col(f"{c}_q")[1].alias("median"),
            F.col(f"{c}_q")[2].alias("q75"),
            F.col(f"{c}_max").alias("max"),
            F.col(f"{c}_mean").alias("mean"),
            F.col("bad_rows").alias("bad_rows"),
        )
        for c in names
    ]
    return conform(
        wide.select(F.inline(F.array(*rows))),
        "metric string, min double, q25 double, median double, q75 double, max double, mean double, bad_rows bigint",
    )


def segment_catalog(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of distinct segments in use and their sorted names."""
    seg = customer_segments_by_person_type(spark, root, as_of)
    out = seg.groupBy().agg(F.sort_array(F.collect_set("segment")).alias("names")).select(
        F.size("names").cast("bigint").alias("segments"), "names"
    )
    return conform(out, "segments bigint, names array<string>")


def segment_table_refresh(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None, profile: TenantProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Publish this month's segments with contacts and two prior segments.

    Runs the monthly segmentation for as_of - 2 months, as_of - 1 month and
    as_of in turn; each run reads the table the previous run published and
    rolls its history forward, exactly as consecutive monthly runs would.
    Also writes the narrow (customer_id, segment) copy to the core schema.
    """
    from shelfwise.session import publish_root
    from shelfwise.sources.lake import read_current, replace_table

    x = Extract(spark, root)
    base = publish_root(spark, target)
    path = f"{base}/analytics/segments"
    when = as_datetime(as_of)
    previous = None
    published = None
    for back in (2, 1, 0):
        run_at = _add_months(when, -back)
        seg = segments_of_tenant(x, run_at, profile).select("customer_id", "segment")
        rolled = enrich_segments(roll_segment_history(seg, previous), x.shoppers)
        published = replace_table(conform(rolled, SEGMENT_TABLE_DDL), path)
        previous = read_current(spark, path)
    replace_table(published.select("customer_id", "segment"), f"{base}/core/segments")
    return conform(published, SEGMENT_TABLE_DDL)


SEGMENT_TABLE_DDL = (
    "customer_id bigint, segment string, previous_segment string, second_previous_segment string, "
    "name string, email string, phone string, cpf string, cnpj string, customer_kind string"
)

SNAPSHOT_DDL = (
    "snapshot_date date, segment string, individuals bigint, companies bigint, total bigint, "
    "mean_recency double, mean_frequency double, mean_monetary double, mean_age double"
)


def segment_daily_metrics(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None, profile: TenantProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Dated segment counts and means, replacing that date's rows on rerun."""
    from shelfwise.session import publish_root
    from shelfwise.sources.lake import replace_snapshot

    seg = segments_of_tenant(Extract(spark, root), as_of, profile)
    snap = conform(segment_snapshot(seg, as_of), SNAPSHOT_DDL)
    stored = replace_snapshot(snap, f"{publish_root(spark, target)}/analytics/segment_metrics", "snapshot_date", as_datetime(as_of).date())
    return conform(stored, SNAPSHOT_DDL)


def _add_months(when, months: int):
    import calendar
    import datetime as dt

    y, m = divmod(when.month - 1 + months, 12)
    year, month = when.year + y, m + 1
    day = min(when.day, calendar.monthrange(year, month)[1])
    return dt.datetime(year, month, day, when.hour, when.minute, when.second, when.microsecond)


def tenant_segments(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, profiles: tuple[TenantProfile, ...] = PROFILES
) -> DataFrame:
    """Segments under each tenant profile's own limits, to compare rule sets.

    Profiles that score customers alike share one scoring.
    """
    x, cut = Extract(spark, root), ts(as_of)
    sales = completed_sales(x.sale_orders, cut, cols=("customer_id", "sale_ts", "total"), with_customer=True)
    metrics = materialize(rfma(sales, cut))
    kinds = x.shoppers.select("customer_id", "person_type").where(F.col("person_type").isin("F", "J"))
    parts = []
    for split in (False, True):
        rules = [p for p in profiles if p.split_person_type == split]
        if rules:
            scored = score_rfma(metrics.join(kinds, "customer_id"), by=("person_type",)) if split else score_rfma(metrics)
            labels = F.array(*[F.struct(F.lit(p.name).alias("profile"), segment_expr(p.segments).alias("segment")) for p in rules])
            parts.append(scored.select("customer_id", "monetary_score", F.inline(labels)))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return conform(out, "profile string, customer_id bigint, monetary_score int, segment string")


def segment_migration(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Customers and their value by segment a month earlier and segment now, for each of the last months.

    All dates are scored in one run: sales are summed per customer and month
    step, and each step then counts towards every later date.
    """
    x = Extract(spark, root)
    dates = F.array(*[ts(_add_months(as_datetime(as_of), k - months)) for k in range(months + 1)])
    sales = completed_sales(x.sale_orders, ts(as_of), cols=("customer_id", "sale_ts", "total"), with_customer=True)
    first_step = F.size(F.filter(dates, lambda d: d < F.col("sale_ts")))
    steps = sales.groupBy("customer_id", first_step.alias("step")).agg(
        F.max("sale_ts").alias("last"), F.min("sale_ts").alias("first"), F.count(F.lit(1)).alias("sales"), F.sum("total").alias("value")
    )
    seen = steps.select("*", F.explode(F.sequence("step", F.lit(months))).alias("at")).groupBy("customer_id", "at").agg(
        F.max("last").alias("last"), F.min("first").alias("first"), F.sum("sales").alias("frequency"), F.sum("value").alias("monetary")
    )
    run_at = F.element_at(dates, F.col("at") + 1)
    kinds = x.shoppers.select("customer_id", "person_type").where(F.col("person_type").isin("F", "J"))
    metrics = seen.join(kinds, "customer_id").select(
        "customer_id", "person_type", "at", F.to_date(run_at).alias("month"), "frequency", "monetary",
        whole_days("last", run_at).alias("recency"), whole_days("first", run_at).alias("age"),
    )
    scored = score_rfma(materialize(metrics), by=("at", "person_type")).withColumn("to_segment", segment_expr())
    # A customer once segmented stays so at every later date, hence the previous row is the previous month.
    before = F.lag("to_segment", 1, "Absent").over(Window.partitionBy("customer_id").orderBy("at"))
    moves = scored.withColumn("from_segment", before).where(F.col("at") > 0)
    out = moves.groupBy("month", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
    )
    return conform(out, "month date, from_segment string, to_segment string, customers bigint, monetary decimal(38,2)")
