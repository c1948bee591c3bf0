"""Runnable jobs: each takes a session and the folder holding the seven feeds.

Every job reads the feeds, builds what it needs lazily and returns a
DataFrame; jobs that publish tables write them first and return their
report. These are the entry points a scheduler calls; the library functions
they compose take and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import analysis, approx, dimensions, drift, facts, kpis, models, quality, revenue, rules, spine, staging
from churnwise.plans import repair, warehouse
from churnwise.plans.deliveries import load_deliveries
from churnwise.session import work_dir
from churnwise.sources import export, feeds
from churnwise.sources.schemas import FEEDS
from churnwise.tables import load_raw, load_silver


def _spine(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.fct_customer_month(load_silver(spark, feed_dir))


def _positioned(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.positioned_spine(load_silver(spark, feed_dir))


def _silver_table(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    return staging.STAGING[table](feeds.read_feed(spark, feed_dir, table))


# Silver


def stg_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _silver_table(spark, feed_dir, "customers")


def stg_plans(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _silver_table(spark, feed_dir, "plans")


def stg_billing(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _silver_table(spark, feed_dir, "billing")


def stg_network_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _silver_table(spark, feed_dir, "network_usage")


def stg_support_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _silver_table(spark, feed_dir, "support_tickets")


def stg_retention_actions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _silver_table(spark, feed_dir, "retention_actions")


def stg_churn_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _silver_table(spark, feed_dir, "churn_events")


def read_feed_inferred(spark: SparkSession, text_dir: str) -> DataFrame:
    """The columns of all seven headered text feeds in ``text_dir``, with the types inferred from their values."""
    return feeds.inferred_columns({table: feeds.read_feed_inferred(spark, text_dir, table) for table in FEEDS})


# Dimensions and facts


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return dimensions.dim_customer(s["customers"], s["plans"], s["churn_events"])


def dim_plan(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dimensions.dim_plan(stg_plans(spark, feed_dir))


def dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dimensions.dim_date(stg_billing(spark, feed_dir))


def dim_location(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dimensions.dim_location(stg_customers(spark, feed_dir))


def dim_device(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dimensions.dim_device(stg_customers(spark, feed_dir))


def dim_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dimensions.dim_channel(stg_customers(spark, feed_dir))


def fct_billing_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return facts.fct_billing_monthly(s["billing"], s["customers"])


def fct_usage_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return facts.fct_usage_monthly(s["network_usage"], s["customers"], s["plans"])


def fct_support_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return facts.fct_support_tickets(s["support_tickets"], s["customers"])


def fct_retention_actions(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return facts.fct_retention_actions(s["retention_actions"], s["customers"])


def fct_churn_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return facts.fct_churn_events(s["churn_events"], s["customers"], s["plans"])


# Spine


def ticket_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.ticket_rollup(stg_support_tickets(spark, feed_dir))


def retention_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.retention_rollup(stg_retention_actions(spark, feed_dir))


def tenure_and_contract(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return spine.tenure_and_contract(s["network_usage"], s["customers"])


def customer_month_base(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.customer_month_base(load_silver(spark, feed_dir))


def usage_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.usage_trend(_positioned(spark, feed_dir))


def rolling_friction(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.rolling_friction(_positioned(spark, feed_dir))


def churn_label(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spine.churn_label(_positioned(spark, feed_dir))


def fct_customer_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _spine(spark, feed_dir)


def training_set(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The labelled spine rows, written as a feature table partitioned by month and read back."""
    store = warehouse.TableStore(spark, work_dir(spark, "training-set"))
    version = store.publish(
        {"training_set": spine.training_set(_spine(spark, feed_dir))}, partition_by={"training_set": ["month_key"]}
    )
    return store.read("training_set", version).select(*spine.SPINE_COLUMNS)


# KPI marts


def gross_adds(spark: SparkSession, feed_dir: str) -> DataFrame:
    return kpis.gross_adds(stg_customers(spark, feed_dir))


def _spine_rows(silver) -> DataFrame:
    # The spine's rows and base columns without its window columns: the marts,
    # grain check and cohorts read only base columns, so they skip the ordering.
    return spine.customer_month_base(silver)


def kpi_executive_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return kpis.kpi_executive_monthly(_spine_rows(s), s["customers"])


def kpi_regional_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return kpis.kpi_regional_monthly(_spine_rows(load_silver(spark, feed_dir)))


def kpi_plan_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly KPIs per current plan over the spine rows."""
    return kpis.kpi_plan_monthly(_spine_rows(load_silver(spark, feed_dir)))


def support_resolution_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly ticket volume, open tickets, resolution time and satisfaction per category and priority."""
    return kpis.support_resolution_monthly(stg_support_tickets(spark, feed_dir))


# Revenue


def revenue_bridge_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return revenue.revenue_bridge_monthly(stg_billing(spark, feed_dir))


def receivables_aging(spark: SparkSession, feed_dir: str) -> DataFrame:
    return revenue.receivables_aging(stg_billing(spark, feed_dir))


def plan_lifetime_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return revenue.plan_lifetime_value(s["customers"], s["plans"], s["churn_events"])


# Data checks


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.unique_report(load_silver(spark, feed_dir))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.not_null_report(load_silver(spark, feed_dir))


def check_accepted_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.accepted_values_report(load_silver(spark, feed_dir))


def check_relationship(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.relationship_report(load_silver(spark, feed_dir))


def check_grain(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return quality.grain_report(s["billing"], s["network_usage"], _spine_rows(s))


def check_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.churn_rate_range_report(kpi_executive_monthly(spark, feed_dir))


def validate_feed_contract(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quarantine the feed rows breaking the key and length contract; clean rows are stored beside them."""
    return warehouse.quarantine_feeds(spark, feed_dir, work_dir(spark, "quarantine"))


def quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The 37 declared checks over silver, gold and marts, stored as a table and read back."""
    report = warehouse.quality_report(spark, feed_dir)
    store = warehouse.TableStore(spark, work_dir(spark, "quality"))
    version = store.publish({"quality_report": report})
    return store.read("quality_report", version)


# Publishing


def land_bronze(spark: SparkSession, feed_dir: str) -> DataFrame:
    return warehouse.land_bronze(spark, feed_dir, work_dir(spark, "bronze"))


def build_silver(spark: SparkSession, feed_dir: str) -> DataFrame:
    return warehouse.build_silver(spark, feed_dir, work_dir(spark, "silver"))


def build_star_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    return warehouse.build_star_schema(spark, feed_dir, work_dir(spark, "star"))


def warehouse_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole build with checks, skipping models downstream of a failed check."""
    report, _ = warehouse.warehouse_build(spark, feed_dir, work_dir(spark, "warehouse"))
    return report


def publish_layers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return warehouse.publish_layers(spark, feed_dir, work_dir(spark, "layers"))


def monthly_delivery_load(spark: SparkSession, deliveries: list[str]) -> DataFrame:
    """Load successive text deliveries into a new stored warehouse; one report row per delivery and feed."""
    return load_deliveries(warehouse.TableStore(spark, work_dir(spark, "delivered")), deliveries)


def repair_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write repaired feeds that the whole warehouse builds on, with the rejected rows beside them; count the outcome."""
    return repair.repair_feeds(load_raw(spark, feed_dir), work_dir(spark, "repaired"))


def export_feed_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    return export.export_feeds(spark, load_raw(spark, feed_dir), work_dir(spark, "csv"))


# Rules


def active_months(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return rules.active_months(s["customers"], s["churn_events"])


def derive_account_terms(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Contract dates from signup and plan, device tiers from the handset catalog beside the feeds."""
    s = load_silver(spark, feed_dir)
    return rules.derive_account_terms(s["customers"], s["plans"], spark.read.parquet(f"{feed_dir}/handsets.parquet"))


def rate_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return rules.rate_usage(s["network_usage"], s["customers"], s["plans"])


def unpaid_streak(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.unpaid_streak(stg_billing(spark, feed_dir))


def involuntary_churn(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.involuntary_churn(unpaid_streak(spark, feed_dir))


def decayed_signals(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.decayed_signals(_positioned(spark, feed_dir))


def engagement_decline(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.engagement_decline(_positioned(spark, feed_dir))


def retention_shield(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.retention_shield(_positioned(spark, feed_dir))


def churn_hazard(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.churn_hazard(_positioned(spark, feed_dir))


def _risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.risk_features(_positioned(spark, feed_dir))


def retention_targets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.retention_targets(_risk(spark, feed_dir))


def churn_reason_attribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    features = rules.risk_features(spine.positioned_spine(s))
    out = rules.churn_reason_attribution(features, rules.unpaid_streak(s["billing"]))
    return out.select("customer_id", "month_key", "attributed_reason", "attributed_type")


def base_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rules.base_summary(load_raw(spark, feed_dir))


def scored_revenue_at_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    return kpis.scored_revenue_at_risk(_risk(spark, feed_dir))


def revenue_at_risk_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    return kpis.revenue_at_risk_by_region(_risk(spark, feed_dir))


def top_at_risk_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analysis.top_at_risk_customers(_risk(spark, feed_dir))


# Reconciliations and analyses


def billing_rating_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return analysis.billing_rating_reconciliation(s["billing"], s["network_usage"], s["customers"], s["plans"])


def involuntary_churn_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    predicted = rules.involuntary_churn(rules.unpaid_streak(s["billing"]))
    return analysis.involuntary_churn_reconciliation(predicted, s["churn_events"])


def churn_reason_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    features = rules.risk_features(spine.positioned_spine(s))
    attributed = rules.churn_reason_attribution(features, rules.unpaid_streak(s["billing"]))
    return analysis.churn_reason_reconciliation(attributed)


def spine_coverage_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analysis.spine_coverage_gaps(load_silver(spark, feed_dir))


def retention_offer_outcomes(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return analysis.retention_offer_outcomes(s["retention_actions"], s["churn_events"])


def signup_cohort_survival(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return analysis.signup_cohort_survival(s["customers"], _spine_rows(s))


# Approximate aggregates


def approx_usage_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return approx.approx_usage_quantiles(s["network_usage"], s["customers"])


def approx_distinct_subscribers(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = load_silver(spark, feed_dir)
    return approx.approx_distinct_subscribers(s["network_usage"], s["customers"])


# Churn models


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` written once as a table, of which each later step reads only the columns it needs."""
    store = warehouse.TableStore(spark, work_dir(spark, name))
    return store.read(name, store.publish({name: rows})).select(*rows.columns)


def _trained(spark: SparkSession, feed_dir: str):
    spine_df = _stored(spark, "model_rows", _spine(spark, feed_dir))
    trained = models.train_models(spine_df)
    models.save_models(trained, work_dir(spark, "models"))
    return spine_df, trained


def churn_model_train(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train both classifiers on the labelled spine, store them, report test-month ROC area."""
    spine_df, trained = _trained(spark, feed_dir)
    return models.training_report(trained, spine_df)


def churn_model_score(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every spine row scored by each model, written partitioned by month and read back."""
    spine_df, trained = _trained(spark, feed_dir)
    scores = models.score(spine_df, trained.models).drop("label")
    store = warehouse.TableStore(spark, work_dir(spark, "scores"))
    version = store.publish({"churn_scores": scores}, partition_by={"churn_scores": ["month_key"]})
    return store.read("churn_scores", version).select("customer_id", "month_key", "model_name", "churn_probability")


def churn_model_evaluation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train and test metrics per model, stored as a table and read back."""
    spine_df, trained = _trained(spark, feed_dir)
    report = models.evaluation_report(models.score(spine_df, trained.models))
    store = warehouse.TableStore(spark, work_dir(spark, "evaluation"))
    version = store.publish({"churn_model_evaluation": report})
    return store.read("churn_model_evaluation", version)


def feature_drift_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How far the models' inputs have moved from the training months, stored as a table and read back."""
    store = warehouse.TableStore(spark, work_dir(spark, "drift"))
    version = store.publish({"feature_drift_monthly": drift.feature_drift_monthly(customer_month_base(spark, feed_dir))})
    return store.read("feature_drift_monthly", version)


def churn_model_explanations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Attributions explaining the churn scores.

    Global impurity importances of both tree models; per-row occlusion
    attributions of each tree model's features; and
    per-row additive term attributions of the rule-based hazard.
    """
    positioned = _stored(spark, "model_rows", _positioned(spark, feed_dir))
    spine_df = positioned.select(*spine.SPINE_COLUMNS)
    trained = models.train_models(spine_df)
    cols = ["model_name", "scope", "customer_id", "month_key", "feature", "attribution"]
    glob = models.global_importances(trained.models, spark).select(
        "model_name",
        F.lit("global").alias("scope"),
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("date").alias("month_key"),
        "feature",
        F.col("importance").alias("attribution"),
    )
    occluded = models.occlusion_attributions(positioned, trained).select(
        "model_name", F.lit("row").alias("scope"), "customer_id", "month_key", "feature", "attribution"
    )
    rows = rules.hazard_attributions(rules.risk_features(positioned)).select(
        F.lit("churn_hazard").alias("model_name"), F.lit("row").alias("scope"), "customer_id", "month_key",
        "feature", "attribution",
    )
    return glob.select(*cols).unionByName(occluded.select(*cols)).unionByName(rows.select(*cols))


# Streams


def stream_path(feed_dir: str, feed: str) -> str:
    """Where a stream finds ``feed``, be it one file or a folder of part files.

    A stream takes a plain path for a folder only, but a pattern for either;
    this pattern matches nothing but the feed itself.
    """
    return f"{feed_dir}/{feed}.parque[t]"


def stream_land_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land the usage feed files of ``feed_dir`` incrementally, dropping re-sent rows."""
    from churnwise.streaming.usage_landing import land_usage

    root = work_dir(spark, "usage-stream")
    return land_usage(spark, stream_path(feed_dir, "network_usage"), f"{root}/bronze", f"{root}/checkpoints")


def stream_regional_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Regional KPIs refreshed per micro-batch as the activity feeds of ``feed_dir`` stream in."""
    from churnwise.streaming.regional_kpis import ACTIVITY_MONTH, run_regional_kpis

    s = load_silver(spark, feed_dir)
    sources = {feed: (stream_path(feed_dir, feed), None) for feed in ACTIVITY_MONTH}
    return run_regional_kpis(spark, sources, s["customers"], s["plans"], work_dir(spark, "kpi-stream"))
