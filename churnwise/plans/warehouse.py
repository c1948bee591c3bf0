"""The warehouse build: 21 models from the seven feeds, with their 37 data checks.

Models are DataFrame functions over the tables they read. The build runs
them in dependency order and reads each stored layer back for the next one, so
that a layer is computed once (the spine is written once and read by both KPI
marts) and the lineage of every later step starts at a stored table. Readers
see a build only as a whole, by its one commit at the end.

With ``skip_on_failure`` a model whose inputs, directly or through other
models, carry a failed check is skipped, and checks on skipped models are
not run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import dimensions, facts, kpis, quality, spine, staging
from churnwise.sources.feeds import FeedError, read_feeds
from churnwise.sources.schemas import FEEDS
from churnwise.sources.store import Publication, PublishError, TableStore

SILVER_MODELS = {f"stg_{t}": t for t in FEEDS}


@dataclass(frozen=True)
class Model:
    name: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    layer: str


def _models() -> dict[str, Model]:
    m: dict[str, Model] = {}
    for name, feed in SILVER_MODELS.items():
        m[name] = Model(name, (feed,), staging.STAGING[feed], "silver")
    gold = [
        ("dim_customer", ("stg_customers", "stg_plans", "stg_churn_events"), dimensions.dim_customer),
        ("dim_plan", ("stg_plans",), dimensions.dim_plan),
        ("dim_date", ("stg_billing",), dimensions.dim_date),
        ("dim_location", ("stg_customers",), dimensions.dim_location),
        ("dim_device", ("stg_customers",), dimensions.dim_device),
        ("dim_channel", ("stg_customers",), dimensions.dim_channel),
        ("fct_billing_monthly", ("stg_billing", "stg_customers"), facts.fct_billing_monthly),
        ("fct_usage_monthly", ("stg_network_usage", "stg_customers", "stg_plans"), facts.fct_usage_monthly),
        ("fct_support_tickets", ("stg_support_tickets", "stg_customers"), facts.fct_support_tickets),
        ("fct_retention_actions", ("stg_retention_actions", "stg_customers"), facts.fct_retention_actions),
        ("fct_churn_events", ("stg_churn_events", "stg_customers", "stg_plans"), facts.fct_churn_events),
    ]
    for name, reads, fn in gold:
        m[name] = Model(name, reads, fn, "star")
    m["fct_customer_month"] = Model(
        "fct_customer_month",
        tuple(SILVER_MODELS),
        lambda *silver: spine.fct_customer_month(dict(zip(FEEDS, silver))),
        "spine",
    )
    m["kpi_executive_monthly"] = Model(
        "kpi_executive_monthly", ("fct_customer_month", "stg_customers"), kpis.kpi_executive_monthly, "marts"
    )
    m["kpi_regional_monthly"] = Model(
        "kpi_regional_monthly", ("fct_customer_month",), kpis.kpi_regional_monthly, "marts"
    )
    return m


MODELS = _models()
LAYERS = ["silver", "star", "spine", "marts"]
STAR_SCHEMA = [n for n, mdl in MODELS.items() if mdl.layer == "star"]


@dataclass(frozen=True)
class Check:
    model: str
    check_name: str
    column_name: str
    failures: Callable[[dict[str, DataFrame]], DataFrame]
    reads: tuple[str, ...]


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _unique(model: str, col: str) -> Check:
    return Check(model, "unique", col, lambda t: _count(quality.check_unique(t[model], col)), (model,))


def _not_null(model: str, col: str) -> Check:
    return Check(model, "not_null", col, lambda t: _count(t[model].where(F.col(col).isNull())), (model,))


def _accepted(model: str, col: str, values: list) -> Check:
    def run(t):
        c = F.col(col)
        bad = t[model].where(c.isNotNull() & ~c.isin(values)).select(col).distinct()
        return _count(bad)

    return Check(model, "accepted_values", col, run, (model,))


def _relationship(model: str, col: str, parent: str, field: str) -> Check:
    return Check(
        model,
        "relationships",
        col,
        lambda t: _count(
            t[model].where(F.col(col).isNotNull()).select(col).join(
                t[parent].select(F.col(field).alias(col)).distinct(), col, "left_anti"
            )
        ),
        (model, parent),
    )


def _checks() -> list[Check]:
    keyed = [
        ("stg_customers", "customer_id"),
        ("stg_plans", "plan_id"),
        ("stg_billing", "invoice_id"),
        ("stg_network_usage", "usage_id"),
        ("stg_support_tickets", "ticket_id"),
        ("stg_retention_actions", "action_id"),
        ("stg_churn_events", "churn_id"),
        ("stg_churn_events", "customer_id"),
        ("dim_customer", "customer_id"),
        ("dim_plan", "plan_id"),
        ("dim_date", "date_key"),
        ("fct_churn_events", "churn_id"),
        ("kpi_executive_monthly", "month_key"),
    ]
    out: list[Check] = []
    for model, col in keyed:
        out += [_unique(model, col), _not_null(model, col)]
    out += [
        _not_null("stg_customers", "plan_id"),
        _relationship("stg_customers", "plan_id", "stg_plans", "plan_id"),
        _accepted("stg_plans", "plan_type", ["prepaid", "postpaid"]),
        _accepted("stg_billing", "payment_status", ["paid", "late", "unpaid"]),
        _accepted("stg_churn_events", "churn_type", ["voluntary", "involuntary"]),
        _not_null("fct_customer_month", "customer_id"),
        _not_null("fct_customer_month", "month_key"),
        _relationship("fct_customer_month", "customer_id", "dim_customer", "customer_id"),
        _accepted("fct_customer_month", "churned_this_month", [0, 1]),
        Check(
            "fct_customer_month",
            "grain",
            "customer_id,month_key",
            lambda t: _count(quality.check_grain(t["fct_customer_month"], ["customer_id", "month_key"])),
            ("fct_customer_month",),
        ),
        Check(
            "kpi_executive_monthly",
            "range",
            "churn_rate",
            lambda t: _count(quality.churn_rate_range_report(t["kpi_executive_monthly"])),
            ("kpi_executive_monthly",),
        ),
    ]
    return out


CHECKS = _checks()
CHECK_COLUMNS = "model string, check_name string, column_name string, failures bigint, passed boolean"


def upstream(model: str) -> set[str]:
    """All models ``model`` reads, directly or through other models."""
    seen: set[str] = set()
    stack = [r for r in MODELS[model].reads if r in MODELS]
    while stack:
        m = stack.pop()
        if m not in seen:
            seen.add(m)
            stack += [r for r in MODELS[m].reads if r in MODELS]
    return seen


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """(model, check_name, column_name, failures, passed) for ``checks``, computed in one job."""
    out = None
    for c in checks:
        part = c.failures(tables).select(
            F.lit(c.model).alias("model"),
            F.lit(c.check_name).alias("check_name"),
            F.lit(c.column_name).alias("column_name"),
            F.col("failures").cast("long"),
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], CHECK_COLUMNS)
    return out.withColumn("passed", F.col("failures") == 0)


def build_layer(raw_or_built: dict[str, DataFrame], names: list[str]) -> dict[str, DataFrame]:
    """Lazy DataFrames of the given models from the tables they read."""
    return {n: MODELS[n].build(*[raw_or_built[r] for r in MODELS[n].reads]) for n in names}


def warehouse_build(
    spark: SparkSession,
    feed_dir: str,
    out_root: str,
    skip_on_failure: bool = True,
    fmt: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Land and validate the feeds, build all 21 models layer by layer with their checks; returns (model report, check report).

    Everything becomes visible in one commit: the landed feeds under their names, the rows that break the feed contract
    as ``quarantine``, the models that weren't skipped and the check report as ``quality_report``. Each layer is read
    back before the next is built, so each model is computed once.
    """
    raw = read_feeds(spark, feed_dir, fmt)
    build = TableStore(spark, out_root).next()
    tables = land(build, raw)
    build.write("quarantine", contract_breaches(tables))
    built: dict[str, str] = {}
    failed_models: set[str] = set()
    check_rows = []
    for layer in LAYERS:
        runnable = []
        for n in [n for n, m in MODELS.items() if m.layer == layer]:
            if skip_on_failure and (upstream(n) & (failed_models | {k for k, v in built.items() if v == "skipped"})):
                built[n] = "skipped"
            else:
                runnable.append(n)
        for n, df in build_layer(tables, runnable).items():
            tables[n] = build.write(n, df)
            built[n] = "built"
        layer_checks = [c for c in CHECKS if c.model in runnable and all(r in tables for r in c.reads)]
        rows = run_checks(spark, tables, layer_checks).collect()
        check_rows += rows
        failed_models |= {r["model"] for r in rows if not r["passed"]}
    check_report = build.write("quality_report", spark.createDataFrame(check_rows, CHECK_COLUMNS))
    build.commit()
    written = {n: tables[n] for n in MODELS if built[n] == "built"}
    counts = {r["table_name"]: r["row_count"] for r in _count_rows(written).collect()} if written else {}
    rows = [(n, built[n], counts.get(n)) for n in MODELS]
    report = spark.createDataFrame(rows, "model string, status string, row_count bigint")
    return report, check_report


def land(build: Publication, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store the feeds unchanged under their names and read them back; a value that doesn't parse fails by feed name."""
    try:
        return {table: build.write(table, df) for table, df in raw.items()}
    except PublishError as exc:
        # A value that does not parse surfaces while its feed is written.
        raise FeedError(exc.table, str(exc.__cause__)) from exc


def contract_breaches(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per feed row and broken rule of the key and text-length contract, over all feeds."""
    return reduce(DataFrame.unionByName, [quality.validate_feed_contract(table, df) for table, df in raw.items()])


def _count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def quality_report(spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> DataFrame:
    """All 37 checks over silver, gold and marts built without skipping, as one report."""
    raw = read_feeds(spark, feed_dir, fmt)
    tables: dict[str, DataFrame] = dict(raw)
    for layer in LAYERS:
        names = [n for n, m in MODELS.items() if m.layer == layer]
        tables.update(build_layer(tables, names))
    return run_checks(spark, tables, CHECKS)


def land_bronze(spark: SparkSession, feed_dir: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Land the seven feeds unchanged as one committed bronze version; report rows per feed.

    Every feed is read and checked against its declaration before anything is
    written, so a missing or changed feed fails the job by name and leaves
    the earlier bronze version current.
    """
    raw = read_feeds(spark, feed_dir, fmt)
    store = TableStore(spark, out_root)
    build = store.next()
    land(build, raw)
    return store.row_counts(list(FEEDS), build.commit())


def build_silver(spark: SparkSession, feed_dir: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the seven silver tables as one version, register them as views; report rows per table."""
    raw = read_feeds(spark, feed_dir, fmt)
    names = list(SILVER_MODELS)
    store = TableStore(spark, out_root)
    version = store.publish(build_layer(raw, names))
    for n in names:
        store.read(n, version).createOrReplaceTempView(n)
    return store.row_counts(names, version)


def build_star_schema(spark: SparkSession, feed_dir: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the six dimensions and five facts from silver as one version; report rows per table."""
    raw = read_feeds(spark, feed_dir, fmt)
    silver = build_layer(raw, list(SILVER_MODELS))
    tables = {**raw, **silver}
    store = TableStore(spark, out_root)
    version = store.publish(build_layer(tables, STAR_SCHEMA))
    return store.row_counts(STAR_SCHEMA, version)


def publish_layers(spark: SparkSession, feed_dir: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Silver as views, the fourteen gold tables stored in one commit and registered by name; row counts via SQL.

    Another session reads the gold tables by name after ``TableStore(spark, out_root).register()``.
    """
    tables: dict[str, DataFrame] = dict(read_feeds(spark, feed_dir, fmt))
    silver = build_layer(tables, list(SILVER_MODELS))
    for name, df in silver.items():
        df.createOrReplaceTempView(name)
    tables |= silver
    store = TableStore(spark, out_root)
    build = store.next()
    for layer in LAYERS[1:]:
        for name, df in build_layer(tables, [n for n, m in MODELS.items() if m.layer == layer]).items():
            tables[name] = build.write(name, df)
    build.commit()
    gold = store.register()
    counts = [
        spark.sql(f"SELECT '{name}' AS name, '{layer}' AS layer, count(*) AS row_count FROM {name}")
        for layer, names in (("silver", silver), ("gold", gold))
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def quarantine_feeds(spark: SparkSession, feed_dir: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Split every feed into contract-breaking rows (quarantine) and clean rows, published together.

    Returns the quarantine table read back: one row per offending row and
    broken rule. The clean feeds are stored as ``clean_<feed>``.
    """
    raw = read_feeds(spark, feed_dir, fmt)
    quarantine = contract_breaches(raw)
    clean = {f"clean_{t}": quality.clean_feed_rows(t, df) for t, df in raw.items()}
    store = TableStore(spark, out_root)
    version = store.publish({"quarantine": quarantine, **clean})
    return store.read("quarantine", version)
