"""Profiling jobs over the stored feature table and over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.operators import profile as prof
from riskloom.operators import quality as qual
from riskloom.plans.common import raw_table, raw_tables
from riskloom.plans.features import fact_from_source, feature_table
from riskloom.session import run_dir
from riskloom.sources import sinks


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.table_shape(feature_table(spark, source_dir))


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.label_distribution(feature_table(spark, source_dir), P.LABEL)


def positive_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.positive_rate(feature_table(spark, source_dir), P.LABEL)


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.missing_profile(feature_table(spark, source_dir))


def top_missing(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    return prof.top_k(missing_profile(spark, source_dir), "missing_pct", "column", k)


def numeric_describe(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-column statistics of the feature table, also written as CSV with a header."""
    stats = prof.numeric_describe(feature_table(spark, source_dir)).checkpoint(eager=True)
    sinks.small_csv(stats, output_dir or run_dir(spark, "numeric_describe"))
    return stats


def approx_numeric_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.approx_quantiles(feature_table(spark, source_dir))


def label_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.label_correlation(feature_table(spark, source_dir), P.LABEL)


def top_correlations(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return prof.top_k(label_correlation(spark, source_dir), "corr", "column", k)


def correlation_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.correlation_extremes(label_correlation(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.correlation_matrix(feature_table(spark, source_dir))


def histogram_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    table = feature_table(spark, source_dir)
    return prof.histogram_by_label(table, prof.present_columns(table, P.PROFILE_CHART_COLUMNS), P.LABEL)


def density_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    table = feature_table(spark, source_dir)
    return prof.density_by_label(table, prof.present_columns(table, P.PROFILE_CHART_COLUMNS), P.LABEL)


def eda_report(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Profiles the feature table and writes the report files; returns the summary row.

    Files (under ``report_dir``): per-column numeric statistics as CSV, the summary
    as text, class counts, the fifteen highest missing shares, the twenty highest
    label correlations and the per-class histograms of the charted features.
    """
    report_dir = report_dir or run_dir(spark, "eda_report")
    table = feature_table(spark, source_dir)
    shape = prof.table_shape(table).first()
    rate = prof.positive_rate(table, P.LABEL).first()["rate_pct"]
    missing = prof.missing_profile(table)
    corr = prof.label_correlation(table, P.LABEL)
    extremes = {r["kind"]: r for r in prof.correlation_extremes(corr).collect()}
    summary = {
        "total_rows": shape["rows"],
        "total_columns": shape["columns"],
        "default_rate_pct": rate,
        "missing_columns": missing.count(),
        "top_positive_column": extremes.get("positive", {"column": None})["column"],
        "top_positive_corr": extremes.get("positive", {"corr": None})["corr"],
        "top_negative_column": extremes.get("negative", {"column": None})["column"],
        "top_negative_corr": extremes.get("negative", {"corr": None})["corr"],
    }
    sinks.small_csv(prof.numeric_describe(table), f"{report_dir}/numerical_stats")
    sinks.small_csv(prof.label_distribution(table, P.LABEL), f"{report_dir}/class_counts")
    sinks.small_csv(prof.top_k(missing, "missing_pct", "column", 15), f"{report_dir}/top_missing")
    sinks.small_csv(prof.top_k(corr, "corr", "column", 20), f"{report_dir}/top_correlations")
    sinks.small_csv(
        prof.histogram_by_label(table, prof.present_columns(table, P.PROFILE_CHART_COLUMNS), P.LABEL),
        f"{report_dir}/histograms",
    )
    sinks.summary_text(spark, summary_lines(summary), f"{report_dir}/summary")
    schema = (
        "total_rows bigint, total_columns bigint, default_rate_pct double, missing_columns bigint, "
        "top_positive_column string, top_positive_corr double, top_negative_column string, top_negative_corr double"
    )
    return spark.createDataFrame([tuple(summary.values())], schema)


def summary_lines(s: dict) -> list[str]:
    def num(v, digits):
        return "n/a" if v is None else f"{v:,.{digits}f}"

    return [
        "Feature table profile",
        f"Shape: {s['total_rows']:,} rows x {s['total_columns']} columns",
        f"Default rate: {num(s['default_rate_pct'], 2)}%",
        f"Columns with missing values: {s['missing_columns']}",
        f"Strongest positive correlation: {s['top_positive_column']} ({num(s['top_positive_corr'], 3)})",
        f"Strongest negative correlation: {s['top_negative_column']} ({num(s['top_negative_corr'], 3)})",
    ]


# --- raw-table reports -------------------------------------------------------------


def raw_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return qual.raw_missing_profile(raw_tables(spark, source_dir, P.RAW_TABLES))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return qual.duplicate_rows(raw_tables(spark, source_dir, P.RAW_TABLES))


def orphan_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = raw_tables(spark, source_dir, P.DATA_TABLES)
    return qual.union_all(
        [
            qual.orphan_keys(tables[child], col, [tables[p] for p in parents], pcol, f"{child}.{col}")
            for child, col, parents, pcol in P.KEY_RELATIONS
        ]
    )


def key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return qual.union_all(
        [qual.key_uniqueness(raw_table(spark, source_dir, t), k, f"{t}.{k}") for t, k in P.TABLE_KEYS]
    )


def category_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return qual.category_frequencies(raw_tables(spark, source_dir, P.DATA_TABLES))


def default_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return qual.default_rate_by_category(raw_table(spark, source_dir, P.APPLICATION_TRAIN), P.LABEL)


def history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = raw_tables(spark, source_dir, P.DATA_TABLES)
    matched_months = t[P.BUREAU].select(P.CLIENT_ID, P.BUREAU_ID).join(
        t[P.BUREAU_BALANCE].select(P.BUREAU_ID).distinct(), P.BUREAU_ID
    )
    blocks = {
        "previous": t[P.PREVIOUS],
        "bureau": t[P.BUREAU],
        "bureau_balance": matched_months,
        "credit_card": t[P.CREDIT_CARD],
        "installments": t[P.INSTALLMENTS],
        "pos_cash": t[P.POS_CASH],
    }
    fact = fact_from_source(spark, source_dir)
    return qual.history_coverage(fact, blocks, P.CLIENT_ID, P.DATASET)


def column_dictionary_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return qual.column_dictionary_coverage(
        raw_tables(spark, source_dir, P.DATA_TABLES), raw_table(spark, source_dir, P.COLUMN_DICTIONARY)
    )


def raw_numeric_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every numeric column of every raw table."""
    return prof.describe_all(raw_tables(spark, source_dir, P.DATA_TABLES))


def approx_distinct_clients(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct client ids per history table (HyperLogLog++, about 2% error)."""
    names = [P.PREVIOUS, P.BUREAU, P.CREDIT_CARD, P.INSTALLMENTS, P.POS_CASH]
    return qual.union_all(
        [
            raw_table(spark, source_dir, n).agg(F.approx_count_distinct(P.CLIENT_ID, rsd).alias("clients")).select(
                F.lit(n).alias("table"), "clients"
            )
            for n in names
        ]
    )
