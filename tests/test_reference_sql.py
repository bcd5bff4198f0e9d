"""Feature jobs against their reference SQL (DuckDB over the same Parquet tables),
on the sample tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from riskloom.plans import features as jobs
from riskloom.plans import model as model_jobs
from riskloom.plans import profile as profile_jobs

JOBS = {
    "agg_previous": jobs.agg_previous,
    "agg_bureau": jobs.agg_bureau,
    "agg_bureau_balance": jobs.agg_bureau_balance,
    "agg_credit_card": jobs.agg_credit_card,
    "agg_installments": jobs.agg_installments,
    "agg_pos_cash": jobs.agg_pos_cash,
    "build_fact_application": jobs.build_fact_application,
    "build_dim_client": jobs.build_dim_client,
    "dim_client_conflicts": jobs.dim_client_conflicts,
    "build_master_features": jobs.build_master_features,
    "earlier_loan_record": jobs.earlier_loan_record,
    "history_before_decision": jobs.history_before_decision,
    "delinquency_roll_rates": jobs.delinquency_roll_rates,
    "client_history_windows": jobs.client_history_windows,
    "first_arrears_curves": jobs.first_arrears_curves,
    "client_features_all": jobs.client_features_all,
    "row_count_audit": jobs.row_count_audit,
    "table_shape": profile_jobs.table_shape,
    "label_distribution": profile_jobs.label_distribution,
    "positive_rate": profile_jobs.positive_rate,
    "missing_profile": profile_jobs.missing_profile,
    "top_missing": profile_jobs.top_missing,
    "numeric_describe": profile_jobs.numeric_describe,
    "label_correlation": profile_jobs.label_correlation,
    "top_correlations": profile_jobs.top_correlations,
    "correlation_extremes": profile_jobs.correlation_extremes,
    "raw_missing_profile": profile_jobs.raw_missing_profile,
    "duplicate_rows_report": profile_jobs.duplicate_rows_report,
    "orphan_keys_report": profile_jobs.orphan_keys_report,
    "key_uniqueness_report": profile_jobs.key_uniqueness_report,
    "category_frequencies": profile_jobs.category_frequencies,
    "default_rate_by_category": profile_jobs.default_rate_by_category,
    "history_coverage": profile_jobs.history_coverage,
    "column_dictionary_coverage": profile_jobs.column_dictionary_coverage,
    "eda_report": profile_jobs.eda_report,
    "raw_numeric_describe": profile_jobs.raw_numeric_describe,
    "histogram_by_label": profile_jobs.histogram_by_label,
    "correlation_matrix": profile_jobs.correlation_matrix,
    "density_by_label": profile_jobs.density_by_label,
    "application_feature_drift": model_jobs.application_feature_drift,
    "roc_auc": model_jobs.roc_auc,
    "confusion_counts": model_jobs.confusion_counts,
    "classification_report": model_jobs.classification_report,
    "encode_categories": model_jobs.encode_categories,
    "apply_categories": model_jobs.apply_categories,
}


def test_every_reference_sql_has_a_job():
    from riskloom.sql import available

    assert set(available()) <= set(JOBS)


def _duck(folder: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not available")
    return path
