"""Named jobs over a folder of bank tables: each takes (spark, folder) and returns a
DataFrame with the documented columns, using the documented default parameters.

Jobs over one month take `month` and `min_wage`, reports and lists also the filters
`classes`, `portfolios`, `min_income` and `only_main`; lists take their size, order and
masking too.

These are the entry points a scheduler or notebook calls; the operators they compose
live in `farolkit.operators` and `farolkit.plans`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .constants import DATE_FIELDS, DEFAULT_MIN_WAGE, NUMBER_FIELDS, TEXT_FIELDS, FLAG_FIELDS, LINE_FIELDS
from .operators import (
    affinity, bank, class_release, clusters, dashboard, deliveries, filters, green_exits, lists, misspelt_names, offers, placement, quality, reports, rules,
    scoring, sketches, trends, uptake,
)
from .operators.column_map import apply_column_map as _apply_column_map, layout_mapping
from .operators.normalize import (
    derive_age as _derive_age, derive_recency as _derive_recency, normalize_dates as _normalize_dates,
    normalize_flags as _normalize_flags, normalize_numbers as _normalize_numbers, normalize_text as _normalize_text,
)
from .plans import current, export, extracts, ingest, portfolio, score_store
from .streaming import completion, refresh
from .plans.extracts import EXTRACT_FIELDS
from .sources import uploads
from .sources.tables import load_tables
from .storage import checkpointed, work_folder, write_version

DEFAULT_MONTH = "2024-12-31"
KEYS = ["branch_code", "ref_date", "client_id"]


def _tables(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


def _month(spark, folder, month=DEFAULT_MONTH, min_wage=DEFAULT_MIN_WAGE) -> DataFrame:
    """Enriched rows of one month, all branches."""
    return portfolio.month_rows(_tables(spark, folder), month, min_wage=min_wage)


def _filtered(spark, folder, month=DEFAULT_MONTH, min_wage=DEFAULT_MIN_WAGE, **choices) -> DataFrame:
    """One month's rows under the filters that `filters.filter_clients` takes."""
    return filters.filter_clients(_month(spark, folder, month, min_wage), **choices)


def _all_months(spark, folder) -> DataFrame:
    return portfolio.build_portfolio(_tables(spark, folder))


# --- ingest -------------------------------------------------------------------------

def upload_ingest(spark, folder):
    return ingest.upload_ingest(_tables(spark, folder))


def read_delimited_upload(spark, folder):
    t = _tables(spark, folder)
    return uploads.read_delimited_upload(t.upload_lines)


def input_profile(spark, folder):
    return uploads.input_profile(_tables(spark, folder).upload_lines)


def apply_column_map(spark, folder, layout_id: int = 1):
    t = _tables(spark, folder)
    mapping = layout_mapping(t.field_layouts, layout_id)
    return _apply_column_map(t.holding_rows, mapping, fields=LINE_FIELDS, keep=("line_id",))


def effective_extracts(spark, folder):
    return extracts.effective_extracts(_tables(spark, folder))


# --- typing of holding_rows lines -------------------------------------------------------

def _distinct_row_lines(t, with_ref_date=False) -> DataFrame:
    """Each distinct line_id of holding_rows, fields under their logical names."""
    mapping = layout_mapping(t.field_layouts, extracts.ROWS_LAYOUT)
    rows = _apply_column_map(t.holding_rows, mapping, fields=EXTRACT_FIELDS, keep=("line_id", "extract_id"))
    rows = rows.dropDuplicates(["line_id"])
    if with_ref_date:
        files = t.extract_files.select("extract_id", "ref_date")
        rows = rows.join(files, "extract_id", "left")
    return rows


def normalize_text(spark, folder):
    t = _tables(spark, folder)
    return _normalize_text(_distinct_row_lines(t)).select("line_id", *TEXT_FIELDS)


def normalize_dates(spark, folder):
    t = _tables(spark, folder)
    return _normalize_dates(_distinct_row_lines(t)).select("line_id", *DATE_FIELDS)


def normalize_numbers(spark, folder):
    t = _tables(spark, folder)
    return _normalize_numbers(_distinct_row_lines(t)).select("line_id", *NUMBER_FIELDS)


def normalize_flags(spark, folder):
    t = _tables(spark, folder)
    return _normalize_flags(_distinct_row_lines(t)).select("line_id", *FLAG_FIELDS)


def derive_age(spark, folder):
    t = _tables(spark, folder)
    lines = _normalize_dates(_distinct_row_lines(t, with_ref_date=True))
    return _derive_age(lines).select("line_id", "birth_date", "age")


def derive_recency(spark, folder):
    t = _tables(spark, folder)
    lines = _normalize_dates(_distinct_row_lines(t, with_ref_date=True))
    return _derive_recency(lines).select("line_id", "months_since_movement", "months_since_income_update")


# --- client table, rules and score --------------------------------------------------------

def client_rollup(spark, folder):
    return portfolio.client_table(_tables(spark, folder))


def product_holdings(spark, folder):
    return client_rollup(spark, folder).select(*KEYS, "products_count", "products_list")


def parse_score_band(spark, folder):
    return rules.parse_score_band(client_rollup(spark, folder)).select(*KEYS, "score_band", "score_strict", "score_lenient")


def blocking_reasons(spark, folder):
    return rules.blocking_reasons(client_rollup(spark, folder)).select(*KEYS, "blocks")


def qualification_failures(spark, folder):
    return rules.qualification_failures(client_rollup(spark, folder)).select(*KEYS, "fails")


def classify_farol(spark, folder):
    return rules.classify_farol(client_rollup(spark, folder)).select(
        *KEYS, "farol", "farol_motivos", "is_encarteiravel", "is_impedido")


def credit_eligibility(spark, folder):
    return scoring.credit_eligibility(rules.classify_farol(client_rollup(spark, folder))).select(*KEYS, "credit_eligible")


def credit_score_components(spark, folder):
    return scoring.credit_score_components(client_rollup(spark, folder)).select(*KEYS, *scoring.COMPONENTS)


def credit_priority_score(spark, folder):
    return scoring.credit_priority_score(client_rollup(spark, folder)).select(*KEYS, "credit_priority_score")


def client_portfolio_build(spark, folder):
    return _all_months(spark, folder)


# --- filters and month reports ----------------------------------------------------------------

def portfolio_options(spark, folder):
    clients = portfolio.client_table(_tables(spark, folder), [DEFAULT_MONTH])
    return filters.portfolio_options(clients)


def portfolio_options_by_branch(spark, folder):
    return filters.portfolio_options_by_branch(client_rollup(spark, folder))


def filter_clients(spark, folder, **choices):
    return _filtered(spark, folder, **choices)


def executive_kpis(spark, folder, **choices):
    return reports.executive_kpis(_filtered(spark, folder, **choices))


def farol_distribution(spark, folder, **choices):
    return reports.farol_distribution(_filtered(spark, folder, **choices))


def clients_by_portfolio(spark, folder, **choices):
    return reports.clients_by_portfolio(_filtered(spark, folder, **choices))


def age_histogram(spark, folder, **choices):
    return reports.age_histogram(_filtered(spark, folder, **choices))


def income_histogram(spark, folder, **choices):
    return reports.income_histogram(_filtered(spark, folder, **choices))


def recency_histogram(spark, folder, **choices):
    return reports.recency_histogram(_filtered(spark, folder, **choices))


def top_employment_links(spark, folder, **choices):
    return reports.top_employment_links(_filtered(spark, folder, **choices))


def top_red_reasons(spark, folder, **choices):
    return reports.top_red_reasons(_filtered(spark, folder, **choices))


def green_by_portfolio(spark, folder, **choices):
    return reports.green_by_portfolio(_filtered(spark, folder, **choices))


def credit_kpis(spark, folder, **choices):
    return reports.credit_kpis(_filtered(spark, folder, **choices))


def credit_score_histogram(spark, folder, **choices):
    return reports.credit_score_histogram(_filtered(spark, folder, **choices))


def delay_buckets(spark, folder, **choices):
    return reports.delay_buckets(_filtered(spark, folder, **choices))


def score_band_distribution(spark, folder, **choices):
    return reports.score_band_distribution(_filtered(spark, folder, **choices))


def top_credit_opportunities(spark, folder, n=80, only_eligible=True, show_pii=False, **choices):
    return lists.top_credit_opportunities(_filtered(spark, folder, **choices), n, only_eligible, show_pii)


def branch_dashboard(spark, folder, **choices):
    return dashboard.branch_dashboard(_filtered(spark, folder, **choices))


def action_list(spark, folder, sort_by="priority", show_pii=False, **choices):
    return lists.action_list(_filtered(spark, folder, **choices), sort_by, show_pii)


def portfolio_mismatches(spark, folder, **choices):
    return lists.portfolio_mismatches(_month(spark, folder, **choices))


def mask_names(spark, folder):
    return lists.mask_names(client_rollup(spark, folder)).select(*KEYS, "client_name", "masked_name")


# --- bank-wide and month-over-month --------------------------------------------------------



def branch_kpis(spark, folder):
    return bank.branch_kpis(_all_months(spark, folder))


def region_farol_summary(spark, folder):
    return bank.region_farol_summary(_all_months(spark, folder), _tables(spark, folder).branches)


def monthly_farol_trend(spark, folder):
    return bank.monthly_farol_trend(_all_months(spark, folder))


def farol_transitions(spark, folder):
    return trends.farol_transitions(_all_months(spark, folder))


def newly_green_clients(spark, folder):
    return trends.newly_green_clients(_all_months(spark, folder))


def clients_turned_lost(spark, folder):
    return trends.clients_turned_lost(_all_months(spark, folder))


def reason_counts_by_branch(spark, folder):
    return bank.reason_counts_by_branch(_all_months(spark, folder))


def top_opportunities_per_branch(spark, folder, **choices):
    return bank.top_opportunities_per_branch(_month(spark, folder, **choices))


def portfolio_scorecard(spark, folder, **choices):
    return bank.portfolio_scorecard(_month(spark, folder, **choices))


def min_wage_sensitivity(spark, folder):
    clients = portfolio.client_table(_tables(spark, folder), [DEFAULT_MONTH])
    return bank.min_wage_sensitivity(clients)


def stale_income_clients(spark, folder, **choices):
    return bank.stale_income_clients(_month(spark, folder, **choices))


def delay_bucket_trend(spark, folder):
    return trends.delay_bucket_trend(_all_months(spark, folder))


def score_band_migration(spark, folder):
    return trends.score_band_migration(_all_months(spark, folder))


def priority_score_drift(spark, folder):
    return trends.priority_score_drift(_all_months(spark, folder))


def product_penetration_by_portfolio(spark, folder, **choices):
    return bank.product_penetration_by_portfolio(_month(spark, folder, **choices))


def product_mix_by_farol(spark, folder, **choices):
    return bank.product_mix_by_farol(_month(spark, folder, **choices))


def product_affinity(spark, folder, **choices):
    return affinity.product_affinity(_month(spark, folder, **choices))


def income_deciles_by_branch(spark, folder, **choices):
    return bank.income_deciles_by_branch(_month(spark, folder, **choices))


def age_band_profile(spark, folder, **choices):
    return bank.age_band_profile(_month(spark, folder, **choices))


def client_class_history(spark, folder):
    return trends.client_class_history(_all_months(spark, folder))


def client_class_history_snapshots(spark, folder):
    # One date for each month: a short list.
    months = extracts.effective_lines(_tables(spark, folder)).select("ref_date").distinct().collect()
    return trends.class_history_snapshots(client_class_history(spark, folder), [m.ref_date for m in months])


def dormant_reactivation(spark, folder):
    return trends.dormant_reactivation(_all_months(spark, folder))


def green_exit_model(spark, folder, **choices):
    return green_exits.green_exit_model(_all_months(spark, folder), **choices)


def green_survival(spark, folder):
    columns = ("branch_code", "client_id", "ref_date", "farol", "score_band")
    return green_exits.green_survival(checkpointed(_all_months(spark, folder).select(*columns)))


def product_uptake_order(spark, folder, month=DEFAULT_MONTH, **choices):
    return uptake.product_uptake_order(portfolio.typed_lines(_tables(spark, folder), [month]), **choices)


def publishable_class_counts(spark, folder, min_count=5):
    """The release is written as a folder for each month and read back."""
    counts = class_release.publishable_class_counts(_all_months(spark, folder), _tables(spark, folder).branches, min_count)
    release = write_version(counts, work_folder(spark, "class-release"), partition_by=["ref_date"])
    return spark.read.schema(counts.schema).parquet(release).select(*counts.columns)


def score_quantile_store(spark, folder):
    """Scores of each region and quarter, from summaries stored for each branch and month."""
    stored = score_store.store_scores(_all_months(spark, folder), work_folder(spark, "score-summaries"))
    regions = _tables(spark, folder).branches.select("branch_code", "region")
    return score_store.score_quantiles(stored.join(regions, "branch_code", "left"), "region", F.trunc("ref_date", "quarter").alias("quarter"))


def portfolio_placement(spark, folder, **choices):
    return placement.portfolio_placement(_month(spark, folder, **choices))


# --- data quality ----------------------------------------------------------------------------



def extract_validation(spark, folder):
    return quality.extract_validation(_tables(spark, folder))


def quarantine_bad_lines(spark, folder):
    return quality.quarantine_bad_lines(_tables(spark, folder))


def repeated_product_lines(spark, folder):
    return quality.repeated_product_lines(_tables(spark, folder))


def client_id_variants(spark, folder):
    return quality.client_id_variants(_tables(spark, folder))


def late_line_report(spark, folder):
    return quality.late_line_report(_tables(spark, folder))


def field_fill_rates(spark, folder):
    return quality.field_fill_rates(_tables(spark, folder))


def date_format_profile(spark, folder):
    return quality.date_format_profile(_tables(spark, folder))


def inconsistent_client_attributes(spark, folder):
    return quality.inconsistent_client_attributes(_tables(spark, folder))


def product_name_variants(spark, folder):
    return quality.product_name_variants(_tables(spark, folder))


def unparseable_values(spark, folder):
    return quality.unparseable_values(_tables(spark, folder))


def upload_encoding_issues(spark, folder):
    return quality.upload_encoding_issues(_tables(spark, folder))


def missing_deliveries(spark, folder):
    return deliveries.missing_deliveries(_tables(spark, folder))


def upload_line_quarantine(spark, folder):
    return deliveries.upload_line_quarantine(_tables(spark, folder))


def restated_clients(spark, folder, close_days=10):
    return deliveries.restated_clients(_tables(spark, folder), close_days)


def resend_changes(spark, folder):
    return deliveries.resend_changes(_tables(spark, folder))


# --- sketches, offers and models, clusters ------------------------------------------------

def approx_distinct_clients(spark, folder):
    return sketches.approx_distinct_clients(_tables(spark, folder))


def approx_score_quantiles(spark, folder, **choices):
    return sketches.approx_score_quantiles(_month(spark, folder, **choices))


def audit_sample_by_class(spark, folder, **choices):
    return sketches.audit_sample_by_class(_month(spark, folder, **choices))


def _offers(spark, folder):
    t = _tables(spark, folder)
    # Saved once: fitting a model reads the offers many times.
    return checkpointed(offers.offers_with_client_row(t.offer_outcomes, portfolio.build_portfolio(t)))


def offer_acceptance_by_score_band(spark, folder):
    return offers.offer_acceptance_by_score_band(_offers(spark, folder))


def score_calibration(spark, folder):
    return offers.score_calibration(_offers(spark, folder))


def offer_acceptance_model(spark, folder):
    return offers.offer_acceptance_model(_offers(spark, folder))


def default_risk_model(spark, folder):
    return offers.default_risk_model(_offers(spark, folder))


def duplicate_client_clusters(spark, folder, **choices):
    return clusters.duplicate_client_clusters(_month(spark, folder, **choices))


def misspelt_duplicate_clients(spark, folder, **choices):
    return misspelt_names.misspelt_duplicate_clients(_month(spark, folder, **choices))


def client_segments(spark, folder, **choices):
    return clusters.client_segments(_month(spark, folder, **choices))


# --- current table, export and streams --------------------------------------------------------



def client_current_upsert(spark, folder):
    return current.current_clients(_all_months(spark, folder))


def masked_action_export(spark, folder, **choices):
    return export.masked_action_rows(_month(spark, folder, **choices))


def _landed_lines(folder: str) -> str:
    """The holding lines as a stream source: a glob matching the table's file(s)."""
    return os.path.join(folder, "holding_rows.parque[t]")


def _streamed_monthly(spark, folder):
    t = _tables(spark, folder)
    work = work_folder(spark, "client-refresh")
    refresh.run_client_refresh(t, _landed_lines(folder), work)
    return work


def streaming_client_refresh(spark, folder):
    return refresh.current_from_updates(spark, _streamed_monthly(spark, folder))


def streaming_farol_counts(spark, folder):
    return refresh.read_class_counts(spark, _streamed_monthly(spark, folder))


def streaming_late_line_alerts(spark, folder):
    t = _tables(spark, folder)
    work = work_folder(spark, "late-alerts")
    refresh.run_late_line_alerts(t, _landed_lines(folder), work)
    return refresh.read_alerts(spark, work)


def streaming_file_completion(spark, folder):
    t = _tables(spark, folder)
    work = work_folder(spark, "file-completion")
    completion.run_file_completion(t, _landed_lines(folder), work)
    return completion.file_completion(t, work)
