"""Registry of all reports, batch jobs and streaming queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from crewledger.plans import browsing
from crewledger.plans.changes import (
    applying,
    audit,
    guards,
    history,
    onboarding,
    one_off,
    replay,
)
from crewledger.plans.layoffs import (
    archive,
    cleaning,
    corrections,
    estimates,
    exploration,
    importing,
    inspection,
    label_rules,
    names,
    publishing,
    trends,
)
from crewledger.plans.maintenance import raises, retention, tasks
from crewledger.plans.workforce import (
    departments,
    loading,
    merging,
    pay,
    reconciliation,
    staff,
    usual_pay,
    year,
)
from crewledger.streaming import layoffs, sessions, workforce

Query = Callable[..., DataFrame]

_ENTRY_POINTS = (
    importing.delivery_file_summary,
    importing.import_layoff_files,
    inspection.profile_layoff_columns,
    inspection.spot_check_sample,
    inspection.company_lookup,
    inspection.distinct_values,
    inspection.number_duplicates,
    inspection.find_duplicates,
    inspection.deduplicate_reports,
    inspection.label_rule_matches,
    inspection.unreadable_date_shapes,
    inspection.implausible_measures,
    inspection.standardize_layoffs,
    inspection.industry_donor_pairs,
    inspection.backfill_industry,
    inspection.unmeasured_layoffs,
    names.approx_heavy_companies,
    names.company_name_clusters,
    names.respell_companies,
    label_rules.suggest_label_rules,
    cleaning.cleaning_step_counts,
    cleaning.clean_layoffs,
    archive.restated_reports,
    archive.upsert_layoff_archive,
    corrections.correct_layoff_archive,
    exploration.layoff_overview,
    exploration.full_shutdowns,
    exploration.company_totals,
    exploration.yearly_totals,
    exploration.layoff_breakdown,
    exploration.monthly_layoffs,
    exploration.monthly_running_layoffs,
    exploration.industry_running_total,
    exploration.industry_share_all,
    exploration.industry_share_known,
    exploration.company_year_rank,
    trends.industry_year_leaders,
    trends.company_concentration,
    trends.industry_rolling_months,
    trends.industry_year_change,
    trends.industry_layoff_trend,
    trends.repeated_announcements,
    trends.company_layoff_waves,
    trends.approx_distinct_companies,
    estimates.estimate_missing_counts,
    estimates.predict_missing_industry,
    publishing.clean_and_explore_layoffs,
    publishing.publish_layoff_reports,
    publishing.explore_cleaned_layoffs,
    publishing.ingest_layoff_delivery,
    loading.load_workforce_tables,
    staff.employee_roster,
    staff.payroll_roster,
    staff.same_age_peers,
    staff.age_by_gender,
    staff.names_by_initial,
    staff.old_and_young_staff,
    staff.short_titles,
    staff.first_name_letters,
    staff.young_employees_snapshot,
    pay.employees_by_salary,
    pay.salary_tiers,
    pay.above_mean_earners,
    pay.salary_beside_mean,
    pay.salary_ranks,
    pay.top_earner,
    pay.director_pay,
    pay.top_paid_leaders,
    pay.salary_by_gender,
    pay.salary_beside_gender_mean,
    pay.above_mean_dept_rank,
    departments.dept_report,
    departments.dept_report_with_high_earners,
    departments.dept_headcount_top_salary,
    departments.well_paid_departments,
    departments.above_dept_mean,
    departments.dept_salary_rank,
    departments.dept_gender_pay_gap,
    usual_pay.approx_salary_quantiles,
    usual_pay.expected_salary,
    usual_pay.unusual_salaries,
    reconciliation.workforce_reconciliation,
    reconciliation.stale_ages,
    reconciliation.duplicate_person_groups,
    reconciliation.duplicate_person_pairs,
    merging.merge_duplicate_people,
    onboarding.check_constraints,
    onboarding.shared_email_addresses,
    onboarding.onboard_employees,
    audit.audit_inserts,
    guards.guard_update,
    guards.guard_delete,
    replay.salary_change_outcomes,
    replay.salary_change_impact,
    applying.apply_salary_changes,
    history.salary_history,
    one_off.annualize_hourly_pay,
    one_off.remove_unpaid_posts,
    raises.raise_budget_impact,
    raises.compound_raises,
    tasks.periodic_raise,
    tasks.retention_purge,
    retention.daily_session_retention,
    tasks.period_lock,
    tasks.year_end_maintenance,
    year.run_workforce_year,
    layoffs.stream_clean_layoffs,
    layoffs.stream_monthly_layoffs,
    workforce.stream_audit_inserts,
    workforce.stream_derive_emails,
    workforce.stream_blocked_deletes,
    workforce.stream_guarded_updates,
    workforce.stream_dept_hiring,
    sessions.stream_session_expiry,
    browsing.describe_tables,
    browsing.adhoc_layoff_sql,
)

# These commands need input beyond the table directory: source files, a change request or a query.
_ON_DEMAND_COMMANDS = (
    importing.collect_layoff_lines,
    one_off.update_salaries,
    one_off.delete_salaries,
    one_off.add_departments,
    one_off.create_table,
    browsing.last_change,
    browsing.superseded_folders,
    browsing.run_sql,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ENTRY_POINTS}
COMMANDS: dict[str, Query] = QUERIES | {
    command.__name__: command for command in _ON_DEMAND_COMMANDS
}


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def load_reference_sql(query: Query) -> str | None:
    """Load the query's reference DuckDB SQL from its package's ``sql`` directory, if present."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
