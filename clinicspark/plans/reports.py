"""Read-only jobs: views, bills, catalogues, checks and reports over one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicspark.operators import access, billing, forms, quality, reports, scheduling, search, visits
from clinicspark.operators.consultation import parse_order_tokens as _parse_tokens
from clinicspark.operators.consultation import record_checks as _record_checks
from clinicspark.session import work_dir
from clinicspark.sources.snapshots import write_snapshot
from clinicspark.sources.tables import ClinicTables

# the working day the daily jobs report for (invoice issue date, worklists, calendar)
AS_OF = "2026-03-16"


def _db(spark: SparkSession, root: str) -> ClinicTables:
    return ClinicTables.load(spark, root)


def visit_header(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_header(_db(spark, root))


def visit_totals(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_totals(_db(spark, root))


def visit_bill_report(spark: SparkSession, root: str) -> DataFrame:
    """Bill header and payment totals of every visit with patient, session and doctor."""
    return visits.visit_bill_report(_db(spark, root))


def medication_lines(spark: SparkSession, root: str) -> DataFrame:
    return visits.medication_lines(_db(spark, root))


def check_lines(spark: SparkSession, root: str) -> DataFrame:
    return visits.check_lines(_db(spark, root))


def visit_record(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_record(_db(spark, root))


def booking_summary(spark: SparkSession, root: str) -> DataFrame:
    return visits.booking_summary(_db(spark, root))


def missing_records(spark: SparkSession, root: str) -> DataFrame:
    return visits.missing_records(_db(spark, root))


def lookup_registrations(spark: SparkSession, root: str) -> DataFrame:
    return visits.lookup_registrations(_db(spark, root))


def payment_detail(spark: SparkSession, root: str) -> DataFrame:
    return billing.payment_detail(_db(spark, root))


def unpaid_bills(spark: SparkSession, root: str) -> DataFrame:
    return billing.unpaid_bills(_db(spark, root))


def paid_by_visit(spark: SparkSession, root: str) -> DataFrame:
    return billing.paid_by_visit(_db(spark, root))


def invoice_header(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return billing.invoice_header(_db(spark, root), as_of)


def invoice_numbers(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return billing.invoice_numbers(billing.invoice_header(_db(spark, root), as_of))


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_lines(_db(spark, root))


def medication_charges(spark: SparkSession, root: str) -> DataFrame:
    return billing.medication_charges(_db(spark, root))


def check_charges(spark: SparkSession, root: str) -> DataFrame:
    return billing.check_charges(_db(spark, root))


def batch_charges(spark: SparkSession, root: str) -> DataFrame:
    return billing.batch_charges(_db(spark, root))


def registration_charges(spark: SparkSession, root: str) -> DataFrame:
    return billing.registration_charges(_db(spark, root))


def search_doctors(spark: SparkSession, root: str, term: str | None = " 张 ", department: str | None = "内科",
                   title: str | None = None, status: str | None = "在职") -> DataFrame:
    """Doctor list search; the defaults search active internal-medicine doctors named 张."""
    return search.search_doctors(_db(spark, root), term, department, title, status)


def search_patients(spark: SparkSession, root: str, term: str | None = "陈", id_card: str | None = "1990",
                    insurance_card: str | None = None) -> DataFrame:
    """Patient search; the defaults find patients named 陈 with 1990 in their id card."""
    return search.search_patients(_db(spark, root), term, id_card, insurance_card)


def search_drugs(spark: SparkSession, root: str, by: str = "name", query: str | None = "vc") -> DataFrame:
    return search.search_drugs(_db(spark, root), by, query)


def search_check_items(spark: SparkSession, root: str, by: str = "name", query: str | None = "ct") -> DataFrame:
    return search.search_check_items(_db(spark, root), by, query)


def distinct_departments(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct department names held by doctors, with a sort rank."""
    return search.distinct_values(_db(spark, root).doctor, "department")


def distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct, non-blank professional titles held by doctors, with a sort rank."""
    return search.distinct_values(_db(spark, root).doctor, "title", drop_blank=True)


def active_doctors(spark: SparkSession, root: str) -> DataFrame:
    return search.active_doctors(_db(spark, root))


def department_doctors(spark: SparkSession, root: str) -> DataFrame:
    return search.department_doctors(_db(spark, root))


def drug_catalog(spark: SparkSession, root: str, role: str = "doctor") -> DataFrame:
    return search.drug_catalog(_db(spark, root), role)


def check_catalog(spark: SparkSession, root: str) -> DataFrame:
    return search.check_catalog(_db(spark, root))


def patient_directory(spark: SparkSession, root: str) -> DataFrame:
    return search.patient_directory(_db(spark, root))


def first_doctor_per_account(spark: SparkSession, root: str) -> DataFrame:
    return access.first_doctor_per_account(_db(spark, root))


def list_registrations(spark: SparkSession, root: str) -> DataFrame:
    return access.list_registrations(_db(spark, root))


def list_schedules(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    return access.list_schedules(_db(spark, root), date)


def consult_worklist(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return access.consult_worklist(_db(spark, root), as_of)


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    return access.patient_history(_db(spark, root))


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Allowed or denied for every distinct logged request by the role rules."""
    db = _db(spark, root)
    return access.authorize(db, db.requests())


def department_calendar(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    return scheduling.department_calendar(_db(spark, root), as_of, days)


def doctor_slot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.doctor_slot_conflicts(_db(spark, root).schedule)


def room_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.room_conflicts(_db(spark, root).schedule)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(_db(spark, root))


def validate_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_catalog_rows(_db(spark, root))


def validate_people_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_people_rows(_db(spark, root))


def validate_schedule_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_schedule_rows(_db(spark, root))


def validate_form_posts(spark: SparkSession, root: str) -> DataFrame:
    return forms.validate_form_posts(_db(spark, root))


def duplicate_patients_by_id_card(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_patients_by_id_card(_db(spark, root))


def parse_order_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every medication and examination token of the distinct logged saves, parsed."""
    return _parse_tokens(_db(spark, root).requests("save")).drop("request_time")


def record_checks(spark: SparkSession, root: str) -> DataFrame:
    """Examination lines of every distinct logged save."""
    db = _db(spark, root)
    return _record_checks(db.requests("save"), db.check_item).drop("request_time")


def link_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Link every patient by id_card, write the accounts, and return those whose link changes."""
    from clinicspark.operators.maintenance import link_accounts as link
    applied = link(_db(spark, root))
    write_snapshot(spark, applied.tables, work_dir(spark, "link_accounts"))
    return applied.outcomes


def department_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_daily_revenue(_db(spark, root))


def session_fill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_fill_reconciliation(_db(spark, root))


def drug_demand_vs_stock(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_demand_vs_stock(_db(spark, root))


def patient_balance_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_balance_exposure(_db(spark, root))


def doctor_workload(spark: SparkSession, root: str) -> DataFrame:
    return reports.doctor_workload(_db(spark, root))


def booking_demand_by_session(spark: SparkSession, root: str) -> DataFrame:
    return reports.booking_demand_by_session(_db(spark, root))


def request_log_lag(spark: SparkSession, root: str) -> DataFrame:
    return reports.request_log_lag(_db(spark, root))


def approx_distinct_patients_by_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_patients_by_department(_db(spark, root))


def approx_fee_quantiles_by_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_fee_quantiles_by_department(_db(spark, root))


def bill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reports.bill_reconciliation(_db(spark, root))


def weekly_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_diagnoses(_db(spark, root))
