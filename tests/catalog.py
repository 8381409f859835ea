"""The queries under test, by name, with the parameters they run with."""

from cuadra.plans import analytics, cards, clinic, ingest, layouts, models, payments, quality, receivables, referrals, rentals
from cuadra.streaming import jobs as streams

QUERIES = {
    "property_listing": rentals.property_listing,
    "lease_tenure_calendar": rentals.lease_tenure_calendar,
    "lease_tenure_fixed": rentals.lease_tenure_fixed,
    "property_type_summary": rentals.property_type_summary,
    "lease_overlap": rentals.lease_overlap,
    "property_occupancy_by_year": rentals.property_occupancy_by_year,
    "district_rent_stats": rentals.district_rent_stats,
    "tenant_lease_history": rentals.tenant_lease_history,
    "property_lease_orphans": rentals.property_lease_orphans,
    "lease_vacancy_gaps": rentals.lease_vacancy_gaps,
    "lease_survival": rentals.lease_survival,
    "lease_ingest": ingest.lease_ingest,
    "lease_rejects": ingest.lease_rejects,
    "unpaid_by_specialty": clinic.unpaid_by_specialty,
    "unpaid_vouchers": clinic.unpaid_vouchers,
    "doctors_without_vouchers": clinic.doctors_without_vouchers,
    "doctor_monthly_revenue": clinic.doctor_monthly_revenue,
    "unit_monthly_revenue": clinic.unit_monthly_revenue,
    "doctor_rank_by_unit": clinic.doctor_rank_by_unit,
    "patient_visit_history": clinic.patient_visit_history,
    "patient_age_band_usage": clinic.patient_age_band_usage,
    "patient_year_over_year": clinic.patient_year_over_year,
    "hourly_load_profile": clinic.hourly_load_profile,
    "unpaid_aging": clinic.unpaid_aging,
    "specialty_revenue_allocated": clinic.specialty_revenue_allocated,
    "salary_by_position": clinic.salary_by_position,
    "insurer_late_consultations": clinic.insurer_late_consultations,
    "voucher_late_arrivals": clinic.voucher_late_arrivals,
    "voucher_conflicts": clinic.voucher_conflicts,
    "payment_dedup": clinic.payment_dedup,
    "payment_orphans": clinic.payment_orphans,
    "payment_reconciliation": clinic.payment_reconciliation,
    "voucher_payment_delay": clinic.voucher_payment_delay,
    "doctor_specialty_clean": clinic.doctor_specialty_clean,
    "voucher_ingest": ingest.voucher_ingest,
    "voucher_rejects": ingest.voucher_rejects,
    "voucher_quarantine_summary": ingest.voucher_quarantine_summary,
    "voucher_number_sequence": analytics.voucher_number_sequence,
    "national_id_check_audit": quality.national_id_check_audit,
    "card_adjustment": cards.card_adjustment,
    "card_adjustment_constraints": cards.card_adjustment_constraints,
    "card_utilization": cards.card_utilization,
    "debtor_over_limit": cards.debtor_over_limit,
    "occupation_credit_summary": cards.occupation_credit_summary,
    "card_monthly_spend": cards.card_monthly_spend,
    "branch_monthly_volume": cards.branch_monthly_volume,
    "instalment_schedule": cards.instalment_schedule,
    "card_running_balance": cards.card_running_balance,
    "instalment_overdue_aging": cards.instalment_overdue_aging,
    "instalment_punctuality": cards.instalment_punctuality,
    "card_txn_dedup": cards.card_txn_dedup,
    "card_txn_ingest": ingest.card_txn_ingest,
    "card_txn_rejects": ingest.card_txn_rejects,
    "card_txn_reconciliation": cards.card_txn_reconciliation,
    "txn_instalment_ingest": ingest.txn_instalment_ingest,
    "revenue_restatement": clinic.revenue_restatement,
    "patient_master_index": quality.patient_master_index,
    "clinic_receivables": receivables.clinic_receivables,
    "payment_voucher_version": payments.payment_voucher_version,
    "voucher_revenue_stream": streams.voucher_revenue_stream,
    "voucher_stream_dedup": streams.voucher_stream_dedup,
    "voucher_current_stream": streams.voucher_current_stream,
    "card_txn_alert_stream": streams.card_txn_alert_stream,
    "branch_daily_stream": streams.branch_daily_stream,
    "payment_status_stream": streams.payment_status_stream,
}

UNCHECKED_BY_SQL = {
    "doctor_referral_rank": referrals.doctor_referral_rank,
    "unit_patients_rolling_year": analytics.unit_patients_rolling_year,
    "patient_typo_index": quality.patient_typo_index,
    "orphan_payment_match": payments.orphan_payment_match,
    "card_spend_patterns": cards.card_spend_patterns,
    "unit_demand_forecast": analytics.unit_demand_forecast,
    "distinct_patients_per_doctor_approx": analytics.distinct_patients_per_doctor_approx,
    "cost_quantiles_by_specialty_approx": analytics.cost_quantiles_by_specialty_approx,
    "txn_amount_quantiles_approx": cards.txn_amount_quantiles_approx,
    "voucher_audit_sample": analytics.voucher_audit_sample,
    "voucher_payment_risk": models.voucher_payment_risk,
    "debtor_segments": models.debtor_segments,
    "instalment_default_forecast": models.instalment_default_forecast,
    "person_name_clean": quality.person_name_clean,
    "voucher_layout_by_doctor": layouts.voucher_layout_by_doctor,
    "layout_by_expression": layouts.layout_by_expression,
    "layout_audit": layouts.layout_audit,
    "patient_layout_by_name": layouts.patient_layout_by_name,
}
