"""Declared schemas of the raw tables, used when loading raw files."""

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t(), True) for n, t in fields])


SCHEMAS = {
    "code_book": _schema(("code_id", LongType), ("code_set", StringType), ("code", StringType), ("name", StringType), ("parent_code", StringType)),
    "property": _schema(("property_id", LongType), ("address", StringType), ("type_code", StringType), ("rent", LongType), ("common_fee", LongType), ("district_id", LongType), ("bedrooms", LongType)),
    "lease": _schema(("lease_id", LongType), ("property_id", LongType), ("tenant_id", LongType), ("start_date", DateType), ("end_date", DateType)),
    "doctor": _schema(("doctor_id", LongType), ("check_digit", StringType), ("first_name", StringType), ("surname1", StringType), ("surname2", StringType), ("unit_id", LongType), ("position_id", LongType), ("salary", LongType)),
    "doctor_specialty": _schema(("doctor_id", LongType), ("specialty_id", LongType)),
    "patient": _schema(("patient_id", LongType), ("check_digit", StringType), ("first_name", StringType), ("surname1", StringType), ("surname2", StringType), ("birth_date", DateType), ("insurer_id", LongType)),
    "voucher": _schema(("voucher_id", LongType), ("doctor_id", LongType), ("patient_id", LongType), ("voucher_date", DateType), ("visit_time", StringType), ("cost", LongType), ("recorded_at", TimestampNTZType)),
    "payment": _schema(("payment_id", LongType), ("voucher_id", LongType), ("paid_at", TimestampNTZType), ("amount", LongType), ("method", StringType)),
    "debtor": _schema(("debtor_id", LongType), ("check_digit", StringType), ("first_name", StringType), ("surname1", StringType), ("surname2", StringType), ("occupation_id", LongType)),
    "card": _schema(("card_no", LongType), ("debtor_id", LongType), ("credit_limit", LongType), ("opened_on", DateType)),
    "card_txn": _schema(("txn_id", LongType), ("card_no", LongType), ("instalments", LongType), ("amount", LongType), ("txn_date", DateType), ("branch_id", LongType)),
    "instalment": _schema(("card_no", LongType), ("instalment_no", LongType), ("amount", LongType), ("due_date", DateType), ("paid_on", DateType)),
    "txn_instalment": _schema(("txn_id", LongType), ("instalment_no", LongType), ("amount", LongType), ("due_on", StringType)),
}
