"""The hospital's data model: the five sources, the change feeds and the audit log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Source:
    """A source table definition. The first column is its ID, which may be missing or duplicated.

    The silver layer rejects rows missing any of the ``required_keys`` and parses the ``date_columns`` as dates. If
    ``date_columns`` is unset, it parses the string columns with "date" in their name.
    """

    name: str
    record_name: str
    schema: StructType
    mart: str
    foreign_keys: tuple[str, ...] = ()
    required_keys: tuple[str, ...] = ()
    date_columns: tuple[str, ...] | None = None

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


PATIENTS = Source(
    name="patients",
    record_name="patient",
    schema=schema_of(
        patient_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        date_of_birth=TEXT,
        registration_date=DATE,
        insurance_provider=TEXT,
        insurance_number=TEXT,
        contact_number=TEXT,
        email=TEXT,
        address=TEXT,
    ),
    mart="gold_patient_summary",
)

DOCTORS = Source(
    name="doctors",
    record_name="doctor",
    schema=schema_of(
        doctor_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        specialization=TEXT,
        hospital_branch=TEXT,
        years_experience=INT,
        email=TEXT,
    ),
    mart="gold_doctor_performance",
)

APPOINTMENTS = Source(
    name="appointments",
    record_name="appointment",
    schema=schema_of(
        appointment_id=TEXT,
        patient_id=TEXT,
        doctor_id=TEXT,
        appointment_date=DATE,
        status=TEXT,
        start_minute=INT,
        duration_minutes=INT,
        booked_at=TIMESTAMP,
        follow_up_of=TEXT,
        reason_for_visit=TEXT,
    ),
    mart="gold_appointment_dashboard",
    foreign_keys=("patient_id", "doctor_id"),
    required_keys=("patient_id",),
)

TREATMENTS = Source(
    name="treatments",
    record_name="treatment",
    schema=schema_of(
        treatment_id=TEXT,
        appointment_id=TEXT,
        patient_id=TEXT,
        doctor_id=TEXT,
        treatment_type=TEXT,
        cost=MONEY,
        treatment_date=TEXT,
        description=TEXT,
    ),
    mart="gold_treatment_analysis",
    foreign_keys=("appointment_id", "patient_id", "doctor_id"),
)

BILLING = Source(
    name="billing",
    record_name="bill",
    schema=schema_of(
        bill_id=TEXT,
        patient_id=TEXT,
        appointment_id=TEXT,
        treatment_id=TEXT,
        bill_date=DATE,
        amount=MONEY,
        payment_method=TEXT,
        payment_status=TEXT,
    ),
    mart="gold_hospital_revenue",
    foreign_keys=("patient_id", "appointment_id", "treatment_id"),
)

# In load order.
SOURCES = (PATIENTS, DOCTORS, APPOINTMENTS, TREATMENTS, BILLING)
SOURCES_BY_NAME = {source.name: source for source in SOURCES}

LANDING_LINES = schema_of(
    file_id=LONG, line_no=LONG, source_file=TEXT, delivered_at=TIMESTAMP, line_text=TEXT
)

DOCTOR_SHIFTS = schema_of(
    shift_id=LONG, doctor_id=TEXT, shift_date=DATE, start_minute=INT, end_minute=INT
)

BILLING_CHANGES = StructType(
    schema_of(
        change_id=LONG, changed_at=TIMESTAMP, arrived_at=TIMESTAMP, change_type=TEXT
    ).fields
    + BILLING.schema.fields
)

COVERAGE_CHANGES = schema_of(
    change_id=LONG,
    changed_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
    patient_id=TEXT,
    insurance_provider=TEXT,
)

AUDIT_TABLE = "audit_log"
AUDIT_LOG = schema_of(
    run_id=TEXT,
    run_timestamp=TIMESTAMP,
    source_file=TEXT,
    table_name=TEXT,
    layer_name=TEXT,
    landing_record_count=LONG,
    bronze_record_count=LONG,
    silver_record_count=LONG,
    gold_record_count=LONG,
    duplicate_record_count=LONG,
    rejected_record_count=LONG,
    null_record_count=LONG,
    valid_record_count=LONG,
    data_quality_percentage=DOUBLE,
    pipeline_status=TEXT,
    error_message=TEXT,
)

SCHEMAS = {
    **{source.name: source.schema for source in SOURCES},
    "landing_lines": LANDING_LINES,
    "branch_lines": LANDING_LINES,
    "doctor_shifts": DOCTOR_SHIFTS,
    "billing_changes": BILLING_CHANGES,
    "coverage_changes": COVERAGE_CHANGES,
    AUDIT_TABLE: AUDIT_LOG,
}

# Placeholder that cleansing uses for missing strings.
UNKNOWN = "Unknown"

# Statuses of one audited source (SUCCESS or FAILED) and of a whole run (HEALTHY or FAILED).
SUCCESS = "SUCCESS"
FAILED = "FAILED"
HEALTHY = "HEALTHY"
