"""Generate small tables of mostly edge-case rows. All people, contact details and malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from wardlake.schemas import LANDING_LINES, SOURCES

MISSING_VALUES = [None, None, "", "  ", "Unknown"]
TEXT_DATES = [
    *[
        "1980-02-29",
        "1980-2-29",
        " 1980-02-29 ",
        "1980-02-29T08:30",
        "1980-02-29 or so",
        "\t1980-02-29\n",
    ]
    * 2,
    *[
        "2010",
        "2010-7",
        "2010-07-1",
        "1900-01-01",
        "1913-12-31",
        "2025-01-01",
        "0999-01-01",
    ],
    *[
        "1981-02-29",
        "2010-13",
        "0000-00-00",
        "2010/07/01",
        "12010-01-01",
        "+2010",
        "2010-07 x",
        "2010-07-01x",
        "n/a",
    ],
]
AMOUNTS = [
    None,
    "0",
    "-40.00",
    "0.01",
    *["40.00", "40.00", "41.50", "55.55"] * 3,
    "4000.00",
    "9999999999999999.99",
]
FIRST_NAMES = ["Ada", "Ada", "Adda", "Åda", "A", "𝔸da"]
LAST_NAMES = ["Lee", "Lee", "Le", "Leigh", "Lée", 'O"Lee, Jr']
BRANCHES = ["North", "North", "South-East", "South East", "Süd"]
INSURERS = ["Acme", "Acme", "Beta", "Élan, Ltd"]
VISIT_STATUSES = [
    *["Completed"] * 6,
    "Cancelled",
    "Canceled",
    "No-show",
    "No-show",
    "No Show",
    "Scheduled",
]
TREATMENT_TYPES = ["X-Ray", "X-Ray", "X Ray", "MRI", "M.R.I.", "ECG"]
METHODS = ["Card", "Card", "Cash", "Bank Transfer"]
PAYMENT_STATUSES = ["Paid", "Paid", "Paid", "Pending", "Failed"]
ERRORS = [
    None,
    "",
    "12 rows lost",
    "345 rows lost",
    "Path 7 not found\n  at line 3",
    "Path 8 not found\r\nat 9",
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ",,,,,,,,,,,,,,",
    '"",""',
    "#1,only two",
    'X1,"left open, and so on',
    'second half"',
    'X2,"a \\"quoted\\" word, a backslash \\\\",in"side, "not opening,x"',
    "X3,P1,D1,2024-02-30,TBD,12.50 due,1e3,2024-01-01 25:00:00",
    "X4,P1,D1,2024-01-01,2024-01-01,+007,.5,2024-01-01",
    'X5,"' + 'long \\" ' * 5000 + '"',
]


class EdgeCaseRowGenerator:
    """Sample values from small pools so that duplicate IDs, overlapping references and ties are common."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def text(self, pool: list[str]) -> str | None:
        value = self.pick(pool)
        if self.random.random() < 0.75:
            return value
        variants = [
            f" {value}",
            f"{value}  ",
            value.lower(),
            value.upper(),
            f"{value}\t",
            f"{value}\xa0",
        ]
        return self.pick([*MISSING_VALUES, *variants])

    def key(self, prefix: str, cardinality: int) -> str | None:
        return self.text(
            [f"{prefix}{i}" for i in [*range(cardinality), *[1] * (cardinality // 8)]]
        )

    def day(self) -> date | None:
        if self.random.random() < 0.15:
            return self.pick(
                [None, None, date(1970, 1, 1), date(2099, 12, 31), date(2024, 2, 29)]
            )
        base_date = self.pick(
            [date(2023, 12, 1), date(2024, 11, 29), date(2024, 10, 1)]
        )
        return base_date + timedelta(self.pick([0, 0, 1, 7, 8, 14, 15, 30, 31, 32, 61]))

    def moment(self, days: int) -> datetime:
        hours = self.pick([0, 0, 6, 23])
        microseconds = self.pick([0, 0, -1])
        return datetime(2024, 12, 20) + timedelta(
            self.random.randrange(days), hours=hours, microseconds=microseconds
        )

    def patients(self) -> dict:
        return {
            "patient_id": self.key("P", 40),
            "first_name": self.text(FIRST_NAMES),
            "last_name": self.text(LAST_NAMES),
            "gender": self.text(["F", "M", "X"]),
            "date_of_birth": self.text(TEXT_DATES),
            "registration_date": self.day(),
            "insurance_provider": self.text(INSURERS),
            "insurance_number": (
                self.key("N", 7) if self.random.random() < 0.2 else None
            ),
            "contact_number": self.text(["000"] * 12 + ["N1", "555"]),
            "email": self.text([f"user{i}@mail.example" for i in range(200)]),
            "address": self.text(["1 Elm Way", "2 Oak Row, Flat 3"]),
        }

    def doctors(self) -> dict:
        return {
            "doctor_id": self.key("D", 8),
            "first_name": self.text(FIRST_NAMES),
            "last_name": self.text(LAST_NAMES),
            "specialization": self.text(["Cardiology", "Oncology"]),
            "hospital_branch": self.text(BRANCHES),
            "years_experience": self.pick([None, 0, 12]),
            "email": None,
        }

    def appointments(self) -> dict:
        return {
            "appointment_id": self.key("A", 200),
            "patient_id": self.key("P", 44),
            "doctor_id": self.key("D", 9),
            "appointment_date": self.day(),
            "status": self.text(VISIT_STATUSES),
            "start_minute": self.pick([None, -5, 540, 540, 555, 570, 1430, 2**31 - 1]),
            "duration_minutes": self.pick([None, -10, 15, 30, 30, 600, 2**31 - 1]),
            "booked_at": self.pick([None, self.moment(3)]),
            "follow_up_of": self.pick([None, self.key("A", 200)]),
            "reason_for_visit": self.text(["Injury", "Cough, fever"]),
        }

    def treatments(self) -> dict:
        return {
            "treatment_id": self.key("T", 200),
            "appointment_id": self.key("A", 90),
            "patient_id": self.key("P", 44),
            "doctor_id": self.key("D", 9),
            "treatment_type": self.text(TREATMENT_TYPES),
            "cost": self.pick(AMOUNTS),
            "treatment_date": self.text(TEXT_DATES),
            "description": self.text(["routine"] * 30 + ["two\nlines", "µ" * 40_000]),
        }

    def billing(self, ids: int = 200) -> dict:
        return {
            "bill_id": self.key("B", ids),
            "patient_id": self.key("P", 44),
            "appointment_id": self.key("A", 90),
            "treatment_id": self.key("T", 120),
            "bill_date": self.day(),
            "amount": self.pick(AMOUNTS),
            "payment_method": self.text(METHODS),
            "payment_status": self.text(PAYMENT_STATUSES),
        }

    def change(self, change_id: int) -> dict:
        changed_at = self.moment(10)
        delay = self.pick(
            [timedelta(0), timedelta(1), timedelta(1, microseconds=1), timedelta(12)]
        )
        return {
            "change_id": change_id,
            "changed_at": changed_at,
            "arrived_at": changed_at + delay,
        }

    def billing_change(self, change_id: int) -> dict:
        change_type = self.pick(
            ["insert", "update", "update", "delete", "DELETE", "delete "]
        )
        bill = self.billing(ids=50)
        payload = (
            {"bill_id": bill["bill_id"]}
            if change_type == "delete" and change_id % 3
            else bill
        )
        return {**self.change(change_id), "change_type": change_type, **payload}

    def coverage_change(self, change_id: int) -> dict:
        return {
            **self.change(change_id),
            "patient_id": self.key("P", 24),
            "insurance_provider": self.text(INSURERS),
        }

    def shift(self, shift_id: int) -> dict:
        return {
            "shift_id": shift_id,
            "doctor_id": self.key("D", 9),
            "shift_date": self.day(),
            "start_minute": self.pick([None, 0, 480, 555, 1380]),
            "end_minute": self.pick([None, 480, 560, 780, 1800]),
        }

    def audit_run(self, run_number: int) -> list[dict]:
        started_at = self.moment(8)
        count_prefixes = [
            "landing",
            "bronze",
            "silver",
            "gold",
            "duplicate",
            "rejected",
            "null",
            "valid",
        ]
        return [
            {
                "run_id": f"run-{run_number * 7 % 31}",
                "run_timestamp": started_at
                + timedelta(seconds=self.pick([0, 0, 0, 1])),
                "source_file": source.file_name,
                "table_name": source.name,
                "layer_name": "source",
                **{
                    f"{prefix}_record_count": self.pick(
                        [0, -3, 69, 70, 100, 100, 100, 130, 131]
                    )
                    for prefix in count_prefixes
                },
                "data_quality_percentage": self.pick([0.0, 97.5, 130.0]),
                "pipeline_status": self.pick(
                    ["SUCCESS"] * 4 + ["FAILED", "FAILED", "success"]
                ),
                "error_message": self.pick(ERRORS),
            }
            for source in SOURCES[: self.pick([1, 4, 5, 5])]
        ]

    def landing_lines(self) -> list[dict]:
        files = [
            (
                "notes.csv",
                [
                    "a,,B ,d",
                    "1,2147483648,2024-01-01,1e5",
                    "-2,3,2024-01-01 10:00:00,.5",
                ],
            )
        ]
        files += [("Patients.csv", [None, "P1"]), ("doctors.csv", ["doctor_id"])]
        for source in SOURCES:
            columns = source.schema.names
            header_variants = [
                "\ufeff" + " , ".join(columns).upper(),
                ",".join([*columns[:-1], '"new, name"', ""]),
                None,
            ]
            for header in [",".join(columns), *header_variants]:
                lines = [
                    _format_csv_line(getattr(self, source.name)()) for _ in range(15)
                ]
                malformed_lines = MALFORMED_LINES if source.name != "doctors" else []
                files.append(
                    (
                        source.file_name,
                        [header, *self.with_copies(lines + malformed_lines)],
                    )
                )
        return [
            dict(
                zip(
                    LANDING_LINES.names,
                    (file_id, line_no, file_name, self.moment(2), line),
                )
            )
            for file_id, (file_name, lines) in enumerate(files)
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ]

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 3
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every documented table, keyed by table name."""
    generator = EdgeCaseRowGenerator(seed)
    row_counts = {
        "patients": 70,
        "doctors": 16,
        "appointments": 320,
        "treatments": 300,
        "billing": 320,
    }
    tables = {
        name: [getattr(generator, name)() for _ in range(row_count)]
        for name, row_count in row_counts.items()
    }
    tables["billing_changes"] = [
        generator.billing_change(change_id) for change_id in range(150)
    ]
    tables["coverage_changes"] = [
        generator.coverage_change(change_id) for change_id in range(150)
    ]
    tables["audit_log"] = [
        row for run_number in range(30) for row in generator.audit_run(run_number)
    ]
    for name in row_counts:
        tables[name].append({})
    tables = {name: generator.with_copies(rows) for name, rows in tables.items()}
    tables |= {
        "landing_lines": generator.landing_lines(),
        "branch_lines": generator.landing_lines(),
    }
    return tables | {
        "doctor_shifts": generator.with_copies(
            [generator.shift(shift_id) for shift_id in range(300)]
        )
    }


def _format_csv_line(record: dict) -> str:
    def format_field(value) -> str:
        text = (
            ""
            if value is None
            else str(
                value.replace(microsecond=0) if isinstance(value, datetime) else value
            )
        )
        text = text.replace("\n", " ")
        return (
            '"' + text.replace('"', '\\"') + '"'
            if "," in text or text.startswith(" ")
            else text
        )

    return ",".join(map(format_field, record.values()))
