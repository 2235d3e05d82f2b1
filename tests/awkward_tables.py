"""Generate a small random warehouse full of edge cases.

All data is synthetic. Values are drawn from narrow ranges around the jobs' boundary dates, so ties,
overlaps and cycles are common. Keys are skewed (a third of the rows share one key), strings vary in case
and padding, rows are duplicated, and any non-key value may be null.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.helpers import at, codes, day, write_tables

ACTIVITIES = [
    {"label": "LARC", "activity_group": "Treatment", "match_priority": 1},
    {
        "label": "LARC Consultation",
        "activity_group": "consultation ",
        "match_priority": 1,
    },
    {
        "label": "Telemedicine MA",
        "activity_group": "Treatment",
        "intervention_type": "Telemedicine",
    },
    {"label": "Telemedicine Collection", "match_priority": 2},
    {
        "label": "MA Treatment",
        "activity_group": "TREATMENT",
        "intervention_type": "ma treatment ",
    },
    {
        "label": "ERPC",
        "activity_group": "Treatment",
        "intervention_type": "Surgical",
        "match_priority": 4,
    },
    {
        "label": "erpc ",
        "activity_group": "Consultation",
        "intervention_type": "Telemedicine",
    },
    {"label": "VAS Treatment", "activity_group": "Treatment"},
    {"label": "Phone Consultation", "activity_group": "Consultation"},
    {"label": "Counselling Pre-Treatment"},
    {"label": "Pre Assessment"},
    {"label": "Rod_1", "larc_type": "Implant"},
    {"label": "Rodx1", "larc_type": "implant "},
    {"label": "Coil", "larc_type": "IUS"},
]
CODE_LISTS = {
    "activity": ACTIVITIES,
    "status": [
        "Booked",
        "booked ",
        "Cancelled",
        "CANCELLED",
        "DNA",
        "Not Seen",
        "Seen",
        None,
    ],
    "status_reason": [
        "Provider Cancelled",
        "provider cancelled ",
        "DNA - not reached",
        "Did not proceed",
    ],
    "cancel_reason": ["Capacity Management", "capacity management", "Unwell"],
    "outcome": ["Completed", "dnp", "DNA - no contact"],
    "deferral": [
        "DNP - Changed mind",
        "Held",
        "Re-scan",
        "-x",
        "a-",
        "Held - Fasting - Late meal",
        "",
    ],
    "service": ["TOP", "top ", "VAS"],
    "hospital": [
        {"label": "Ólm Hub", "mapped": "Open"},
        {"label": "ólm hub ", "mapped": "External"},
        {"label": "North", "mapped": "Closed"},
        {"label": "Partner", "mapped": "external "},
        {"label": "Unrated"},
    ],
    "team": [
        "Helpline - Centre Operations",
        "HELPLINE  - centre operations ",
        "A - B - C",
        "Pay -Bills",
        " Solo ",
    ],
    "request_type": ["Team Lead Review", "Callback"],
    "request_reason": ["Please listen to recording", "please listen to recording "],
    "request_status": ["Open", "in progress ", "Completed"],
    "attended_status": ["Seen", "seen", "Supplied", None],
    "postcode": [
        {"label": "QA1 0AA", "lsoa": "Z1", "local_authority": "Z6"},
        {"label": "qa10aa", "lsoa": "Z2", "local_authority": "Z7"},
        {"label": "QB2 0BB", "lsoa": " ", "local_authority": ""},
        {"label": "QC3 0CC", "local_authority": "z6 "},
    ],
    "care_rule": [
        {"label": "Rod_1", "mapped": "02"},
        {
            "label": "%consult%",
            "rule_service": "top ",
            "rule_procedure": "<null>",
            "mapped": "04",
        },
        {"label": "ERPC", "rule_procedure": "%removal"},
        *({"label": f"Unused {number}", "mapped": "99"} for number in range(59)),
        {"label": "Pre%ment", "mapped": "00"},
        {"rule_previous": "Implant", "mapped": "19"},
        {"label": "Tele%", "rule_current": "%", "mapped": "01"},
        {"rule_service": "VAS", "label": "%", "mapped": "15"},
        {"label": "<null>", "mapped": "06"},
    ],
    "method_code": [
        {"label": "Implant", "mapped": "02"},
        {"label": "IMPLANT", "mapped": "09"},
        {"label": "IUD"},
    ],
    "conflict_code": ["04", "06", None],
    "invalid_practice": ["TBC"],
    "excluded_contract": ["Self Pay", None],
    "excluded_patient": ["p7"],
    "closed_clinic": ["S4"],
    "clinic_move": [{"label": "s2", "mapped": "S3"}],
    "site_patch": [
        {"label": "north ", "mapped": "S9"},
        {"label": "North", "mapped": "S8"},
        {"label": "Partner"},
    ],
    "gp_patch": [
        {"label": "U3", "mapped": "G1"},
        {"label": "u4", "mapped": "G2"},
        {"label": "U5"},
    ],
    "age_patient": ["P0", "p0", "P2"],
    "invoice_key": ["1-a", "1-A ", "2-b", None],
    "number_merge": [
        {"label": "V1", "mapped": "W$1"},
        {"label": "w$", "mapped": "x\\"},
        {"label": "", "mapped": "never"},
        {"label": "V.2"},
        {"label": "é.", "mapped": ""},
    ],
    "load_control": [
        {"label": "Pay_Summary ", "mapped": "Rolling"},
        {"label": "pay_summary", "mapped": "full"},
        {"label": "employees", "mapped": "rolling"},
        {"label": "applicants", "mapped": "full"},
        {"mapped": "full"},
    ],
}
CODES = codes(**CODE_LISTS)

RECORD_TYPES = [
    "status",
    "absence",
    "assignment",
    "manager",
    "address",
    "contact",
    "identification",
]
STAGED_DATE_COLUMNS = [
    *("original_hire_date", "hire_date", "termination_date", "birth_date"),
    *("pay_date", "time_start", "time_end"),
]
VALID_DATES = [
    "2025-06-22",
    "2025-06-23 00:00:00",
    "2025-06-21T23:59:59.9999999",
    "2025-09-30T08:00:00.5",
]
INVALID_DATES = [
    "",
    " 2025-06-22",
    "2025-06-22\n",
    "2025-02-30",
    "2025-6-2",
    "2025-06-22 24:00:00",
    "2025-06-22T08",
]


class _RowGenerator(random.Random):
    def one(self, *values):
        return None if self.random() < 0.05 else self.choice(values)

    def text(self, *values):
        value = self.one(*values)
        return value and self.choice([value, value, value, value.upper(), value + " "])

    def key(self, num_keys):
        return self.one(0, self.randrange(num_keys), self.randrange(num_keys + 2))

    def code(self, list_name):
        return self.one(
            *[row["code_id"] for row in CODES if row["list_name"] == list_name] * 5, -1
        )

    def date(self, *base_dates, spread=2):
        return self.one(
            day(self.choice(base_dates)) + timedelta(self.randint(-spread, spread))
        )

    def moment(self, *base_dates, spread=2):
        offset = timedelta(
            self.randint(-spread, spread), hours=self.choice([0, 0, 0, 9, 23])
        )
        return self.one(at(self.choice(base_dates)) + offset)

    def money(self):
        return self.one(
            *map(
                Decimal,
                ["0", "-2.5", "10.005", "10.005", "11", "12.3456", "990", "123456789"],
            )
        )

    def some(self, make_element):
        return self.one(
            [self.one(make_element()) for _ in range(self.choice([0, 1, 1, 2, 3]))]
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [self.choice(rows)] * 12
        return self.sample(rows, len(rows))

    def activity(self, number):
        return {
            "unique_id": f"U{number}",
            "patient_id": self.text(
                "P0",
                "P0",
                "600000000",
                f"P{self.randrange(40)}",
                f"P{self.randrange(8)}",
            ),
            "referral_id": self.key(30),
            "activity_id": self.key(400),
            "activity_date": self.date(
                "2024-04-01", "2025-03-12", "2025-03-31", "2025-03-31", spread=4
            ),
            "activity": self.text(
                "LARC", "LARC", *(entry["label"] for entry in ACTIVITIES)
            ),
            "service_name": self.text("TOP", "TOP", "VAS", "LARC"),
            "appointment_status": self.text(*["Seen"] * 6, "Supplied", "DNP", "Booked"),
            "appointment_outcome": self.text(
                "Completed", "Completed", "Completed", "Rebook Required"
            ),
            "outcome_reason": self.text("Own choice"),
            "procedure_performed": self.text(
                None,
                None,
                None,
                "Implant Insertion",
                "IUD/IUS Removal",
                "Implant Removal",
                "Removal and insertion",
            ),
            "source_type": self.text(
                *["Outpatient", "Medication"] * 3,
                "Ultrasound",
                "Inpatient",
                "Pathology",
            ),
            "gestation_days": self.one(self.randrange(30, 90)),
            **{name: self.money() for name in ("fee", "mff", "total_fee")},
            "pricing_activity": self.text(
                "Fitting only - IUD",
                "Fitting Only",
                "IUS Removal",
                "Implant Removal",
                None,
            ),
            "attended_flag": self.text("Y", "Y", "Y", "N"),
            "treatment_flag": self.text("Y", "N"),
            "chargeable_flag": self.text("Y", "N"),
            "hospital": self.text(
                *["Ólm Hub", "North"] * 6, "Partner", "Unrated", "Unlisted"
            ),
            "hospital_type": self.text("Clinic", "Hub", "Other"),
            "site_code": self.text("S1", "S1", "S2", "S3", "S4"),
            "sex": self.text("Female", "Male", "Unknown"),
            "age_at_activity": self.one(20, 21, None),
            "dob": self.date("1900-01-01", "2000-12-31", spread=1),
            "ethnicity": self.one("A", "", " B ", 'C,"D"\n'),
            "postcode": self.text(
                "QA1 0AA", " qa1  0aa", "QB20BB", "QC3 0CC", "no fixed address", ""
            ),
            "eligibility_practice": self.text(None, None, "TBC", "007"),
            "patient_practice": self.text(None, "ZP1"),
            "gp_code": self.text("G0"),
            "eligibility_contract": self.text("East", "West"),
            "commissioner": self.text("Board A", "Board B"),
            "monitoring_contract": self.text("East", "East", "East", "Self Pay"),
            "loaded_at": at("2025-04-01") + timedelta(self.randrange(20)),
        }

    def extract(self, number):
        return {
            "extract_id": number,
            "unique_id": self.choice(
                ["U0", f"U{self.randrange(60)}", f"u{self.randrange(900)}"]
            ),
            "patient_id": self.text("P0", "P1", "P2"),
            "age_at_activity": self.one(20, 21),
            "dob": self.date("2000-12-31", spread=1),
            "invoice_id": self.text("1-a", "2-b", "3-c"),
            "hospital": self.text("Ólm Hub", "North"),
            "cost_centre": self.text("007", "7"),
            "extracted_at": at("2025-04-01"),
        }

    def patient(self, number):
        def make_identifier():
            id_value = self.text(
                f"P{self.randrange(40)}", f"P{self.randrange(40)}", "", " "
            )
            id_type = self.one(-1905, -1905, -9)
            merged = self.one(None, None, True, False)
            return {"id_type": id_type, "id_value": id_value, "merged": merged}

        return {
            "patient_key": number,
            "forename": self.text(*["Zoë"] * 9, "DummyForename"),
            "surname": self.text(*["Vale"] * 9, "DummySurname"),
            "created_by": self.text("desk"),
            "identifiers": self.some(make_identifier),
        }

    def referral(self, number):
        def make_form():
            name = self.text("Consultation Assessment", "Consent")
            created = self.moment("2025-04-01")
            return {
                "form_name": name,
                "form_version": "1",
                "rie": self.one(None, True, False),
                "created_at": created,
            }

        return {
            "referral_id": number,
            "referred_at": self.moment("2024-04-01", "2025-03-12"),
            "service_code": self.code("service"),
            "created_by": self.text("portal_api", "portal_api", "desk"),
            "contracts": self.some(lambda: self.text("East", "West")),
            "forms": self.some(make_form),
        }

    def booking(self, number):
        code_list_names = {"activity", "hospital", "service", "status"}
        return {
            "booking_id": number,
            "patient_key": self.key(40),
            "referral_id": self.key(30),
            **{f"{name}_code": self.code(name) for name in sorted(code_list_names)},
            "procedure_code": self.code("activity"),
            "outcome_code": self.one(None, self.code("outcome")),
            "outcome_reason_code": self.one(None, self.code("cancel_reason")),
            "deferral_code": self.one(None, None, self.code("deferral")),
            "current_history_id": self.one(number, number, self.key(900)),
            "appointment_at": self.moment("2025-04-01", "2025-06-06", "2025-10-01"),
            "start_time": self.one(
                "09:30", "23:59:59", "24:00", "9:30", "09:30 ", "09:60", "tbc"
            ),
            "created_at": at("2025-05-18 10:00") + timedelta(self.randrange(6)),
            "rie": self.one(*[None] * 10, True, False),
            "outpatient_procedures": self.one(None, self.some(lambda: "Scan")),
            "inpatient_procedures": self.some(
                lambda: self.choice(["ERPC", "Day case"])
            ),
        }

    def entry(self, number):
        return {
            "history_id": number,
            "booking_id": self.one(number % 300, self.key(300)),
            "appointment_at": self.moment(
                "2025-05-03", "2025-06-04", "2025-06-04", "2025-10-01"
            ),
            "changed_at": self.moment(
                "2023-09-30", "2025-06-01", "2025-06-01", "2025-09-07", "2025-09-30"
            ),
            "status_code": self.code("status"),
            "status_reason_code": self.code("status_reason"),
            "cancel_reason_code": self.code("cancel_reason"),
        }

    def request(self, number):
        return {
            "request_id": number,
            "patient_key": self.key(40),
            "referral_id": self.key(30),
            "team_code": self.code("team"),
            **{
                f"{name}_code": self.code(f"request_{name}")
                for name in ("type", "reason", "status")
            },
            "recorded_at": self.moment(
                "2025-06-02", "2025-07-01", "2025-09-30", spread=1
            ),
            "staff_forename": self.text("Ana"),
            "staff_surname": self.text("Müller"),
            "comments": self.text("not\r\nSAVEd ✔", "ecosystem|x", "sa\nve", ""),
        }

    def employee(self, number):
        return {
            "employee_id": number,
            **{
                name: self.text("Zoë", "Ben")
                for name in ("first_name", "last_name", "display_name", "login_name")
            },
            "hire_date": self.date(
                "2020-01-30", "2024-02-29", "2025-08-31", "2025-10-01"
            ),
            "termination_date": self.date("2025-02-28", "2025-10-01", "2025-10-08"),
        }

    def record(self, number):
        record_type = self.choice(RECORD_TYPES[:3] + RECORD_TYPES)
        dates = (
            ["2025-06-22"]
            if record_type == "absence"
            else ["2023-12-31", "2025-06-23", "2025-10-01", "2025-10-07"]
        )
        return {
            "record_id": number,
            "employee_id": self.key(40) or 0,
            "record_type": record_type,
            "effective_start": self.moment(*dates, spread=3),
            "effective_end": self.one(None, self.moment(*dates, spread=4)),
            "status_name": (
                self.text("Approved")
                if record_type == "absence"
                else self.text("Active", "Terminated")
            ),
            "employee_number": self.text("V1", "v10V1", "V.2", "É.7", "W$1"),
            "group_name": self.text(
                "Clinic Colleague", "Office", "International Colleague"
            ),
            "weekly_hours": self.money(),
            "manager_id": self.key(40),
            "is_primary": self.one(True, True, False),
            **{
                name: self.text("One", "Two")
                for name in ("job_name", "location_name", "site")
            },
            "fte": self.money(),
            "detail": self.text("a@home.example", "b@Work.example", "Legacy 1"),
            "is_system": self.one(True, False, False),
            "pay_code_name": self.text("Sick", "Unpaid sickness", "Holiday"),
        }

    def pay(self, _):
        return {
            "employee_id": self.key(40),
            "is_duplicate_time": self.one(False, False, True),
            "pay_date": self.moment(
                "2025-01-01", "2025-06-22", "2025-06-22", "2025-06-22", "2025-12-31"
            ),
            "time_start": self.moment("2025-06-22", spread=5),
            **{name: self.money() for name in ("net_hours", "rate", "pay_amount")},
            "is_premium": self.one(False, True),
            "job_id": self.key(4),
            "time_entry_id": self.key(60),
        }

    def staged(self, number):
        return {
            **self.employee(number),
            **self.pay(number),
            "destination": self.choice(
                [
                    "employees",
                    "employees",
                    "pay_summary",
                    "pay_summary",
                    "Employees",
                    "other",
                ]
            ),
            "batch_date": day("2025-10-01") - timedelta(self.randrange(3)),
            **{
                name: self.one(*VALID_DATES * 15, *INVALID_DATES)
                for name in STAGED_DATE_COLUMNS
            },
        }


def write_edge_case_tables(folder, seed):
    generator = _RowGenerator(seed)

    def generate_rows(make_row, num_rows):
        return [make_row(number) for number in range(num_rows)]

    return write_tables(
        folder,
        patient_activity=generator.with_copies(generate_rows(generator.activity, 1500)),
        source_activity=generate_rows(generator.extract, 200),
        patients=generate_rows(generator.patient, 40),
        referrals=generate_rows(generator.referral, 30),
        bookings=generate_rows(generator.booking, 320),
        booking_history=generate_rows(generator.entry, 900),
        internal_requests=generate_rows(generator.request, 150),
        employees=generate_rows(generator.employee, 40),
        employee_records=generator.with_copies(generate_rows(generator.record, 900)),
        pay_summary=generator.with_copies(generate_rows(generator.pay, 400)),
        hr_staging=generator.with_copies(generate_rows(generator.staged, 500)),
        lookup_codes=CODES,
    )
