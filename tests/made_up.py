"""Small synthetic company datasets. All people, values and malformed lines are fictitious."""

import random
from datetime import date, datetime, timedelta

from crewledger import schemas
from crewledger.schemas import RAW_SCHEMAS

Rows = list[dict]

EDGE_CASE_NAMES = [
    "Ada",
    " padded ",
    'quo"te',
    "com,ma",
    "back\\slash",
    "two\nlines",
    "Żółć",
    "😀",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    "",
    " 5",
    "+5",
    "5.",
    ".5",
    "1e3",
    "1d",
    "NaN",
    "0x1",
    "9" * 20,
    "TRUE",
    "yes",
    "٣",
]
MALFORMED_DATES = [
    "2024-02-30",
    "2024-2-3",
    "0000-01-01",
    "2024-01-05 ",
    "2024-01-05T00:00",
]

# Start and end dates of report windows, snapshots and label periods, plus month ends.
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in """2021-12-31 2022-01-01 2023-01-31 2023-03-31 2023-04-01 2023-08-31 2024-01-01
    2024-02-29 2024-07-01 2024-10-01 2024-12-31 2025-01-01 2025-01-02 2025-03-31 2025-04-01
    2025-07-01 2026-01-01 2026-01-02 2026-03-01 2026-03-31 2026-04-01""".split()
]
RUN_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 23, 59, 59, 500000),
    datetime(2024, 9, 30, 12),
    datetime(2025, 2, 1, 0, 0, 1),
    datetime(2026, 6, 1, 8),
]


def format_csv_line(values: list, quote_all: bool = False) -> str:
    """Format values as a single RFC 4180 CSV line."""
    fields = [
        "" if value is None else str(value).replace("\n", " ") for value in values
    ]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set('",')
            else field
        )
        for field in fields
    )


def format_csv_lines(table: str, rows: Rows) -> list[str]:
    """Format a table's rows as CSV lines, starting with the header."""
    columns = RAW_SCHEMAS[table].names
    return [
        ",".join(columns),
        *[format_csv_line([row.get(name) for name in columns]) for row in rows],
    ]


def make_landing_rows(files: dict[str, list[str]]) -> Rows:
    """Build ``landing_lines`` rows for files named ``<table>/<anything>`` or ``<table>.csv``."""
    rows = []
    for file_name, lines in files.items():
        table = file_name.replace(".", "/").partition("/")[0]
        for line_no, text in enumerate(lines, start=1):
            lineage = {"table_name": table, "file_name": file_name, "line_no": line_no}
            rows.append({"line_id": len(rows) + 1, **lineage, "line_text": text})
    return rows


def make_clean_company(size: int = 12) -> dict[str, Rows]:
    """Build raw tables that pass every declared data quality test."""
    employee_ids = [f"E{i:02d}" for i in range(size)]
    hire_date = date(2023, 5, 2)
    record_date = date(2024, 3, 4)

    def make_employee_rows(table: str, *values: object) -> Rows:
        columns = RAW_SCHEMAS[table].names
        return [
            dict(zip(columns, (f"{table}-{emp_id}", emp_id, *values)))
            for emp_id in employee_ids
        ]

    def make_single_row(table: str, *values: object) -> Rows:
        return [dict(zip(RAW_SCHEMAS[table].names, values))]

    assignment = {
        "job_id": "J1",
        "dept_id": "D1",
        "location_id": "L1",
        "hire_date": hire_date,
    }
    attributes = {
        "birth_date": date(1990, 1, 1),
        "age_at_hire": 33,
        "gender": "F",
        "perf_tier": 3,
    }
    return {
        "departments": make_single_row("departments", "D1", "Sales"),
        "jobs": make_single_row(
            "jobs", "J1", "Seller", "IC1", "Selling", False, "STANDARD", 50_000
        ),
        "locations": make_single_row("locations", "L1", "Dock", "OFFICE", "North"),
        "employees": [
            {"employee_id": emp_id, "compa_ratio": 1.0, **assignment, **attributes}
            for emp_id in employee_ids
        ],
        "workforce_events": make_employee_rows(
            "workforce_events", hire_date, "hire", False
        ),
        "compensation": make_employee_rows(
            "compensation", hire_date, 50_000.0, "USD", "B1", 1.0
        ),
        "performance_ratings": make_employee_rows(
            "performance_ratings", record_date, "MID", 3, "MID"
        ),
        "survey_responses": make_employee_rows(
            "survey_responses", record_date, 9, "PROMOTER", 4.0, 4.0
        ),
        "succession_plan": make_employee_rows("succession_plan", 1, False),
    }


class _MessyCompanyGenerator:
    """Samples rows from small pools of problematic values so that ties and edge cases are common."""

    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.people = [f"E{i:03d}" for i in range(size - 3)] + ["", "É", "😀"]

    def one_of(self, *values: object) -> object:
        return self.random.choice(values)

    def day(self) -> date | None:
        random_date = date(2021, 6, 1) + timedelta(self.random.randrange(1800))
        return self.random.choices(
            [None, self.one_of(*BOUNDARY_DATES), random_date], [1, 7, 7]
        )[0]

    def someone(self) -> str:
        """Sample an employee ID: a hot key a third of the time, occasionally an orphan key."""
        orphan_id = self.one_of("e001", "E001 ", "X1", "X2", "X3", "X4", "￮", "𝔛")
        candidates = [self.people[1], self.one_of(*self.people), orphan_id]
        return self.random.choices(candidates, [5, 9, 1])[0]

    def ratio(self) -> float | None:
        return self.one_of(
            None, -0.0, 0.7, 0.77, 0.98, 1.05, 1.33, 1.4, 9.5, self.random.gauss(1, 0.1)
        )

    def score(self) -> float | None:
        return self.one_of(None, 0.5, 1.0, 2.25, 3.5, 5.0, 7.0)

    def flag(self) -> bool | None:
        return self.one_of(True, False, None)

    def place(self) -> dict:
        return {
            "job_id": self.one_of(
                "J0", "J1", "J2", "J3", "J4", "J5", "J6", "J7", "j1", None
            ),
            "dept_id": self.one_of("D1", "D1", "D2", "D2", "D3", "D1 ", None),
            "location_id": self.one_of("L1", "L1", "L2", "L2", "L9", None),
            "manager_id": self.random.choices([None, self.someone()], [1, 12])[0],
        }

    def employee(self, employee_id: str) -> dict:
        return {
            "employee_id": employee_id,
            "first_name": self.one_of(*EDGE_CASE_NAMES),
            "last_name": self.one_of(*EDGE_CASE_NAMES),
            "email": self.one_of("shared@example.test", None),
            "birth_date": self.one_of(
                date(1900, 1, 1), date(1984, 2, 29), date(2006, 7, 2)
            ),
            "age_at_hire": self.one_of(17, 18, 30, 40, 50, 70, 71),
            "hire_date": self.day(),
            "gender": self.one_of("F", "F", "F", "M", "M", "M", "NB", "f", None),
            "perf_tier": self.one_of(
                *schemas.RATING_SCALE, *schemas.RATING_SCALE, 0, 9, None
            ),
            "compa_ratio": self.ratio(),
            "exit_date": self.one_of(None, self.day()),
            "exit_type": self.one_of(
                None, None, "term_voluntary", *schemas.EXIT_TYPES, "hire"
            ),
            **self.place(),
        }

    def feed(self, table: str, rows_per_employee: int, make_values: object) -> Rows:
        """Generate a table's rows, with duplicates and shuffled except for ``succession_plan``."""
        columns = RAW_SCHEMAS[table].names
        rows = [
            dict(zip(columns, (f"R{i}", self.someone(), *make_values()), strict=True))
            for i in range(rows_per_employee * len(self.people))
        ]
        return self.resend(rows) if table != "succession_plan" else rows

    def resend(self, rows: Rows) -> Rows:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.random.sample(rows, len(rows))

    def extracts(self, employees: Rows) -> Rows:
        rows = []
        columns = schemas.INPUT_SCHEMAS["roster_extracts"].names
        for employee in [*employees[5:], self.employee("X1")]:
            versions = [employee, employee | dict([self.one_of(*self.place().items())])]
            versions.append(employee | self.place())
            for run_time in self.random.sample(
                RUN_TIMES, self.random.randint(1, len(RUN_TIMES))
            ):
                snapshot = dict(
                    self.one_of(*versions),
                    extracted_at=run_time,
                    last_name=self.one_of("A", "B"),
                )
                rows.append({name: snapshot[name] for name in columns})
        return self.resend(rows)

    def damage(self, table: str, row: dict) -> str:
        values = [row.get(name) for name in RAW_SCHEMAS[table].names]
        if self.random.random() < 0.25:
            values[self.random.randrange(len(values))] = self.one_of(
                *EDGE_CASE_NUMBERS, *MALFORMED_DATES
            )
        line = format_csv_line(values, quote_all=self.random.random() < 0.2)
        malformed_lines = [
            "",
            " ",
            line + ",",
            line.rpartition(",")[0],
            '"' + line,
            'a"b' + line,
            '"a"b' + line,
        ]
        return self.random.choices([line, self.one_of(*malformed_lines)], [9, 1])[0]

    def delivery(self, tables: dict[str, Rows]) -> Rows:
        files = {"notes/0.csv": ["Note.Id,due_date", "1,soon", "2,2024-01-01"]}
        for table in RAW_SCHEMAS:
            header, *lines = format_csv_lines(table, tables[table])
            if table in ("employees", "workforce_events", "compensation"):
                reassigned_rows = [
                    row | self.place()
                    for row in tables[table][:9]
                    if table == "employees"
                ]
                lines = [
                    self.damage(table, row) for row in tables[table] + reassigned_rows
                ]
            midpoint = len(lines) // 2
            files[f"{table}/0.csv"] = [header, *lines[:midpoint]]
            files[f"{table}/1.csv"] = [
                format_csv_line(header.upper().split(","), True),
                *lines[midpoint:],
            ]
        return make_landing_rows(files)


def make_messy_company(seed: int, size: int = 150) -> dict[str, Rows]:
    """Build all input tables, covering the edge cases that the declared schemas allow."""
    generator = _MessyCompanyGenerator(seed, size)
    one_of = generator.one_of
    random_date = generator.day
    employees = [generator.employee(emp_id) for emp_id in generator.people]
    for employee_index, manager_index in (
        (2, 2),
        (3, 4),
        (4, 5),
        (5, 6),
        (6, 3),
        (7, 4),
    ):
        employees[employee_index]["manager_id"] = generator.people[manager_index]
    event_types = [
        *schemas.EVENT_TYPES,
        *schemas.EXIT_TYPES * 2,
        "hire",
        "HIRE",
        "hire ",
        None,
    ]
    tables = {
        "departments": [
            {"dept_id": f"D{i}", "dept_name": name}
            for i, name in enumerate(["Unstaffed", "Same", "Same", None])
        ],
        "locations": [
            {
                "location_id": "L1",
                "location_name": 'Dock, "North"',
                "location_type": "OFFICE",
            },
            {"location_id": "L2", "region": "South"},
        ],
        "jobs": [
            {
                "job_id": f"J{i}",
                "job_level": level,
                "job_family": one_of("Craft", "Trade", None),
                "is_critical_role": generator.flag(),
                "band_midpoint": one_of(0, None, 61_300, 61_300, 90_700),
            }
            for i, level in enumerate(
                [*schemas.JOB_LEVELS[:4], "IC1", "VP+", "Intern", None]
            )
        ],
        "employees": employees,
        "workforce_events": generator.feed(
            "workforce_events",
            4,
            lambda: (random_date(), one_of(*event_types), generator.flag()),
        ),
        "compensation": generator.feed(
            "compensation",
            6,
            lambda: (
                random_date(),
                one_of(None, 0.0, -1.0, *[generator.random.uniform(4e4, 9e4)] * 9),
                one_of(*["USD"] * 9, "usd", "EUR", None),
                one_of("B1", "B2", None),
                generator.ratio(),
            ),
        ),
        "performance_ratings": generator.feed(
            "performance_ratings",
            15,
            lambda: (
                random_date(),
                one_of(*schemas.REVIEW_CYCLES * 4, "mid", None),
                one_of(*schemas.RATING_SCALE * 2, -1, 6, None),
                one_of(*schemas.POTENTIAL_FLAGS * 3, "TOP", None),
            ),
        ),
        "survey_responses": generator.feed(
            "survey_responses",
            20,
            lambda: (
                random_date(),
                one_of(*schemas.ENPS_SCALE, -1, 11, None),
                one_of(*schemas.RESPONSE_CATEGORIES * 3, "promoter", None),
                generator.score(),
                generator.score(),
            ),
        ),
        "succession_plan": generator.feed(
            "succession_plan",
            2,
            lambda: (one_of(None, -1, 0, 0, 1, 40), generator.flag()),
        ),
    }
    stale_overrides = [
        {},
        {},
        {"birth_date": None},
        {"perf_tier": 2},
        {"exit_date": None},
        {"compa_ratio": 0.9805},
    ]
    return tables | {
        "roster_extracts": generator.extracts(employees),
        "mirror_employees": [
            row | one_of(*stale_overrides)
            for row in [*employees[9:], generator.employee("X1")]
        ],
        "landing_lines": generator.delivery(tables),
    }
