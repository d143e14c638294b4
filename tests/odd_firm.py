"""Generate a small synthetic firm with the edge cases that its declared constraints allow.

Values are sampled from short lists, so ties, duplicates and conflicts are common. The data is
skewed: one employee ID accounts for a third of all rows. Names and corrupted text are synthetic.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from crewledger import tables
from tests.builders import NOON, catalog, write_database

DEPARTMENTS = {-3: "Sales", 4: "sales", 9: "", 12: "Fleet\t", 13: 'Ünits, "Spare"'}
TITLES = {
    -2: "Clerk",
    0: "clerk",
    5: "Courier",
    6: "Web Developer",
    8: "Péon 😀",
    11: "Unheld",
}
OFFICES = {1: "Quay", 2: "Quay ", 7: "Mill"}
LEVELS = {1: "Doctorate", 3: "No College", 4: "Trade"}

NAMES = [
    "Orvella Quindemar",
    "orvella  QUINDEMAR",
    "Ab (50%)",
    "A_b",
    "A\\b",
    "Zoé O'Vrin",
    "Zoé O'Vrin",
    "岚😀",
    "～ tilde",
    "Two\nLines",
    " ",
]
PATTERNS = [
    "",
    "%",
    "_",
    "__",
    "___%",
    "%quindemar%",
    "ORVELLA QUINDEMAR",
    "\\Orvella Quindemar",
    "%(50\\%)",
    "a\\_b",
    "a_b",
    "a\\\\b",
    "a\\",
    "%\\\\",
    "%o'vr%",
    "zo_ %",
    "岚_",
    "%😀",
    "two_lines",
    "person 1_",
    "p%n%7",
    "[a-z]%",
    ".*",
    "nobody",
]
DAYS = [
    date(2016, 2, 29),
    date(2017, 12, 31),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 1, 31),
    date(2020, 2, 1),
    date(2020, 6, 29),
    date(2020, 6, 30),
    date(2020, 7, 1),
    date(2020, 7, 2),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
DATE_CELLS = [
    "\t2020-02-29 ",
    "2019-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2020-1-01",
    "2020-01-01\n",
    "2020-01-01T00",
    "٢٠٢٠-01-01",
    "44990",
    " ",
    "",
]
SALARY_CELLS = [
    "+007",
    "\t-5 ",
    "0" * 30 + "1",
    "99999999",
    "100000000",
    "-2147483648",
    "2147483648",
    "1.0",
    "1e3",
    "1 0",
    "５",
    "+",
    "\t",
    "",
]
TEXT_CELLS = [
    'a,"b"\\',
    "x\r\ny",
    "x\ry",
    "😀" * 2,
    "ab" + " " * 200,
    "x" * 51,
    "x" * 101,
    " ",
    "",
]


def write_edge_case_firm(data_dir: Path, seed: int = 0) -> str:
    """Write all of the firm's tables. The output is deterministic for a given seed."""
    generator = _RandomDataGenerator(seed)
    return write_database(
        data_dir,
        department=[
            {"dept_id": key, "dept_nm": name} for key, name in DEPARTMENTS.items()
        ],
        job_title=[{"title_id": key, "title_nm": name} for key, name in TITLES.items()],
        office_location=[
            {
                "location_id": key,
                "location_nm": name,
                "city": "Minneapolis",
                "state": "XB",
            }
            for key, name in OFFICES.items()
        ],
        education_level=[
            {"edu_id": key, "edu_level": name} for key, name in LEVELS.items()
        ],
        employee=[generator.employee(number) for number in range(60)],
        employee_job_history=[
            generator.period(key) for key in generator.sample(range(-50, 900), 220)
        ],
        hr_staging=generator.with_copies(
            [generator.staged_row() for _ in range(260)] + [{}]
        ),
        hr_sheet=[generator.sheet_line(line_id) for line_id in range(220)],
        hr_change=generator.with_copies(
            [generator.change(key) for key in range(-20, 260)]
        ),
        catalog_column=_build_catalog(),
        grant_log=[
            generator.grant(seq) for seq in generator.sample(range(-30, 600), 320)
        ],
        access_request=generator.with_copies(
            [generator.request(key) for key in range(320)]
        ),
    )


def _build_catalog() -> list[dict]:
    view_columns = [
        ("vw_excel_replica", "SALARY"),
        ("vw_excel_replica", "EDUCATION LEVEL"),
        ("vw_excel_replica", "emp_id"),
        ("vw_employee_full", "salary"),
    ]
    return catalog(tables.DEPARTMENT, tables.HISTORY) + [
        {"table_name": table, "column_name": column, "ordinal_position": 1}
        for table, column in view_columns
    ]


class _RandomDataGenerator(random.Random):
    def maybe(self, values, null_probability: float = 0.04):
        return None if self.random() < null_probability else self.choice(list(values))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 6) + [self.choice(rows)] * 40
        self.shuffle(rows)
        return rows

    def emp_id(self) -> str:
        if self.random() < 0.05:
            return self.choice(["", "e0000001", "E000001 "])
        return f"E{0 if self.random() < 0.33 else self.randrange(70):07d}"

    def name(self) -> str:
        return (
            self.choice(NAMES)
            if self.random() < 0.25
            else f"Person {self.randrange(60)}"
        )

    def padded(self, values) -> str | None:
        text = self.maybe(values)
        return text and self.choice(["", "", "", " "]) + text + self.choice(
            ["", "", "", "  "]
        )

    def instant(self):
        return NOON + timedelta(
            hours=self.randrange(-14, 14), microseconds=self.choice([0, -1])
        )

    def salary(self) -> Decimal:
        return Decimal(
            self.choice(["0", "-10.50", "0.01", "100", "100", "100.50", "99999999.99"])
        )

    def employee(self, number: int) -> dict:
        manager_name = f"Person {max(number - self.choice([1, 1, 2]), 0)}"
        return {
            "emp_id": f"E{number:07d}",
            "emp_nm": self.choice(NAMES) if self.random() < 0.3 else f"Person {number}",
            "email": self.choice(
                [f"m{self.randrange(70)}@x", f"M {self.randrange(70)}@X", " "]
            ),
            "hire_dt": self.choice(DAYS[:4]),
            "dept_id": self.choice([*DEPARTMENTS, -3, 99]) if number else -3,
            "manager_nm": self.maybe([manager_name, manager_name, self.name()]),
            "location_id": self.choice([*OFFICES, 1, 1, 99]) if number else 1,
            "address": self.maybe(["1 Quay Road", ""], 0.3),
            "city": self.maybe(["Minneapolis", "Eshusk"], 0.3),
            "state": self.maybe(["XB"], 0.3),
            "edu_id": self.maybe([*LEVELS, 99], 0.3),
        }

    def period(self, key: int) -> dict:
        start, end = sorted(self.choices(DAYS, k=2), reverse=self.random() < 0.1)
        return {
            "history_id": key,
            "emp_id": self.emp_id(),
            "title_id": self.choice([-2, -2, 0, 5, 99]),
            "salary": (
                self.salary() if self.random() < 0.6 else Decimal(self.randrange(500))
            ),
            "start_dt": start,
            "end_dt": self.maybe([end, end, start, start, date(2099, 12, 31)], 0.3),
        }

    def staged_row(self) -> dict:
        return {
            "emp_id": self.maybe([self.emp_id()]),
            "emp_nm": self.padded([self.name()]),
            "email": self.padded(["a@x", "b@x", "\tc@x"]),
            "hire_dt": self.maybe(DAYS[:4]),
            "job_title": self.padded(
                [*TITLES.values(), "Clerk", "Clerc", "C", "Curier\t"]
            ),
            "salary": self.maybe(
                [100] * 12 + [0, -1, 99_999_999, 100_000_000, -(2**31)]
            ),
            "department_nm": self.padded(
                [*DEPARTMENTS.values(), "Sales", "SALES", "😀", "～"]
            ),
            "manager": self.padded(["#N/A", "#n/a", "None", "Person 1"]),
            "start_dt": self.maybe(DAYS),
            "end_dt": self.maybe(
                [*DAYS[-2:], date(2099, 12, 31), date(2100, 1, 1)], 0.2
            ),
            "location": self.padded([*OFFICES.values(), "Quay", "Annex"]),
            "address": self.padded(["1 Quay Road", ""]),
            "city": self.padded(["Minnapolis", "Minneapolis", "minnapolis", "Eshusk"]),
            "state": self.maybe(["XB", "X ", "QF"]),
            "education_lvl": self.padded(
                [*LEVELS.values(), "Some College", "doctorate", ""]
            ),
        }

    def sheet_line(self, line_id: int) -> dict:
        row = self.staged_row()
        cells = {
            name: None if value is None else str(value) for name, value in row.items()
        }
        if self.random() < 0.6:
            field = self.choice(
                tables.STAGING.fields + tables.STAGING.fields[3:6:2] * 3
            )
            edge_cases_by_type = {
                "date": DATE_CELLS,
                "int": SALARY_CELLS,
                "string": TEXT_CELLS,
            }
            cells[field.name] = self.choice(edge_cases_by_type[field.type])
        return {
            "line_id": line_id,
            "batch_id": self.randrange(-2, 40),
            "received_at": NOON,
        } | cells

    def change(self, key: int) -> dict:
        titles = [*TITLES.values(), "", "t" * 100 + " ", "t" * 101, *"ABCDEFGHIJKLMN"]
        actions = ["TRANSFER", "NEW_POSITION", "END_EMPLOYMENT", "transfer"]
        return {
            "change_id": key,
            "statement_id": self.choice([key, key // 12, 7]),
            "changed_at": self.instant(),
            "changed_by": self.maybe(["u1", "U1"], 0.2),
            "action": self.choice(
                [*actions, "ADD_TITLE", "RENAME_TITLE", "DROP_TITLE"]
            ),
            "emp_id": self.maybe([self.emp_id()]),
            "effective_dt": self.maybe(
                [*DAYS[-4:], date(2025, 3, 1), date(2025, 4, 1)], 0.1
            ),
            "title_id": self.maybe([*TITLES, 99]),
            "salary": self.maybe([self.salary()]),
            "dept_id": self.maybe([*DEPARTMENTS, 99], 0.3),
            "location_id": self.maybe([*OFFICES, 99], 0.5),
            "manager_nm": self.maybe([" #N/A", ""], 0.5),
            "title_nm": self.maybe(titles),
            "new_title_nm": self.maybe(titles),
        }

    def target(self) -> dict:
        entry = self.choice(_build_catalog())
        return {
            "table_name": self.maybe([entry["table_name"]] * 9 + ["payroll"]),
            "column_name": self.choice([entry["column_name"]] * 9 + ["Salary"]),
            "privilege_type": self.choice(
                ["SELECT"] * 7 + ["UPDATE", "DELETE", "REFERENCES"]
            ),
        }

    def grant(self, seq: int) -> dict:
        entry = {
            "seq": seq,
            "logged_at": self.instant(),
            "action": self.choice(["GRANT"] * 6 + ["REVOKE"] * 3 + ["grant"]),
        }
        teams = [f"team{number}" for number in range(25)]
        if self.random() < 0.25:
            role = self.maybe([*teams, "NoMgr", "hr_staff"])
            membership = {"privilege_type": "MEMBER", "role_name": role}
            return (
                entry
                | membership
                | {"grantee": self.choice([*teams, "u1", "u2", "hr_staff"])}
            )
        entry |= self.target() | {
            "grantee": self.choice(["NoMgr", "NoMgr", "nomgr", "hr_staff"])
        }
        return entry | ({"column_name": None} if self.random() < 0.25 else {})

    def request(self, key: int) -> dict:
        target = self.target()
        return target | {
            "request_id": key,
            "requested_at": self.instant(),
            "grantee": self.maybe(["NoMgr", "NoMgr", "nomgr", "hr_staff", "u1"]),
            "column_name": self.maybe([target["column_name"], "*"]),
            "privilege_type": self.maybe([target["privilege_type"]]),
            "name_pattern": self.maybe(PATTERNS, 0.5),
        }
