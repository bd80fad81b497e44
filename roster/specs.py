"""Table specifications: columns, keys, limits and references.

One ``TableSpec`` per stored table drives reading, checking and loading, so a
single code path serves department, job and employee.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text that the CSV reader turns into NULL, compared exactly (case matters).
# These are the default missing-value markers of the pandas CSV reader.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Bounds of a 32-bit integer column.
INT32_MIN = -2147483648
INT32_MAX = 2147483647


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    """A stored table: column order as in its CSV files and its constraints."""

    name: str
    columns: tuple[str, ...]
    key: str
    id_columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    # position of the table within one load call (parents first)
    load_order: int = 0

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c != self.key)

    @property
    def header(self) -> str:
        return ",".join(self.columns)


DEPARTMENT = TableSpec(
    name="department",
    columns=("department_id", "department"),
    key="department_id",
    id_columns=("department_id",),
    required=("department",),
    max_lengths={"department": 50},
    load_order=0,
)

JOB = TableSpec(
    name="job",
    columns=("job_id", "job"),
    key="job_id",
    id_columns=("job_id",),
    required=("job",),
    max_lengths={"job": 50},
    load_order=1,
)

EMPLOYEE = TableSpec(
    name="employee",
    columns=("employee_id", "name", "datetime", "department_id", "job_id"),
    key="employee_id",
    id_columns=("employee_id", "department_id", "job_id"),
    required=(),
    max_lengths={"name": 50, "datetime": 20},
    foreign_keys=(
        ForeignKey("department_id", "department", "department_id"),
        ForeignKey("job_id", "job", "job_id"),
    ),
    load_order=2,
)

SPECS = {s.name: s for s in (DEPARTMENT, JOB, EMPLOYEE)}
DIMENSIONS = (DEPARTMENT, JOB)

# Names of the historical export tables that feed each stored table.
HISTORICAL_SOURCES = {"department": "dept_hist", "job": "job_hist", "employee": "hire_hist"}
