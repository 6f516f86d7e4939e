"""Report parameters.

Everything the yearly payroll report used to hard-code lives here, so a
department, org-set list or threshold can change without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Report labels of the three ranger departments the yearly report covers.
DEFAULT_DEPARTMENTS: tuple[str, ...] = (
    "2010 - Harbor Rangers",
    "2011 - Harbor Rangers/Ferry",
    "2013 - Harbor Rangers/Airfield",
)

# Posting org sets whose wage journal lines belong to the report.
REPORT_ORG_SETS: tuple[int, ...] = (102, 157, 158, 164, 176, 177, 494)

# Payroll type of wage lines in the journal (2 is employer tax, 3 benefits).
WAGE_PAYROLL_TYPE = 1

# HR department that holds the three ranger groups.
RANGER_HR_DEPARTMENT = 104

# Regular batches carry a yyyyMMdd number; anything at or below this is
# an off-cycle or hand-numbered batch.
REGULAR_BATCH_THRESHOLD = 19999999

# The legacy trailing-batch search stops at this day of January of Y+1.
LEGACY_JANUARY_CAP_DAY = 15

# The most recent complete payroll year; the default year of the jobs.
DEFAULT_REPORT_YEAR = 2024

# Years the back-fill jobs cover.
DEFAULT_REPORT_YEARS: tuple[int, ...] = (2022, 2023, 2024)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the yearly wage report.

    ``current_department`` restricts journal lines to employees whose *current*
    HR department is this one.  The legacy listing always did that (and so
    missed employees who moved); the corrected report leaves it off.
    """

    departments: tuple[str, ...] = DEFAULT_DEPARTMENTS
    org_sets: tuple[int, ...] = REPORT_ORG_SETS
    payroll_type: int = WAGE_PAYROLL_TYPE
    current_department: int | None = None
    batch_threshold: int = REGULAR_BATCH_THRESHOLD
    january_cap_day: int = LEGACY_JANUARY_CAP_DAY

    def with_departments(self, departments) -> "ReportConfig":
        return replace(self, departments=tuple(departments))


LEGACY_CONFIG = ReportConfig(current_department=RANGER_HR_DEPARTMENT)

# Org group codes of the three ranger groups (HR department 104).
RANGER_GROUP_CODES: tuple[str, ...] = ("2010", "2011", "2013")
