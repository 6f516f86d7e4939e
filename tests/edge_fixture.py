"""A hand-written payroll of year 2020 that pins every boundary rule.

All rows are made up for the tests.  Batches: 1 crosses the year start, 2 is
whole, 3 crosses the year end, 4 starts exactly on 1 January, 5 ends exactly
on 1 January, 6 is whole but paid next year, 7 has an irregular number, 8 has
the previous pay year, 9 sits on the legacy January cap with no day in 2020,
10 ends past the cap.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from payspan.sources.tables import SCHEMAS, PayrollTables

YEAR = 2020
DEPARTMENTS = ("10 - Field",)


def d(y, m, day, h=0, mi=0):
    return dt.datetime(y, m, day, h, mi)


BATCHES = [
    (1, 20200110, 2020, d(2019, 12, 23), d(2020, 1, 5), d(2020, 1, 10), "BIWEEKLY"),
    (2, 20200124, 2020, d(2020, 1, 6), d(2020, 1, 19), d(2020, 1, 24), "BIWEEKLY"),
    (3, 20210108, 2021, d(2020, 12, 21), d(2021, 1, 3), d(2021, 1, 8), "BIWEEKLY"),
    (4, 20200117, 2020, d(2020, 1, 1), d(2020, 1, 14), d(2020, 1, 17), "BIWEEKLY"),
    (5, 20210106, 2021, d(2020, 12, 19), d(2021, 1, 1), d(2021, 1, 6), "BIWEEKLY"),
    (6, 20210104, 2021, d(2020, 12, 18), d(2020, 12, 31), d(2021, 1, 4), "BIWEEKLY"),
    (7, 19999999, 2020, d(2020, 1, 2), d(2020, 1, 3), d(2020, 1, 6), "OFFCYCLE"),
    (8, 20200109, 2019, d(2019, 12, 22), d(2020, 1, 4), d(2020, 1, 9), "BIWEEKLY"),
    (9, 20210120, 2021, d(2021, 1, 2), d(2021, 1, 15), d(2021, 1, 20), "BIWEEKLY"),
    (10, 20210121, 2021, d(2020, 12, 17), d(2021, 1, 16), d(2021, 1, 21), "BIWEEKLY"),
]

# (Id, EmployeeID, PayBatchID, WorkDate, HoursWorked, TransactionAmount, VoidedFlag, OrgStructureID)
ENTRIES = [
    (1, 1, 1, d(2019, 12, 31), "8.00", "200.00", False, 1),
    (2, 1, 1, d(2020, 1, 2), "3.50", "100.75", False, 1),
    (3, 1, 1, d(2020, 1, 2), "4.50", "100.75", False, 1),
    (4, 1, 1, d(2020, 1, 3), "8.00", "999.00", True, 1),
    (5, 1, 2, d(2020, 1, 7), "8.00", "300.60", False, 1),
    (6, 1, 3, d(2020, 12, 31), "8.00", "210.00", False, 1),
    (7, 1, 3, d(2020, 12, 31, 9), "2.00", "50.00", False, 1),
    (8, 1, 3, d(2021, 1, 1), "8.00", "220.00", False, 1),
    (9, 2, 2, d(2020, 1, 8), "8.00", "400.00", False, 1),
    (10, 2, 7, d(2020, 1, 2), "1.00", "25.00", False, 1),
    (11, 1, 6, d(2020, 12, 18), "8.00", "500.00", False, 1),
    (12, 1, 1, d(2020, 1, 4), "8.00", "70.00", False, 2),
    (13, 1, 4, d(2020, 1, 10), "8.00", "600.00", False, 1),
]

# (EmployeeID, PayBatchID, OrgSetID, PayrollTypeID, TransactionAmount)
JOURNAL = [
    (1, 2, 102, 1, "300.60"),
    (1, 2, 102, 2, "45.00"),
    (1, 2, 999, 1, "10.00"),
    (2, 2, 102, 1, "400.00"),
    (1, 6, 102, 1, "500.00"),
    (1, 4, 102, 1, "600.00"),
]


def money(value):
    return None if value is None else Decimal(value)


def calendar_rows(start=d(2019, 12, 1), end=d(2021, 1, 31), missing=()):
    rows, day = [], start
    while day <= end:
        if day not in missing:
            rows.append((day, day.weekday() < 5))
        day += dt.timedelta(days=1)
    return rows


def frames(spark, batches=None, entries=None, journal=None, names=None, calendar=None, **overrides):
    """The fixture as DataFrames; any table can be replaced by rows of its own."""
    batches = BATCHES if batches is None else batches
    entries = ENTRIES if entries is None else entries
    journal = JOURNAL if journal is None else journal
    rows = {
        "pay_batch": batches,
        "utility_calendar": calendar_rows() if calendar is None else calendar,
        "org_group": [(1, "10", "Field", True), (2, "20", "Office", True)],
        "org_structure": [(1, "Field unit", 1, 102), (2, "Office unit", 2, 102)],
        "gl_account": [(1, 1, "100", "20", "100.20.5100", "Wages")],
        "account_chart": [(1, "5100", "Wages")],
        "employee": [(1, 1001, d(2010, 1, 1), None), (2, 1002, d(2010, 1, 1), None)],
        "employee_info": [(1, 1001, "Doe, Al", 104, "Active"), (2, 1002, "Roe, Bo", 105, "Active")],
        "employee_name": [(1, "Doe", "Al", None), (2, "Roe", "Bo", "C")] if names is None else names,
        "payroll_hours": [
            (i, e, b, o, w, money(h), v, w, None) for (i, e, b, w, h, _a, v, o) in entries
        ],
        "earning_detail": [
            (i, i, e, b, 0, 1, "REG", money(a)) for (i, e, b, _w, _h, a, _v, _o) in entries
        ],
        "payroll_journal": [
            (n + 1, e, b, 1, s, t, money(a), d(2021, 1, 1)) for n, (e, b, s, t, a) in enumerate(journal)
        ],
    }
    rows.update(overrides)
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def tables(spark, **kwargs) -> PayrollTables:
    return PayrollTables.of(frames(spark, **kwargs))
