"""Approximate jobs stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import bisect
import os

import pytest

from oracle import duck
from payspan.plans import jobs

DEPARTMENTS = """
    SELECT os.OrgStructureID, coalesce(og.OrgGroupCode, '') || ' - ' || coalesce(og.OrgGroupCodeDesc, '') AS Department
    FROM org_structure os JOIN org_group og ON og.OrgGroupID = os.Level1ID
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_employees_within_five_percent(spark, root):
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(root).execute(f"""
            SELECT d.Department, CAST(date_trunc('month', h.WorkDate) AS TIMESTAMP), count(DISTINCT h.EmployeeID)
            FROM payroll_hours h JOIN ({DEPARTMENTS}) d USING (OrgStructureID)
            WHERE h.VoidedFlag = false AND h.WorkDate IS NOT NULL GROUP BY 1, 2
        """).fetchall()
    }
    approx = {(r["Department"], r["Month"]): r["Employees"]
              for r in jobs.approx_distinct_employees_by_month(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_daily_hours_quantiles_within_one_percent_of_rank(spark, root):
    days = duck(root).execute(f"""
        SELECT d.Department, year(h.WorkDate) AS y, sum(h.HoursWorked) AS hours
        FROM (SELECT DISTINCT * FROM payroll_hours) h JOIN ({DEPARTMENTS}) d USING (OrgStructureID)
        WHERE h.VoidedFlag = false AND h.WorkDate IS NOT NULL
        GROUP BY d.Department, h.EmployeeID, CAST(h.WorkDate AS DATE), year(h.WorkDate)
    """).fetchall()
    groups: dict = {}
    for dept, year, hours in days:
        groups.setdefault((dept, year), []).append(float(hours) if hours is not None else None)
    rows = jobs.approx_daily_hours_quantiles(spark, root).collect()
    assert {(r["Department"], r["WorkYear"]) for r in rows} == set(groups)
    for r in rows:
        values = sorted(v for v in groups[(r["Department"], r["WorkYear"])] if v is not None)
        n = len(groups[(r["Department"], r["WorkYear"])])
        assert r["Days"] == n
        for q, got in ((0.5, r["P50"]), (0.95, r["P95"])):
            lo = bisect.bisect_left(values, float(got))
            hi = bisect.bisect_right(values, float(got))
            target = q * len(values)
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack
