"""Written outputs: CSV round trip, year partitions, upsert and load."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import edge_fixture as fx
from oracle import multiset
from payspan.__main__ import main
from payspan.config import ReportConfig
from payspan.operators import report
from payspan.plans import jobs
from payspan.plans.stored_report import read_stored_report, store_year, upsert_report_years
from payspan.sources.sinks import read_report_csv, write_by_year, write_report_csv

CONFIG = ReportConfig(departments=fx.DEPARTMENTS)
REPORT_SCHEMA = "Account string, EmployeeNumber bigint, EmployeeName string, Wages decimal(18,2), PayPeriod string"


def test_csv_round_trip_keeps_trailing_spaces(spark, scratch):
    t = fx.tables(spark)
    rows = report.annual_wage_report(t, fx.YEAR, CONFIG)
    path = write_report_csv(rows, f"{scratch}/report")
    back = read_report_csv(spark, path, REPORT_SCHEMA)
    assert multiset(back.collect()) == multiset(rows.collect())
    assert any(r["EmployeeName"].endswith(" ") for r in back.collect())


def test_year_partitions_replace_only_their_year(spark, scratch):
    t = fx.tables(spark)
    path = f"{scratch}/years"
    write_by_year(report.multi_year_wage_report(t, [2019, 2020, 2021], CONFIG), path)
    before = spark.read.parquet(path).where(F.col("ReportYear") != 2020).collect()
    write_by_year(report.multi_year_wage_report(t, [2020], CONFIG), path)
    after = spark.read.parquet(path)
    assert multiset(after.where(F.col("ReportYear") != 2020).collect()) == multiset(before)
    assert after.where(F.col("ReportYear") == 2020).count() == 6


def test_upsert_reruns_are_idempotent_and_replace_a_year(spark, scratch):
    path = f"{scratch}/stored"
    first = upsert_report_years(spark, fx.tables(spark), path, [2020, 2021, 2020], CONFIG)
    once = multiset(first.collect())
    again = upsert_report_years(spark, fx.tables(spark), path, [2020], CONFIG)
    assert multiset(again.collect()) == once
    # A rerun of 2020 after the journal lost a line replaces 2020's rows only.
    fewer = fx.tables(spark, journal=[j for j in fx.JOURNAL if j[4] != "600.00"])
    changed = upsert_report_years(spark, fewer, path, [2020], CONFIG)
    wages = changed.where(F.col("ReportYear") == 2020).agg(F.sum("Wages")).collect()[0][0]
    assert wages == Decimal("2262.10") - Decimal("600.00")


def test_failed_rerun_leaves_the_stored_year(spark, scratch):
    path = f"{scratch}/stored"
    stored = multiset(upsert_report_years(spark, fx.tables(spark), path, [2020], CONFIG).collect())
    rows = read_stored_report(spark, path)
    broken = rows.withColumn("Wages", F.when(F.col("Wages") > 0, F.raise_error(F.lit("stopped midway")).cast("decimal(18,2)")))
    with pytest.raises(Exception, match="stopped midway"):
        store_year(spark, broken, path, 2020)
    assert len(stored) and multiset(read_stored_report(spark.newSession(), path).collect()) == stored


def test_load_counts_and_quarantine(spark, data_dir, scratch):
    summary = {r["TableName"]: r for r in jobs.payroll_tables_load(spark, os.path.join(data_dir, "odd"), scratch).collect()}
    assert set(summary) >= {"pay_batch", "payroll_hours", "earning_detail"}
    for r in summary.values():
        assert r["RowsRead"] == r["RowsLoaded"] + r["RowsBad"]
    assert summary["pay_batch"]["RepeatedRows"] >= 1
    assert spark.read.parquet(f"{scratch}/tables/payroll_hours").count() == summary["payroll_hours"]["RowsLoaded"]


def test_command_line_report(spark, data_dir, scratch):
    out = f"{scratch}/cli"
    assert main(["report", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out, "--year", "2024"]) == 0
    written = read_report_csv(spark, out, REPORT_SCHEMA)
    expected = jobs.annual_wage_report(spark, os.path.join(data_dir, "sf0.001"), 2024)
    assert multiset(written.collect()) == multiset(expected.collect())


def test_load_quarantines_bad_rows(spark, scratch):
    from payspan.sources.load import load_payroll_tables

    # Made-up bad rows: an entry with a null id, an earning line on an unknown
    # GL account and a journal line of an unknown employee.
    entries = fx.ENTRIES + [(None, 1, 2, fx.d(2020, 1, 9), "1.00", "10.00", False, 1)]
    frames = fx.frames(spark, entries=entries, journal=fx.JOURNAL + [(77, 2, 102, 1, "5.00")])
    bad_line = spark.createDataFrame([(900, 5, 1, 2, 0, 42, "REG", fx.money("9.99"))], frames["earning_detail"].schema)
    frames["earning_detail"] = frames["earning_detail"].where(F.col("EarningDetailID").isNotNull()).unionByName(bad_line)
    source = f"{scratch}/raw"
    for name, df in frames.items():
        df.write.parquet(f"{source}/{name}.parquet")
    summary = {r["TableName"]: r for r in load_payroll_tables(spark, source, f"{scratch}/out").collect()}
    assert summary["payroll_hours"]["RowsBad"] == 1
    assert summary["earning_detail"]["RowsBad"] == 1
    assert summary["payroll_journal"]["RowsBad"] == 1
    assert summary["pay_batch"]["RowsBad"] == 0
    reasons = {r["Reason"] for r in spark.read.parquet(f"{scratch}/out/quarantine/earning_detail").collect()}
    assert reasons == {"no GLAccountID"}
    loaded = spark.read.parquet(f"{scratch}/out/tables/payroll_journal").count()
    assert loaded == summary["payroll_journal"]["RowsLoaded"] == len(fx.JOURNAL)


def test_load_counts_are_kept_and_not_taken_again(spark, scratch):
    """Made-up rows: copies without an id, two different rows of one id, and no account chart at all."""
    nameless = (None, 1, 2, fx.d(2020, 1, 9), "1.00", "10.00", False, 1)
    other = (1, *fx.ENTRIES[0][1:4], "7.00", *fx.ENTRIES[0][5:])
    frames = fx.frames(spark, entries=[*fx.ENTRIES, fx.ENTRIES[0], other, nameless, nameless, nameless], account_chart=[])
    for name, df in frames.items():
        df.write.parquet(f"{scratch}/raw/{name}.parquet")
    summary = jobs.payroll_tables_load(spark, f"{scratch}/raw", f"{scratch}/out")
    assert summary.inputFiles() == []
    counts = {name: tuple(rest) for name, *rest in summary.collect()}
    n = len(fx.ENTRIES)
    assert counts["payroll_hours"] == (n + 5, n + 2, 3, 3)
    assert counts["gl_account"] == (1, 0, 1, 0)
    assert counts["account_chart"] == (0, 0, 0, 0)
    for name, (_, loaded, bad, _) in counts.items():
        assert spark.read.parquet(f"{scratch}/out/tables/{name}").count() == loaded
        quarantined = spark.read.parquet(f"{scratch}/out/quarantine/{name}")
        assert quarantined.columns == [*frames[name].columns, "Reason"] and quarantined.count() == bad


def test_table_without_a_declared_column_is_refused(spark, scratch):
    from payspan.sources.tables import read_table

    spark.sql("SELECT 1L AS OrgGroupID, 'A' AS OrgGroupCode, true AS IsActive").write.parquet(f"{scratch}/org_group.parquet")
    with pytest.raises(ValueError, match="OrgGroupCodeDesc"):
        read_table(spark, scratch, "org_group")
