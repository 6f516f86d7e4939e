"""Load raw payroll files into typed tables, quarantining rows that fail the checks.

A row is bad when its first column is null, when a column that must be filled
is null, or when a reference column (PayBatchID, EmployeeID, OrgStructureID,
GLAccountID, AccountID) names a key its table does not have.  Good rows go
to ``<out>/tables/<name>``; bad rows go to ``<out>/quarantine/<name>`` with the
reasons.  Repeated rows are loaded as they are and only counted.  The job
never writes over an existing table folder: load into a new ``out``.

Reference checks are left anti-joins against the distinct keys of the
referenced table, by the join that Spark chooses for their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payspan.sources.tables import FILLED, SCHEMAS, TABLE_NAMES, read_table

# Reference column -> (table, key column) it must match, for every table that has it.
REFERENCES = {
    "PayBatchID": ("pay_batch", "PayBatchID"),
    "EmployeeID": ("employee", "EmployeeId"),
    "OrgStructureID": ("org_structure", "OrgStructureID"),
    "GLAccountID": ("gl_account", "GLAccountID"),
    "AccountID": ("account_chart", "AccountID"),
}

SUMMARY_SCHEMA = "TableName string, RowsRead bigint, RowsLoaded bigint, RowsBad bigint, RepeatedRows bigint"


def _checked(raw: dict[str, DataFrame], name: str) -> DataFrame:
    """``name`` with a ``_reasons`` array column (empty for good rows)."""
    df = raw[name]
    first = df.columns[0]
    reasons: list[Column] = [F.when(F.col(first).isNull(), F.lit(f"null {first}"))]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in FILLED[name] if c != first]
    by_lower = {c.lower(): c for c in df.columns}
    for ref, (target, key) in REFERENCES.items():
        column = by_lower.get(ref.lower())
        if column is None or target == name:
            continue
        keys = raw[target].select(F.col(key).alias(f"_ref_{column}")).distinct().withColumn(
            f"_has_{column}", F.lit(True)
        )
        df = df.join(keys, df[column] == keys[f"_ref_{column}"], "left").drop(f"_ref_{column}")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(), F.lit(f"no {column}")))
    out = df.withColumn("_reasons", F.array_compact(F.array(*reasons)))
    return out.drop(*[c for c in out.columns if c.startswith("_has_")])


def _repeated_rows(rows: DataFrame) -> int:
    """How many of ``rows`` are equal to an earlier one."""
    # Equal rows share their first column, so only rows that repeat it are compared whole.  Those values are
    # found first: Spark then knows how few they are, and need not shuffle the table to join them.
    first = rows.columns[0]
    shared = rows.groupBy(F.col(first).alias("_id")).count().where("count > 1").select("_id").persist()
    try:
        if shared.count() == 0:
            return 0
        suspects = rows.join(shared, rows[first].eqNullSafe(shared["_id"]), "left_semi")
        return suspects.groupBy(*rows.columns).count().agg(F.sum(F.col("count") - 1)).first()[0]
    finally:
        shared.unpersist()


def load_payroll_tables(spark: SparkSession, source_root: str, out: str) -> DataFrame:
    """Load all twelve tables from ``source_root`` into ``out``; returns one summary row per table."""
    raw = {n: read_table(spark, source_root, n) for n in TABLE_NAMES}
    summaries = []
    for name in TABLE_NAMES:
        checked, is_bad = _checked(raw, name), F.size("_reasons") > 0
        # Rows are counted while the good ones are written; most tables then have no others to look for.
        seen = Observation()
        counted = checked.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(is_bad).alias("bad"))
        counted.where(~is_bad).drop("_reasons").write.mode("errorifexists").parquet(f"{out}/tables/{name}")
        read, bad = seen.get["read"], seen.get["bad"]
        quarantined = checked.where(is_bad) if bad else checked.limit(0)
        quarantined.withColumn("Reason", F.array_join("_reasons", "; ")).drop("_reasons").write.mode(
            "errorifexists"
        ).parquet(f"{out}/quarantine/{name}")
        summaries.append((name, read, read - bad, bad, _repeated_rows(raw[name])))
    return spark.createDataFrame(summaries, SUMMARY_SCHEMA)
