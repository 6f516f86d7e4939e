"""The twelve payroll inputs and the stored report runs: declared schemas and a lazy bundle.

Every job reads its inputs through :class:`PayrollTables`, which opens a table
only when a job first asks for it and always applies the declared schema.  A column
of another type fails when it is read, and so does a table without a declared column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pay_batch": _schema(
        ("PayBatchID", T.LongType()), ("BatchNumber", T.LongType()), ("PayYear", T.IntegerType()),
        ("StartDate", _TS), ("EndDate", _TS), ("CheckDate", _TS), ("PayGroup", T.StringType()),
    ),
    "utility_calendar": _schema(("UTDate", _TS), ("IsWorkDay", T.BooleanType())),
    "org_group": _schema(
        ("OrgGroupID", T.LongType()), ("OrgGroupCode", T.StringType()),
        ("OrgGroupCodeDesc", T.StringType()), ("IsActive", T.BooleanType()),
    ),
    "org_structure": _schema(
        ("OrgStructureID", T.LongType()), ("OrgStructureName", T.StringType()),
        ("Level1ID", T.LongType()), ("OrgSetID", T.LongType()),
    ),
    "gl_account": _schema(
        ("GLAccountID", T.LongType()), ("AccountID", T.LongType()), ("Org1Code", T.StringType()),
        ("Org2Code", T.StringType()), ("GLAccountDelimiter", T.StringType()),
        ("GLAccountDescription", T.StringType()),
    ),
    "account_chart": _schema(
        ("AccountID", T.LongType()), ("AccountCode", T.StringType()),
        ("AccountDescription", T.StringType()),
    ),
    "employee": _schema(
        ("EmployeeId", T.LongType()), ("EmployeeNumber", T.LongType()),
        ("HireDate", _TS), ("TerminationDate", _TS),
    ),
    "employee_info": _schema(
        ("EmployeeId", T.LongType()), ("EmployeeNumber", T.LongType()),
        ("EmployeeName", T.StringType()), ("DepartmentId", T.LongType()),
        ("EmploymentStatus", T.StringType()),
    ),
    "employee_name": _schema(
        ("EmployeeId", T.LongType()), ("LastName", T.StringType()),
        ("FirstName", T.StringType()), ("MiddleName", T.StringType()),
    ),
    "payroll_hours": _schema(
        ("PayrollHoursID", T.LongType()), ("EmployeeID", T.LongType()), ("PayBatchID", T.LongType()),
        ("OrgStructureID", T.LongType()), ("WorkDate", _TS), ("HoursWorked", _MONEY),
        ("VoidedFlag", T.BooleanType()), ("EnteredAt", _TS), ("Comment", T.StringType()),
    ),
    "earning_detail": _schema(
        ("EarningDetailID", T.LongType()), ("PayrollID", T.LongType()), ("EmployeeID", T.LongType()),
        ("PayBatchID", T.LongType()), ("SeparateCheckID", T.IntegerType()),
        ("GLAccountID", T.LongType()), ("EarningCode", T.StringType()),
        ("TransactionAmount", _MONEY),
    ),
    "payroll_journal": _schema(
        ("PayrollJournalID", T.LongType()), ("EmployeeID", T.LongType()), ("PayBatchID", T.LongType()),
        ("GLAccountID", T.LongType()), ("OrgSetID", T.LongType()), ("PayrollTypeID", T.IntegerType()),
        ("TransactionAmount", _MONEY), ("PostedAt", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Runs of the yearly report that were sent, and the rows each of them held.
RUN_SCHEMAS: dict[str, T.StructType] = {
    "report_run": _schema(("RunID", T.LongType()), ("ReportYear", T.IntegerType()), ("RunAt", _TS)),
    "report_run_row": _schema(
        ("RunID", T.LongType()), ("Account", T.StringType()), ("EmployeeNumber", T.LongType()),
        ("EmployeeName", T.StringType()), ("Wages", _MONEY), ("PayPeriod", T.StringType()),
    ),
}

# Columns that must never be null, per table.
FILLED: dict[str, tuple[str, ...]] = {
    "pay_batch": ("PayBatchID", "BatchNumber", "PayYear", "StartDate", "EndDate", "PayGroup"),
    "utility_calendar": ("UTDate", "IsWorkDay"),
    "org_group": ("OrgGroupID", "OrgGroupCode", "OrgGroupCodeDesc", "IsActive"),
    "org_structure": ("OrgStructureID", "OrgStructureName", "OrgSetID"),
    "gl_account": ("GLAccountID", "AccountID", "Org1Code", "Org2Code", "GLAccountDescription"),
    "account_chart": ("AccountID", "AccountCode", "AccountDescription"),
    "employee": ("EmployeeId", "EmployeeNumber", "HireDate"),
    "employee_info": ("EmployeeId", "EmployeeNumber", "EmployeeName", "DepartmentId", "EmploymentStatus"),
    "employee_name": ("EmployeeId", "LastName"),
    "payroll_hours": ("PayrollHoursID", "EmployeeID", "PayBatchID", "OrgStructureID", "EnteredAt"),
    "earning_detail": ("EarningDetailID", "EmployeeID", "PayBatchID", "GLAccountID", "EarningCode"),
    "payroll_journal": (
        "PayrollJournalID", "EmployeeID", "PayBatchID", "GLAccountID", "OrgSetID",
        "PayrollTypeID", "TransactionAmount", "PostedAt",
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: Tables known to have all declared columns: path, time of the last change and length.
_complete: set[tuple[str, int, int]] = set()


def declared_schema(name: str) -> T.StructType:
    return SCHEMAS[name] if name in SCHEMAS else RUN_SCHEMAS[name]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema.

    Finding a table's own columns costs a Spark job, so it is done once for as
    long as the table doesn't change.
    """
    path, schema = table_path(root, name), declared_schema(name)
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file)
    version = (path, status.getModificationTime(), status.getLen())
    if version not in _complete:
        found = {c.lower() for c in spark.read.parquet(path).columns}
        missing = [c for c in schema.names if c.lower() not in found]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        _complete.add(version)
    return spark.read.schema(schema).parquet(path)


class PayrollTables:
    """The payroll inputs of one job, opened lazily on first use.

    Build it from a folder of parquet tables with :meth:`parquet`, or from
    ready DataFrames with :meth:`of` (tests, or tables from a catalog).
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> "PayrollTables":
        return cls(lambda name: read_table(spark, root, name))

    @classmethod
    def of(cls, frames: Mapping[str, DataFrame]) -> "PayrollTables":
        frames = dict(frames)

        def load(name: str) -> DataFrame:
            if name not in frames:
                raise KeyError(f"payroll table {name!r} was not supplied")
            return frames[name]

        return cls(load)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS and name not in RUN_SCHEMAS:
            raise KeyError(f"unknown payroll table {name!r}")
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def rows(self, name: str) -> int:
        """How many rows a table has, counted once; Parquet files hold this number in their footers."""
        if name not in self._sizes:
            self._sizes[name] = self.table(name).count()
        return self._sizes[name]

    def reopened(self) -> "PayrollTables":
        """The same tables, opened anew: with the files that have been added since."""
        return PayrollTables(self._loader)

    @property
    def pay_batch(self) -> DataFrame:
        return self.table("pay_batch")

    @property
    def utility_calendar(self) -> DataFrame:
        return self.table("utility_calendar")

    @property
    def org_group(self) -> DataFrame:
        return self.table("org_group")

    @property
    def org_structure(self) -> DataFrame:
        return self.table("org_structure")

    @property
    def gl_account(self) -> DataFrame:
        return self.table("gl_account")

    @property
    def account_chart(self) -> DataFrame:
        return self.table("account_chart")

    @property
    def employee(self) -> DataFrame:
        return self.table("employee")

    @property
    def employee_info(self) -> DataFrame:
        return self.table("employee_info")

    @property
    def employee_name(self) -> DataFrame:
        return self.table("employee_name")

    @property
    def payroll_hours(self) -> DataFrame:
        return self.table("payroll_hours")

    @property
    def earning_detail(self) -> DataFrame:
        return self.table("earning_detail")

    @property
    def payroll_journal(self) -> DataFrame:
        return self.table("payroll_journal")

    @property
    def report_run(self) -> DataFrame:
        return self.table("report_run")

    @property
    def report_run_row(self) -> DataFrame:
        return self.table("report_run_row")
