"""Pay batches against calendar years.

Pay batches do not line up with calendar years.  A batch whose period lies
inside the year is reported whole from the journal; a batch that crosses a
year boundary is expanded into its calendar days ("hanging days") and only the
in-year days are reported, from daily earnings.

Batches and the calendar follow the passing of time, not the volume of pay (a
few dozen batches a year, one row per day), so the expansions here are small.
Periods are expanded with ``explode(sequence(...))`` and matched to the
calendar by an equi-join, never by a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payspan.config import REGULAR_BATCH_THRESHOLD, ReportConfig
from payspan.functions import dates as D

BATCH_COLUMNS = ("PayBatchID", "BatchNumber", "StartDate", "EndDate")
HANGING_COLUMNS = ("PayBatchID", "BatchNumber", "PayYear", "StartDate", "EndDate", "WorkDate")


def empty_like(df: DataFrame) -> DataFrame:
    """No rows, same schema: the result of a job asked for a null year."""
    return df.where(F.lit(False))


def distinct_batches(pay_batch: DataFrame) -> DataFrame:
    """One row per PayBatchID; repeated batch rows are copies of one batch."""
    return pay_batch.dropDuplicates(["PayBatchID"])


def is_regular(threshold: int = REGULAR_BATCH_THRESHOLD):
    """Regular batches carry a yyyyMMdd batch number above the threshold."""
    return F.col("BatchNumber") > F.lit(threshold)


def batches_by_year(pay_batch: DataFrame, year, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Regular batches whose whole period lies inside the year.

    A batch starting exactly on 1 January counts as whole; one ending exactly
    at the next 1 January does not.  Identical repeated rows give one row.
    """
    year = D.parse_year(year)
    out = distinct_batches(pay_batch).select(*BATCH_COLUMNS)
    if year is None:
        return empty_like(out)
    return out.where(is_regular(config.batch_threshold) & D.inside_year("StartDate", "EndDate", year))


def batches_by_year_compat(pay_batch: DataFrame, year, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Legacy whole-batch selection: strict bounds, every batch row.

    A batch starting exactly at 1 January 00:00 is left out.  The legacy
    result carried a primary key on PayBatchID, so a PayBatchID selected more
    than once (even as identical copies) fails the job instead of returning
    rows.
    """
    year = D.parse_year(year)
    out = pay_batch.select(*BATCH_COLUMNS)
    if year is None:
        return empty_like(out)
    selected = out.where(
        (F.col("StartDate") > D.year_start(year))
        & (F.col("EndDate") < D.year_end(year))
        & is_regular(config.batch_threshold)
    )
    copies = F.count(F.lit(1)).over(Window.partitionBy("PayBatchID"))
    repeated = F.raise_error(F.concat(F.lit("duplicate PayBatchID in whole batches: "), F.col("PayBatchID").cast("string")))
    # As a filter the check runs whichever columns a caller uses.
    unique = F.when(F.col("_copies") > 1, repeated.cast("boolean")).otherwise(F.lit(True))
    return selected.withColumn("_copies", copies).where(unique).drop("_copies")


def expand_days(batches: DataFrame, calendar: DataFrame, lo=None, hi=None) -> DataFrame:
    """One row per batch row and calendar day ``StartDate <= UTDate <= EndDate``.

    Days are generated from the period and then matched to the calendar by
    equality, so a day missing from the calendar is absent and a reversed or
    undated period yields nothing.  ``lo``/``hi`` (timestamp columns, ``hi``
    exclusive) clip the generated days, which keeps the expansion to the days
    a caller can use.  Adds ``WorkDate`` and the calendar's ``IsWorkDay``.
    """
    first = F.col("StartDate") if lo is None else F.greatest(F.col("StartDate"), lo)
    last = F.col("EndDate") if hi is None else F.least(F.col("EndDate"), hi - F.expr("INTERVAL 1 MICROSECOND"))
    first_day, last_day = F.to_date(first), F.to_date(last)
    candidates = batches.where(
        F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull() & (first_day <= last_day)
    ).withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    days = (
        calendar.select(F.col("UTDate").alias("WorkDate"), "IsWorkDay", F.to_date("UTDate").alias("_cal_day"))
    )
    return (
        candidates.join(days, candidates["_day"] == days["_cal_day"], "inner")
        .where(F.col("WorkDate").between(F.col("StartDate"), F.col("EndDate")))
        .drop("_day", "_cal_day")
    )


def hanging_batches(pay_batch: DataFrame, year: int, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct regular batches that overlap the year without lying inside it."""
    return distinct_batches(pay_batch).where(
        is_regular(config.batch_threshold)
        & D.overlaps_year("StartDate", "EndDate", year)
        & ~D.inside_year("StartDate", "EndDate", year)
    )


def batches_with_hanging_dates(
    pay_batch: DataFrame, calendar: DataFrame, year, config: ReportConfig = ReportConfig()
) -> DataFrame:
    """In-year calendar days of every regular batch that crosses a year boundary.

    Together with :func:`batches_by_year` this covers every regular batch that
    overlaps the year exactly once: whole batches there, the rest here.
    """
    year = D.parse_year(year)
    if year is None:
        return empty_like(
            expand_days(distinct_batches(pay_batch), calendar).select(*HANGING_COLUMNS)
        )
    crossing = hanging_batches(pay_batch, year, config)
    return expand_days(crossing, calendar, D.year_start(year), D.year_end(year)).select(*HANGING_COLUMNS)


def batches_with_hanging_dates_compat(
    pay_batch: DataFrame, calendar: DataFrame, year, config: ReportConfig = ReportConfig()
) -> DataFrame:
    """Legacy boundary-batch day list.

    Leading batches: pay year ``Y`` starting before 1 January.  Trailing
    batches: pay year ``Y`` or ``Y+1`` ending after the next 1 January but no
    later than the January cap.  Every batch row is expanded over its whole
    period, days outside the year included; leading rows come before
    trailing rows and a batch in both lists appears twice.
    """
    year = D.parse_year(year)
    regular = is_regular(config.batch_threshold)
    leading = pay_batch.where(
        (F.col("PayYear") == year) & (F.col("StartDate") < D.year_start(year)) & regular
    ) if year is not None else empty_like(pay_batch)
    trailing = pay_batch.where(
        F.col("PayYear").isin(year, year + 1)
        & (F.col("EndDate") > D.year_end(year))
        & (F.col("EndDate") <= D.january_cap(year, config.january_cap_day))
        & regular
    ) if year is not None else empty_like(pay_batch)
    return (
        expand_days(leading, calendar).select(*HANGING_COLUMNS)
        .unionByName(expand_days(trailing, calendar).select(*HANGING_COLUMNS))
    )


def batch_calendar_days(pay_batch: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every distinct pay batch expanded into its calendar days, with IsWorkDay."""
    return expand_days(distinct_batches(pay_batch), calendar).select(
        "PayBatchID", "BatchNumber", "PayYear", "WorkDate", "IsWorkDay"
    )


def hanging_date_list(pay_batch: DataFrame, calendar: DataFrame, year, config: ReportConfig = ReportConfig()) -> DataFrame:
    """The year's hanging days folded into one ``yyyy-MM-dd`` list, ascending.

    The list has at most one entry per day of the year, so folding it into a
    single row is bounded by the calendar, not by the data volume.  No days
    give a null list.
    """
    year = D.parse_year(year)
    days = batches_with_hanging_dates(pay_batch, calendar, year, config).select("WorkDate").distinct()
    folded = days.agg(
        F.when(F.count(F.lit(1)) > 0, F.array_join(
            F.transform(F.array_sort(F.collect_list("WorkDate")), lambda d: F.date_format(d, "yyyy-MM-dd")), ","
        )).alias("Dates"),
        F.count(F.lit(1)).alias("Count"),
    )
    return folded.select(F.lit(year).cast("int").alias("Year"), "Dates", "Count")


def whole_batch_id_list(pay_batch: DataFrame, year, config: ReportConfig = ReportConfig()) -> DataFrame:
    """The year's whole batch ids folded into one ascending comma-separated list.

    Bounded by the batches of one year; no batches give a null list.
    """
    year = D.parse_year(year)
    ids = batches_by_year(pay_batch, year, config).select("PayBatchID")
    folded = ids.agg(
        F.when(F.count(F.lit(1)) > 0, F.array_join(
            F.transform(F.array_sort(F.collect_list("PayBatchID")), lambda i: i.cast("string")), ","
        )).alias("Batches"),
        F.count(F.lit(1)).alias("Count"),
    )
    return folded.select(F.lit(year).cast("int").alias("Year"), "Batches", "Count")


def batch_year_classification(pay_batch: DataFrame, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Each distinct batch against every calendar year its period touches.

    Class is 'irregular' for off-cycle numbers, else 'whole' when the period
    lies inside the year, else 'hanging'.  InYearDays counts the period's
    midnights inside the year.  A reversed period gives one 'reversed' row for
    the year of its start.
    """
    b = distinct_batches(pay_batch).where(F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull())
    forward = b.where(F.col("StartDate") <= F.col("EndDate")).withColumn(
        "Year", F.explode(F.sequence(F.year("StartDate"), F.year("EndDate")))
    )
    y0 = F.make_timestamp_ntz(F.col("Year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    y1 = F.make_timestamp_ntz(F.col("Year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    # Midnights d with StartDate <= d <= EndDate, inside [y0, y1).
    first_midnight = F.when(D.day_of("StartDate") == F.col("StartDate"), F.to_date("StartDate")).otherwise(
        F.date_add(F.to_date("StartDate"), 1)
    )
    lo = F.greatest(first_midnight, F.to_date(y0))
    hi = F.least(F.to_date("EndDate"), F.date_sub(F.to_date(y1), 1))
    days = F.greatest(F.datediff(hi, lo) + 1, F.lit(0))
    cls = (
        F.when(F.col("BatchNumber") <= config.batch_threshold, F.lit("irregular"))
        .when((F.col("StartDate") >= y0) & (F.col("EndDate") < y1), F.lit("whole"))
        .otherwise(F.lit("hanging"))
    )
    forward = forward.select(
        "PayBatchID", F.col("Year").cast("int").alias("Year"), "BatchNumber",
        cls.alias("Class"), days.cast("int").alias("InYearDays"),
    )
    reversed_ = b.where(F.col("StartDate") > F.col("EndDate")).select(
        "PayBatchID", F.year("StartDate").cast("int").alias("Year"), "BatchNumber",
        F.lit("reversed").alias("Class"), F.lit(0).cast("int").alias("InYearDays"),
    )
    return forward.unionByName(reversed_)


def pay_period_labels(pay_batch: DataFrame) -> DataFrame:
    """The legacy printed pay period of every distinct batch."""
    return distinct_batches(pay_batch).select("PayBatchID", D.pay_period_text("StartDate", "EndDate").alias("PayPeriod"))


def _y0(year_col) -> "F.Column":
    return F.make_timestamp_ntz(year_col, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _y1(year_col) -> "F.Column":
    return F.make_timestamp_ntz(year_col + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def whole_batches_for_years(pay_batch: DataFrame, years, config: ReportConfig = ReportConfig()) -> DataFrame:
    """:func:`batches_by_year` for every year in ``years`` at once, tagged ReportYear.

    A batch lies inside year Y exactly when year(EndDate) <= Y <= year(StartDate),
    so each batch is expanded over those years only; one plan serves any
    number of years.
    """
    b = distinct_batches(pay_batch).where(
        is_regular(config.batch_threshold) & F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull()
        & (F.year("EndDate") <= F.year("StartDate"))
    )
    y = F.col("ReportYear")
    return (
        b.withColumn("ReportYear", F.explode(F.sequence(F.year("EndDate"), F.year("StartDate"))))
        .where(y.isin(list(years)) & (F.col("StartDate") >= _y0(y)) & (F.col("EndDate") < _y1(y)))
        .select(*BATCH_COLUMNS, F.col("ReportYear").cast("int").alias("ReportYear"))
    )


def crossing_batches_for_years(pay_batch: DataFrame, years, config: ReportConfig = ReportConfig()) -> DataFrame:
    """:func:`hanging_batches` for every year in ``years`` at once, tagged ReportYear."""
    b = distinct_batches(pay_batch).where(
        is_regular(config.batch_threshold) & F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull()
    )
    first, last = F.year("StartDate"), F.year("EndDate")
    y = F.col("ReportYear")
    return b.withColumn(
        "ReportYear", F.explode(F.sequence(F.least(first, last), F.greatest(first, last)))
    ).where(
        y.isin(list(years))
        & (F.col("StartDate") < _y1(y)) & (F.col("EndDate") >= _y0(y))
        & ~((F.col("StartDate") >= _y0(y)) & (F.col("EndDate") < _y1(y)))
    )


def overlapping_batches_for_years(pay_batch: DataFrame, years) -> DataFrame:
    """Distinct batches, regular or not, for each year in ``years`` that their period overlaps, tagged ReportYear."""
    y = F.col("ReportYear")
    years_of = F.array(*[F.lit(int(year)) for year in years]).cast("array<int>")
    return distinct_batches(pay_batch).withColumn("ReportYear", F.explode(years_of)).where(
        (F.col("StartDate") < _y1(y)) & (F.col("EndDate") >= _y0(y))
    )


def hanging_days_for_years(pay_batch: DataFrame, calendar: DataFrame, years,
                           config: ReportConfig = ReportConfig()) -> DataFrame:
    """:func:`batches_with_hanging_dates` for every year in ``years`` at once, tagged ReportYear."""
    y = F.col("ReportYear")
    crossing = crossing_batches_for_years(pay_batch, years, config)
    return expand_days(crossing, calendar, _y0(y), _y1(y)).select(
        *HANGING_COLUMNS, F.col("ReportYear").cast("int").alias("ReportYear")
    )


def year_part_ranges(pay_batch: DataFrame, years, config: ReportConfig = ReportConfig()) -> DataFrame:
    """The range of batch ids and days in each part of the years, at most three rows per year.

    Part is 'whole' for the batches inside the year, 'first' for those that
    began before it and 'last' for those that end after it.  FirstDay and
    DayAfter bound the days of the part inside the year.
    """
    y = F.col("ReportYear")
    columns = ["PayBatchID", "StartDate", "EndDate", "ReportYear"]
    whole = whole_batches_for_years(pay_batch, years, config).select(*columns, F.lit("whole").alias("Part"))
    crossing = crossing_batches_for_years(pay_batch, years, config).select(
        *columns, F.when(F.col("StartDate") < _y0(y), "first").otherwise("last").alias("Part")
    )
    after = F.least(F.date_add(F.to_date("EndDate"), 1), F.to_date(_y1(y)))
    return whole.unionByName(crossing).groupBy("ReportYear", "Part").agg(
        F.min("PayBatchID").alias("FirstBatch"), F.max("PayBatchID").alias("LastBatch"),
        F.min(F.greatest(F.to_date("StartDate"), F.to_date(_y0(y)))).alias("FirstDay"),
        F.max(after).alias("DayAfter"),
    )
