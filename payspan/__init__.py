"""payspan: calendar-year payroll reporting on Apache Spark.

Pay batches do not line up with calendar years.  The yearly wage report takes
batches that lie inside the year from the posted wage journal (split across
departments in proportion to non-voided earnings) and the in-year days of
batches that cross a year boundary from daily earnings.

Entry points: :mod:`payspan.plans.jobs` (one ``(spark, root)`` function per
job), :mod:`payspan.operators` (DataFrame building blocks over a
:class:`payspan.sources.tables.PayrollTables` bundle), :mod:`payspan.streaming`
and the ``python -m payspan`` command line.
"""

__version__ = "0.1.0"
