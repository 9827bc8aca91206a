"""seatwise: class-schedule enrollment and seat-usage reports on Apache Spark.

Raw schedule extracts (comma-separated lines in two layouts) are parsed into
one canonical section table, filtered by each report's own row rules, totaled
by department, course, building and term, and compared across consecutive
years or between Spring and Fall. Everything is a lazy DataFrame plan that
Spark optimizes and distributes; text is rendered only at the sinks.

Subpackages:

* :mod:`seatwise.functions` - column expressions (field access, validation, keys)
* :mod:`seatwise.sources` - extract readers, saved totals, text and Parquet sinks
* :mod:`seatwise.operators` - filters, derived columns, totals, comparisons
* :mod:`seatwise.plans` - the reports, named table queries and file jobs
* :mod:`seatwise.streaming` - running totals and quarantine as extract files arrive
"""

__version__ = "0.1.0"
