"""Forecasts of section enrollment, for choosing rooms before a semester starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.columns import with_counts
from seatwise.operators.filters import filter_has_year, filter_known_semester, filter_nonzero_capacity, filter_unsigned_counts
from seatwise.plans.rules import utilization_rows


def learn_fill_shares(sections: DataFrame, first_year: int, min_sections: int = 20) -> DataFrame:
    """``capacity, sections, fill_share``: what sections before ``first_year`` tell about later ones.

    ``fill_share`` is the median of enrolled by capacity, which keeps the absolute error small. Each capacity that at least ``min_sections``
    sections had has a row; the row with a null capacity stands for all sections. Rows follow the utilization reports' rules. The
    result has one row per capacity, so it stays small however many sections there are. Save it to forecast later extracts.
    """
    earlier = utilization_rows(sections).filter(F.col("year") < first_year)
    # Medians are taken over the number of sections of each size, so no task gets all sections of a frequent capacity.
    sizes = earlier.groupBy("capacity", "enrolled").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("enrolled") / F.col("capacity")
    shares = sizes.rollup("capacity").agg(F.sum("n").alias("sections"), F.percentile(share, F.lit(0.5), F.col("n")).alias("fill_share"))
    return shares.filter(F.col("capacity").isNull() | (F.col("sections") >= min_sections))


def forecast_enrollment(sections: DataFrame, learned: DataFrame, first_year: int) -> DataFrame:
    """``file_name, line_no, year, enrolled, predicted`` for each section from ``first_year`` on.

    ``predicted`` is the capacity times its share in ``learned`` (see :func:`learn_fill_shares`), or times the share of all sections
    for a capacity that is not there. It never depends on ``enrolled``, which is null where its text is no count. Rows follow the utilization
    reports' rules, except those on enrollment. If nothing was learned, the result is empty.
    """
    rows = filter_has_year(filter_unsigned_counts(filter_known_semester(sections), ["capacity_raw"]))
    rows = filter_nonzero_capacity(with_counts(rows, "unsigned")).filter(F.col("year") >= first_year)
    general = learned.filter(F.col("capacity").isNull()).select("fill_share").scalar()
    share = F.coalesce(F.col("fill_share"), general)
    return (
        rows.join(learned.filter(F.col("capacity").isNotNull()), "capacity", "left")
        .select("file_name", "line_no", "year", "enrolled", (F.col("capacity") * share).alias("predicted"))
        .filter(F.col("predicted").isNotNull())
    )
