"""Silver cleaning: keep usable readings, one per site and reading time.

This cleaner differs from the readings quality gate on purpose: it requires
pressure, accepts padded or lower-case status after normalising it, and judges
duplicates only among lines it keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.schemas import CLEAN_READING_COLUMNS, INPUT_ORDER, MEASURES, PUMP_STATUSES


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first in ``order_by``.  Null keys form one group.

    Written as ``row_number() == 1`` so Catalyst inserts a partial group limit
    before the shuffle: each map task forwards at most one row per key, so a
    key (or a group of exact copies) holding a large share of the rows is
    reduced before it reaches a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order_by))
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .filter(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def valid_reading(status_col: str = "pump_status") -> Column:
    """Silver's row filter: key and all measures present, measures >= 0, known status.

    Measures come from ``parse_measure``, which never yields NaN, so ``m >= 0``
    (false for null) is the whole test.  Each parsed column is referenced once:
    Catalyst inlines the parsing into this filter when it pushes it to the scan.
    """
    cond = F.col("site_id").isNotNull() & F.col("timestamp").isNotNull()
    for m in MEASURES:
        cond = cond & F.coalesce(F.col(m) >= 0, F.lit(False))
    return cond & F.col(status_col).isin(PUMP_STATUSES)


def clean_readings(typed: DataFrame, order_by: Sequence[str | Column] = INPUT_ORDER,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Usable readings, the first line in input order for each (site_id, timestamp).

    Idempotent: cleaning its own output changes nothing.  ``keep`` names extra
    columns (such as ``ingested_at``) to carry along.

    Few lines repeat a reading, so they are not sorted before the shuffle as well: a task there may
    hold very many lines, because landed files are small for what they hold.
    """
    in_key = Window.partitionBy("site_id", "timestamp").orderBy(*_order_cols(order_by))
    return (typed.filter(valid_reading()).withColumn("_before", F.lag(F.lit(True)).over(in_key))
            .filter(F.col("_before").isNull()).select(*CLEAN_READING_COLUMNS, *keep))
