"""Time-based train/test split of the log, for evaluating models on held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch


def get_cutoff_ms(log: DataFrame, days: int) -> int:
    """Return the midnight, in epoch ms, that starts the log's last ``days`` delivery days; 0 days holds nothing out.

    Uses the delivery date (``file_date``) because device clocks can run far ahead. Returns 0 for an empty log.
    """
    last_day = log.agg(F.max("file_date")).first()[0]
    return epoch.midnight_ms(last_day) - (days - 1) * epoch.DAY_MS if last_day else 0
