"""Column-expression helpers shared by the operators."""

from gridlytics.functions.timecols import (
    EPOCH,
    add_seconds,
    as_column,
    date_start,
    epoch_seconds,
    floor_to,
    from_epoch,
    hhmm_to_minutes,
    minutes_to_hhmm,
    monday_weekday,
    safe_ratio,
)
