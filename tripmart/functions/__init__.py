"""Scalar column expressions used across the jobs; all are native Spark expressions."""

from tripmart.functions.columns import (
    add_days,
    calendar_names,
    calendar_parts,
    cast_value,
    date_and_hour,
    cents,
    duration_minutes,
    epoch_micros_to_timestamp,
    mean_cents_half_up,
    month_start,
    ntz,
    percent_half_up,
    ratio_half_up,
    synthetic_number,
    text_prefix,
    tip_percent,
    to_whole_number,
    zero_to_null,
)
