"""Column expressions shared by the operators."""

from adpulse.functions.lines import encode_line, parse_value, reject_reason
from adpulse.functions.timeparts import (
    batch_of,
    epoch_millis,
    floor_div,
    utc_day,
    utc_hour,
    utc_minute,
    wall_clock_parts,
)

__all__ = [
    "batch_of",
    "encode_line",
    "epoch_millis",
    "floor_div",
    "parse_value",
    "reject_reason",
    "utc_day",
    "utc_hour",
    "utc_minute",
    "wall_clock_parts",
]
