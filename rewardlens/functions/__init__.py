"""Column expressions shared by the operators; all are Spark built-ins."""

from rewardlens.functions.numeric import default_zero, null_if_zero, round_half_up, rounded_percent_change
from rewardlens.functions.text import (
    any_member, digits_to_long, ids_to_strings, int_list_text, is_empty_list, log_fields,
    normalize_digit_text, path_entity_id, path_segment,
)
from rewardlens.functions.time import (
    as_utc_instant, epoch_micros, micros_between, parse_timestamp, seconds_between, to_local_time,
    to_zone_time, trunc_day, trunc_hour, trunc_week,
)

__all__ = [
    "any_member", "as_utc_instant", "default_zero", "digits_to_long", "epoch_micros", "ids_to_strings",
    "int_list_text", "is_empty_list", "log_fields", "micros_between", "normalize_digit_text",
    "null_if_zero", "parse_timestamp", "path_entity_id", "path_segment", "round_half_up",
    "rounded_percent_change", "seconds_between", "to_local_time", "to_zone_time", "trunc_day",
    "trunc_hour", "trunc_week",
]
