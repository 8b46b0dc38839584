"""Column expressions shared by the models."""

from quibble.functions.paths import base_name, decoded_file_name, extension, path_segment
from quibble.functions.text import blank_to_null, normalized_label, strip_white_space, title_case
from quibble.functions.time import (
    day_start,
    epoch_or_text_timestamp,
    hours_crossed,
    lenient_date,
    lenient_timestamp,
    strict_date,
    strict_timestamp,
    strict_whole_number,
    utc_wall_clock,
)

__all__ = [
    "base_name",
    "blank_to_null",
    "day_start",
    "decoded_file_name",
    "epoch_or_text_timestamp",
    "extension",
    "hours_crossed",
    "lenient_date",
    "lenient_timestamp",
    "normalized_label",
    "path_segment",
    "strict_date",
    "strict_timestamp",
    "strict_whole_number",
    "strip_white_space",
    "title_case",
    "utc_wall_clock",
]
