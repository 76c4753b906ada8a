"""Column expressions (JVM-side, codegen-friendly) used by the operators."""

from mention_signals.functions.cashtags import (
    cashtag_json,
    extract_cashtags,
    parse_ticker_array,
)
from mention_signals.functions.numeric import (
    is_finite,
    ratio_round_half_up,
    round_half_away,
)
from mention_signals.functions.times import (
    epoch_text_to_timestamp,
    utc_date,
    utc_hour_start,
)
from mention_signals.functions.text import number_text_to_long, number_text_value

__all__ = [
    "cashtag_json",
    "extract_cashtags",
    "parse_ticker_array",
    "is_finite",
    "ratio_round_half_up",
    "round_half_away",
    "epoch_text_to_timestamp",
    "utc_date",
    "utc_hour_start",
    "number_text_to_long",
    "number_text_value",
]
