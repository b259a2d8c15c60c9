"""Column functions: date parsing, quarter arithmetic and strict aggregates."""

from filingframe.functions.dates import (
    batch_label,
    is_compact_date,
    month_end,
    parse_compact_date,
    parse_us_date,
    quarter_end,
    quarter_from_index,
    quarter_index,
    quarter_sequence,
)
from filingframe.functions.aggregates import known_sum, null_count, row_digest, strict_sum

__all__ = [
    "batch_label", "is_compact_date", "month_end", "parse_compact_date", "parse_us_date",
    "quarter_end", "quarter_from_index", "quarter_index", "quarter_sequence",
    "known_sum", "null_count", "row_digest", "strict_sum",
]
