"""Column expressions: all built-in Spark functions, so they stay inside whole-stage codegen."""

from tierflow.functions.codec import (
    all_payload_null,
    decode_value,
    encode_record,
    parse_record,
    unparsed_reason,
)
from tierflow.functions.flags import good_decision_flag, is_good_decision
from tierflow.functions.time import floor_literal, ts_literal, utc_instant, utc_wall_clock

__all__ = [
    "all_payload_null",
    "decode_value",
    "encode_record",
    "parse_record",
    "unparsed_reason",
    "good_decision_flag",
    "is_good_decision",
    "floor_literal",
    "ts_literal",
    "utc_instant",
    "utc_wall_clock",
]
