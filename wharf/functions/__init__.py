"""Column helpers. Every function returns a ``Column`` built from Spark's own expressions."""

from wharf.functions.json import has_member, json_text, member, parse_json_text, records_at
from wharf.functions.masking import base64_mask
from wharf.functions.text import (concat_non_null, decode_code, has_prefix, list_to_text,
                                  normalize_id, nullify, strip_prefix, with_prefix)
from wharf.functions.time import (epoch_micros, epoch_seconds, month_end, parse_utc,
                                  shift_format_date)

__all__ = [
    "base64_mask", "concat_non_null", "decode_code", "epoch_micros", "epoch_seconds",
    "has_member", "has_prefix", "json_text", "list_to_text", "member", "month_end",
    "normalize_id", "nullify", "parse_json_text", "parse_utc", "records_at",
    "shift_format_date", "strip_prefix", "with_prefix",
]
