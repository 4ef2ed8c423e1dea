"""Column-level rules: cleansing and key comparison, all Spark built-ins."""

from strata.functions.cleanse import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    UNKNOWN,
    category_key,
    code_of,
    decode,
    decode_passthrough,
    derived_price,
    null_after,
    parse_compact_date,
    prefer,
    product_number,
    remove_chars,
    repaired_amount,
    strip_prefix,
    trim_spaces,
)
from strata.functions.keys import integer_text, norm_key

__all__ = [
    "COUNTRY",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "PRODUCT_LINE",
    "UNKNOWN",
    "category_key",
    "code_of",
    "decode",
    "decode_passthrough",
    "derived_price",
    "integer_text",
    "norm_key",
    "null_after",
    "parse_compact_date",
    "prefer",
    "product_number",
    "remove_chars",
    "repaired_amount",
    "strip_prefix",
    "trim_spaces",
]
