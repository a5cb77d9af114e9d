"""Column expressions used across the jobs; all are native Spark expressions."""

from hirescope.functions.columns import (
    BULGARIAN_MONTHS,
    address_tail,
    composite_id,
    date_key,
    date_labels,
    display_number,
    epoch_millis,
    fill_posted_at,
    loose_name_key,
    null_safe_equal,
    row_fingerprint,
    row_hash_key,
    strip_html,
    team_size_bucket,
    url_segment,
)

__all__ = [
    "BULGARIAN_MONTHS",
    "address_tail",
    "composite_id",
    "date_key",
    "date_labels",
    "display_number",
    "epoch_millis",
    "fill_posted_at",
    "loose_name_key",
    "null_safe_equal",
    "row_fingerprint",
    "row_hash_key",
    "strip_html",
    "team_size_bucket",
    "url_segment",
]
