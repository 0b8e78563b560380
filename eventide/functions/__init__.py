"""Column expressions used by record-level lambdas (all JVM-side, no Python UDFs)."""

from eventide.functions.text import as_text, non_empty, prefixed, word_count, word_tokens
from eventide.functions.hashing import hash_bucket, java_string_hash
from eventide.functions.time import (
    bucket_start,
    epoch_millis,
    from_epoch_millis,
    micros_between,
    window_bounds,
)
from eventide.functions.records import field, expr_column

__all__ = [
    "as_text", "non_empty", "prefixed", "word_count", "word_tokens",
    "hash_bucket", "java_string_hash",
    "bucket_start", "epoch_millis", "from_epoch_millis", "micros_between", "window_bounds",
    "field", "expr_column",
]
