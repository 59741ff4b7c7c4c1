"""Column expressions shared by the operators."""

from clickpath.functions.columns import (
    EPOCH_NTZ,
    fold_text,
    heading,
    key_parts,
    ntz_from_seconds,
    seconds_between,
    sign,
    sorted_set,
    unix_seconds_ntz,
)

__all__ = [
    "EPOCH_NTZ",
    "fold_text",
    "heading",
    "key_parts",
    "ntz_from_seconds",
    "seconds_between",
    "sign",
    "sorted_set",
    "unix_seconds_ntz",
]
