"""Text helpers: log-line fields, request-path ids and id normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request path names its entity in the third '/'-separated part
# ('/campaigns/12' -> '', 'campaigns', '12').
ENTITY_SEGMENT = 2

_DIGITS = r"^[0-9]+\z"          # \z, as $ also matches before a final line break


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_fields(line: Column | str) -> Column:
    """The fields of a raw log line, split on runs of spaces and tabs."""
    return F.regexp_extract_all(_col(line), F.lit(r"[^ \t]+"), 0)


def path_segment(path: Column | str, index: int = ENTITY_SEGMENT) -> Column:
    """Zero-based ``index``-th part of ``path`` split on '/'; NULL if there are fewer parts."""
    return F.get(F.split(_col(path), "/"), index)


def digits_to_long(text: Column | str) -> Column:
    """The value as a base-10 integer when it is non-empty and all ASCII digits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_DIGITS), t.try_cast("long"))


def path_entity_id(path: Column | str) -> Column:
    """The campaign or reward id a request path names, or NULL when it names none."""
    return digits_to_long(path_segment(path))


def normalize_digit_text(text: Column | str) -> Column:
    """An all-digit id (after trimming spaces) without leading zeros; anything else unchanged.

    '0042' and ' 42' give '42', '000' gives '0'; 'NA', '12a' and NULL are kept as they are.
    """
    t = _col(text)
    trimmed = F.trim(t)
    return F.when(trimmed.rlike(_DIGITS),
                  F.regexp_replace(trimmed, r"^0+(?=[0-9])", "")).otherwise(t)


def normalize_digit_user(text: Column | str) -> Column:
    """A user id of only ASCII digits without leading zeros (one '0' stays); others unchanged."""
    t = _col(text)
    return F.when(t.rlike(_DIGITS), F.regexp_replace(t, r"^0+(?=[0-9])", "")).otherwise(t)


def int_list_text(c: Column | str) -> Column:
    """A list of integers as JSON text, e.g. '[11, 11, 7]', and '[]' when empty."""
    return F.concat(F.lit("["), F.array_join(F.transform(_col(c), lambda x: x.cast("string")), ", "),
                    F.lit("]"))


def ids_to_strings(c: Column | str) -> Column:
    """A list of integer ids as their decimal texts, for matching text-typed ids."""
    return _col(c).cast("array<string>")


def is_empty_list(c: Column | str) -> Column:
    """Whether a list is empty (NULL for a NULL list)."""
    return F.size(_col(c)) == 0


def any_member(a: Column | str, b: Column | str) -> Column:
    """Whether two lists share a value, never NULL."""
    return F.coalesce(F.arrays_overlap(_col(a), _col(b)), F.lit(False))
