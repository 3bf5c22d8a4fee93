"""Field access and filter predicates over the typed attribute maps.

A field is named by key, scope and data type. Fixed columns win; otherwise the
value lives in one of the maps ``attrs_string``, ``attrs_number``,
``attrs_bool`` (scope ``tag``) or ``resource`` (scope ``resource``).

Missing-key rules differ by signal, so every predicate takes an explicit
``missing`` policy:

- ``"exclude"``  a row lacking the key never satisfies the predicate (logs);
- ``"default"``  a missing key compares as the type default, '' or 0
                 (spans, resources and metric labels).
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_OF = {
    ("tag", "string"): "attrs_string",
    ("tag", "float64"): "attrs_number",
    ("tag", "int64"): "attrs_number",
    ("tag", "bool"): "attrs_bool",
    ("resource", "string"): "resource",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_get(map_col, key: str) -> Column:
    """Value of ``key`` in a map column, NULL when absent (never raises)."""
    return F.try_element_at(_col(map_col), F.lit(key))


def has_key(map_col, key: str) -> Column:
    return F.map_contains_key(_col(map_col), F.lit(key))


def attr_str(key: str) -> Column:
    return map_get("attrs_string", key)


def attr_num(key: str) -> Column:
    return map_get("attrs_number", key)


def attr_bool(key: str) -> Column:
    return map_get("attrs_bool", key)


def res(key: str) -> Column:
    return map_get("resource", key)


def log_service() -> Column:
    """Service of a log row: resource ``service.name``."""
    return res("service.name")


def field(key: str, scope: str = "tag", dtype: str = "string", columns: Sequence[str] = ()) -> Column:
    """Resolve a field: a fixed column of that name wins, then the typed map."""
    if key in columns:
        return F.col(key)
    return map_get(MAP_OF[(scope, dtype)], key)


def with_default(value: Column, dtype: str) -> Column:
    """Replace a missing value by the type default ('' or 0 or false)."""
    default = {"string": F.lit(""), "bool": F.lit(False)}.get(dtype, F.lit(0.0))
    return F.coalesce(value, default)


def escape_like(text: str) -> str:
    """Escape LIKE wildcards so that ``%`` and ``_`` are taken literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ci(value: Column, text: str) -> Column:
    """Case-insensitive substring test with literal ``%`` and ``_``."""
    return F.contains(F.lower(value), F.lit(text.lower()))


def compare(value: Column, op: str, literal) -> Column:
    """Comparison operators of the filter language on a resolved value.

    ``op`` is one of ``= != < <= > >= in nin like nlike ilike nilike contains
    ncontains startswith nstartswith regex nregex`` (``exists`` and ``nexists``
    are handled by :func:`map_filter_item`). NULL results count as no match
    when the caller wraps them with :func:`matched`.
    """
    lit = F.lit(literal) if not isinstance(literal, (list, tuple, set)) else None
    if op in ("=", "=="):
        return value == lit
    if op == "!=":
        return value != lit
    if op == "<":
        return value < lit
    if op == "<=":
        return value <= lit
    if op == ">":
        return value > lit
    if op == ">=":
        return value >= lit
    if op == "in":
        return value.isin(list(literal))
    if op == "nin":
        return ~value.isin(list(literal))
    if op == "like":
        return value.like(literal)
    if op == "nlike":
        return ~value.like(literal)
    if op == "ilike":
        return value.ilike(literal)
    if op == "nilike":
        return ~value.ilike(literal)
    if op == "contains":
        return contains_ci(value, literal)
    if op == "ncontains":
        return ~contains_ci(value, literal)
    if op == "startswith":
        return value.startswith(literal)
    if op == "nstartswith":
        return ~value.startswith(literal)
    if op == "regex":
        return value.rlike(literal)
    if op == "nregex":
        return ~value.rlike(literal)
    raise ValueError(f"unknown operator {op!r}")


def matched(predicate: Column) -> Column:
    """NULL-safe: a predicate that evaluates to NULL is a non-match."""
    return F.coalesce(predicate, F.lit(False))


def all_of(predicates: Iterable[Column]) -> Column:
    preds = [matched(p) for p in predicates]
    if not preds:
        return F.lit(True)
    return functools.reduce(lambda a, b: a & b, preds)


def any_of(predicates: Iterable[Column]) -> Column:
    preds = [matched(p) for p in predicates]
    if not preds:
        return F.lit(False)
    return functools.reduce(lambda a, b: a | b, preds)


def map_filter_item(map_col: str, key: str, op: str, literal, dtype: str = "string", missing: str = "exclude") -> Column:
    """One filter item on a map attribute, honouring the missing-key policy."""
    if op == "exists":
        return has_key(map_col, key)
    if op == "nexists":
        return ~has_key(map_col, key)
    value = map_get(map_col, key)
    if missing == "default":
        value = with_default(value, dtype)
        return matched(compare(value, op, literal))
    return has_key(map_col, key) & matched(compare(value, op, literal))


def any_string_attribute_equals(value: str, map_col: str = "attrs_string") -> Column:
    """Some string attribute equals ``value`` exactly (whole value)."""
    return F.array_contains(F.map_values(F.col(map_col)), F.lit(value))


_SAFE_KEY = re.compile(r"[^A-Za-z0-9_]")


def safe_name(text: str) -> str:
    """Column-name form of a key: non-word characters become '_'."""
    return _SAFE_KEY.sub("_", text)


def require_keys(fields: Sequence[tuple[str, str]]) -> Column:
    """Rows that carry every (map column, key) pair, e.g. the group-by attributes of a query."""
    return all_of([has_key(m, k) for m, k in fields])
