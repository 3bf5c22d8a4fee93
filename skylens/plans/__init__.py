"""Ready-made reports: functions of ``(spark, folder)`` returning a DataFrame."""

from __future__ import annotations

import importlib

MODULES = ("traces", "logs", "metrics", "infra", "alerts", "ingest",)


def all_reports() -> dict:
    """Report name -> function, over every plan module."""
    out = {}
    for name in MODULES:
        mod = importlib.import_module(f"{__name__}.{name}")
        for attr in dir(mod):
            fn = getattr(mod, attr)
            if callable(fn) and not attr.startswith("_") and getattr(fn, "__module__", "") == mod.__name__ and not attr[0].isupper():
                out[attr] = fn
    return out
