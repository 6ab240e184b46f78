"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from bizlens.functions.numeric import int_div, pct, ratio
from bizlens.functions.text import missing_as_null, strip_units
from bizlens.functions.dates import month_label, parse_short_date, padded_weekday, weekday_name

__all__ = ["int_div", "pct", "ratio", "missing_as_null", "strip_units", "month_label",
           "parse_short_date", "padded_weekday", "weekday_name"]
