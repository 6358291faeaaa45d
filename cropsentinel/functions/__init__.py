"""Column expressions shared by all operators."""

from cropsentinel.functions.labels import (
    alert_color,
    risk_category,
    risk_label,
    risk_name,
)
from cropsentinel.functions.numeric import (
    clip,
    finite_or_null,
    parse_number,
    safe_div,
    strip_ws,
)

__all__ = [
    "alert_color",
    "clip",
    "finite_or_null",
    "parse_number",
    "risk_category",
    "risk_label",
    "risk_name",
    "safe_div",
    "strip_ws",
]
