"""Quality filters with a guaranteed bound on how many good documents are rejected.

Text is processed only with built-in DataFrame functions.
"""

from samplekin.llm.quality.signals import COUNTS, measure
from samplekin.llm.quality.thresholds import (
    RULES,
    Rule,
    Thresholds,
    apply_thresholds,
    calibrate,
)

__all__ = [
    "COUNTS",
    "RULES",
    "Rule",
    "Thresholds",
    "apply_thresholds",
    "calibrate",
    "measure",
]
