"""Detect license texts and notices in documents using only built-in DataFrame functions."""

from samplekin.llm.licenses.scan import scan_licenses
from samplekin.llm.licenses.templates import STANDARD_TEMPLATES, Template

__all__ = ["STANDARD_TEMPLATES", "Template", "scan_licenses"]
