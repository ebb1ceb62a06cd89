"""PII detection using weak supervision. Text is processed only with built-in DataFrame functions."""

from samplekin.llm.pii.kinds import BASE_KINDS
from samplekin.llm.pii.spans import SpanModel, find_spans, fit_span_model, redact

__all__ = ["BASE_KINDS", "SpanModel", "find_spans", "fit_span_model", "redact"]
