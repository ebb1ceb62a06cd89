"""Main text extraction from web pages."""

from samplekin.llm.webpages.line_blocks import extract_main_text, main_text

__all__ = ["extract_main_text", "main_text"]
