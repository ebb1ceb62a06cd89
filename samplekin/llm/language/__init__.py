"""Language identification with a byte-level convolutional network."""

from samplekin.llm.language.identify import (
    UNDETERMINED,
    LanguageModel,
    fit_languages,
    has_letter,
    identify_languages,
)

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "fit_languages",
    "has_letter",
    "identify_languages",
]
