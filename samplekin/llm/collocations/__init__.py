"""Collocation extraction using dynamic itemset counting."""

from samplekin.llm.collocations.counting import Cycle, frequent_phrases
from samplekin.llm.collocations.ranking import find_collocations, score_phrases

__all__ = ["Cycle", "find_collocations", "frequent_phrases", "score_phrases"]
