"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures."""

from samplekin.llm.neardup.groups import drop_near_duplicates, find_near_duplicates
from samplekin.llm.neardup.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]
