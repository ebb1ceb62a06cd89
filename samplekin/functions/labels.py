"""Convert label arrays between names, codes, stratum keys, multi-hot vectors and bitmasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplekin.functions.sql import constant
from samplekin.taxonomy import MAX_LABELS, Taxonomy

STRATUM_BASE = 100


def all_labels_are_families(labels: str, taxonomy: Taxonomy) -> Column:
    """Check whether every label is a family name. True for unlabelled samples."""
    all_known = f"forall({labels}, label -> array_contains({_family_names_sql(taxonomy)}, label))"
    return F.expr(f"coalesce({all_known}, true)")


def get_non_family_labels(labels: str, taxonomy: Taxonomy) -> Column:
    """Return the distinct labels that are not family names."""
    return F.expr(f"array_except({labels}, {_family_names_sql(taxonomy)})")


def encode_families(labels: str, taxonomy: Taxonomy) -> Column:
    """Map family names to codes, preserving order. Null input returns an empty array."""
    code_by_name = constant(
        {name: code for code, name in enumerate(taxonomy.families)}, "map<string, int>"
    )
    return F.expr(
        f"coalesce(transform({labels}, label -> {code_by_name}[label]), array())"
    )


def append_category(codes: str, taxonomy: Taxonomy) -> Column:
    """Append the category code if a sample has exactly one family. Other arrays are unchanged."""
    category = f"{constant(taxonomy.categories, 'array<int>')}[{codes}[0]]"
    return F.expr(
        f"if(size({codes}) = 1, array_compact(array({codes}[0], {category})), {codes})"
    )


def decode_labels(codes: str, taxonomy: Taxonomy) -> Column:
    """Map label codes to names, preserving order."""
    return F.expr(
        f"transform({codes}, code -> get({_label_names_sql(taxonomy)}, code))"
    )


def label_name(code: str, taxonomy: Taxonomy) -> Column:
    """Return the label name for a code, or null if the code is not in the taxonomy."""
    return F.expr(f"get({_label_names_sql(taxonomy)}, {code})")


def stratum_key(codes: str, taxonomy: Taxonomy) -> Column:
    """Pack the first two codes into one integer. A missing second code defaults to ``len(taxonomy)``."""
    return F.expr(
        f"{STRATUM_BASE} * get({codes}, 0) + coalesce(get({codes}, 1), {len(taxonomy)})"
    )


def decode_stratum_key(stratum: str) -> Column:
    """Unpack a ``stratum_key`` into its two codes."""
    return F.expr(
        f"array(int({stratum} div {STRATUM_BASE}), {stratum} % {STRATUM_BASE})"
    )


def encode_multi_hot(codes: str, width: int) -> Column:
    """Encode ``codes`` as a multi-hot vector of length ``width``."""
    return F.expr(
        f"transform(sequence(0, {width - 1}), at -> int(array_contains({codes}, at)))"
    )


def decode_multi_hot(vector: str) -> Column:
    """Return the indices set to 1, in ascending order."""
    return F.expr(f"array_compact(transform({vector}, (x, at) -> if(x = 1, at, NULL)))")


def encode_label_bitmask(codes: str) -> Column:
    """Encode ``codes`` as a bigint bitmask. Two masks are equal if and only if their label sets are."""
    return F.expr(f"aggregate({codes}, 0L, (bits, code) -> bits | shiftleft(1L, code))")


def decode_label_bitmask(bitmask: str) -> Column:
    """Decode a mask from ``encode_label_bitmask`` into codes, in ascending order."""
    return F.expr(
        f"filter(sequence(0, {MAX_LABELS - 1}), code -> bit_get({bitmask}, code) = 1)"
    )


def format_label_bitmask(bitmask: str) -> Column:
    """Format a label bitmask as comma-separated codes for display."""
    return F.array_join(decode_label_bitmask(bitmask).cast("array<string>"), ",")


def same_label_set(left: str, right: str) -> Column:
    """Check whether two code arrays are equal, ignoring order and duplicates."""
    return encode_label_bitmask(left) == encode_label_bitmask(right)


def _label_names_sql(taxonomy: Taxonomy) -> str:
    return constant(taxonomy.names, "array<string>")


def _family_names_sql(taxonomy: Taxonomy) -> str:
    return constant(taxonomy.families, "array<string>")
