"""Spark SQL fragments used to build the column functions.

Nested array lambdas are more readable in SQL and need one JVM call instead of hundreds.
"""

import json

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def constant(value: object, data_type: str) -> str:
    """Convert a list or dict to an expression that the optimizer constant-folds into a single literal."""
    return f"from_json({quote(json.dumps(value))}, '{data_type}')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pad_array_sql(array: str, width: int) -> str:
    """Right-pad ``array`` with zeros to ``width``. Longer arrays and nulls are unchanged."""
    return let("short", array, f"concat(short, array_repeat(0, {width} - size(short)))")


def resize_array_sql(array: str, width: int, fill_value: str) -> str:
    """Truncate ``array`` or pad it with ``fill_value`` to exactly ``width``. Null is treated as empty."""
    truncated = f"coalesce(slice({array}, 1, {width}), array())"
    return f"concat({truncated}, array_repeat({fill_value}, {width} - coalesce(array_size({array}), 0)))"


def parse_json_sql(text: str, data_type: str, allow_single_quotes: bool = False) -> str:
    """Parse ``text`` as ``data_type``, returning null unless it is one complete JSON document of that type.

    Plain ``from_json`` returns partial results for malformed input, ignores trailing content
    and coerces an object to a single-element array. Parsing the text as the first of exactly two
    members of a wrapper object prevents all three. The member keys are derived from the text's
    hash, so the input cannot forge them.
    """
    wrapped_json = (
        """concat('{"members":{"', seal, '":', raw, ',"/', seal, '":null}}')"""
    )
    options = f"""map(
        'columnNameOfCorruptRecord', 'broken',
        'allowNonNumericNumbers', 'false',
        'allowSingleQuotes', '{str(allow_single_quotes).lower()}')"""
    is_valid = "wrapper.broken IS NULL AND map_keys(wrapper.members) = array(seal, '/' || seal)"
    document = let(
        "wrapper",
        f"from_json({wrapped_json}, 'members map<string, {data_type}>, broken string', {options})",
        f"if({is_valid}, wrapper.members[seal], NULL)",
    )
    return let("raw", text, let("seal", "string(xxhash64(raw))", document))
