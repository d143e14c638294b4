r"""Name patterns: ``%`` matches any string, ``_`` matches one character, ``\`` escapes the next.

A pattern must match the whole text, ignoring case. Spark's ``LIKE`` has the same wildcards, but
fails the query on an escaped ordinary character or a trailing backslash. Patterns are user input,
so here the former matches that character literally, and a pattern with the latter never matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Applied in order: hex-encode escaped characters, escape regex metacharacters, translate wildcards.
_LIKE_TO_REGEX = (
    (r"\\\\", r"\\x5c"),
    (r"\\%", r"\\x25"),
    (r"\\_", r"\\x5f"),
    (r"[.^$*+?()\[\]{}|]", r"\\$0"),
    ("_", "."),
    ("%++([^%]++)(?=%)", "(?>.*?$1)"),
    ("%++", ".*"),
)


def like_pattern_sql(pattern: str) -> str:
    """Return SQL that converts the SQL expression ``pattern`` to a safe, lowercase LIKE pattern.

    Returns a string rather than a Column so that SQL table functions can reuse it.
    """
    return rf"""
        CASE WHEN NOT endswith(replace({pattern}, r'\\'), chr(92))
             THEN regexp_replace(lower({pattern}), r'(?s)(\\[\\%_])|\\(.)', '$1$2') END"""


def like_pattern(column: str) -> Column:
    """Convert a column of patterns to lowercase LIKE patterns. Invalid patterns become null."""
    return F.expr(like_pattern_sql(f"`{column}`"))


def regex_sql(like_expr: str) -> str:
    """Return SQL that converts a safe LIKE pattern to a regex that never backtracks over a ``%``.

    The leftmost match of a segment between two ``%`` is always sufficient, so each segment becomes
    an atomic group. This bounds matching time to O(text length * pattern length).
    """
    for regex, replacement in _LIKE_TO_REGEX:
        like_expr = f"regexp_replace({like_expr}, r'{regex}', r'{replacement}')"
    return rf"concat(r'(?s)\A', {like_expr}, r'\z')"


def is_simple_sql(like_expr: str) -> str:
    """Return SQL that checks if a LIKE pattern is a literal with an optional ``%`` at each end."""
    return rf"{like_expr} RLIKE r'\A%?+[^%_\\]++%?\z'"


def matches_sql(text: str, pattern: str) -> str:
    """Return SQL that matches text against a pattern, both given as SQL expressions.

    For constant patterns, Spark folds the CASE and optimizes simple patterns to string comparisons.
    """
    like_expr = like_pattern_sql(pattern)
    return f"""
        CASE WHEN {is_simple_sql(like_expr)} THEN lower({text}) LIKE {like_expr}
             ELSE lower({text}) RLIKE {regex_sql(like_expr)} END"""


def extract_literals(pattern: Column) -> Column:
    """Return the unescaped literal segments between the wildcards of a LIKE pattern."""
    segments = F.regexp_extract_all(pattern, F.lit(r"(?s)((?:\\.|[^\\%_])++)"), 1)
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def extract_wildcards(pattern: Column) -> Column:
    """Return the wildcards of a LIKE pattern, or an empty string if it has none."""
    return F.regexp_replace(pattern, r"(?s)\\.|[^%_]", "")
