"""ICD-10 patterns such as ``I21.0`` (exact match), ``I21`` or ``I21.X`` (prefix match)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regexes selecting which X's in a prefix pattern are wildcards. "all" is the library's convention,
# but it turns the valid category X60 into the prefix 60, which matches nothing; "trailing" does not.
WILDCARDS = {"all": "X", "trailing": r"X+\z"}


def is_exact(pattern: Column | str) -> Column:
    """Return whether the pattern is an exact match: it contains a dot and does not end in X."""
    upper = F.upper(pattern)
    return upper.contains(".") & ~upper.endswith("X")


def match_kind(pattern: Column | str) -> Column:
    """Classify the pattern as ``exact`` or ``prefix``."""
    return F.when(is_exact(pattern), "exact").otherwise("prefix")


def get_match_prefix(pattern: Column | str, wildcard: str = "all") -> Column:
    """Return the uppercased string that a matching code must equal or start with."""
    if wildcard not in WILDCARDS:
        raise ValueError(
            f"wildcard must be one of {sorted(WILDCARDS)}, not {wildcard!r}"
        )
    upper = F.upper(pattern)
    prefix = F.regexp_replace(upper, WILDCARDS[wildcard], "")
    return F.when(is_exact(pattern), upper).otherwise(prefix)
