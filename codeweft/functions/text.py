"""String expressions for codes and terms. Comparisons are exact and sorting is by code point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"\p{IsWhite_Space}"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_non_empty(text: Column | str) -> Column:
    """Return a predicate that matches values that are neither null nor ``''``."""
    return as_column(text) != ""


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace ``''`` with null."""
    return F.nullif(as_column(text), F.lit(""))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(
        text, rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase alphanumeric words, in order of appearance."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def normalize_product_name(name: Column | str) -> Column:
    """Lowercase a product name and remove its spaces."""
    return F.replace(F.lower(name), F.lit(" "), F.lit(""))


def concat_distinct_sorted(value: Column | str, separator: str) -> Column:
    """Concatenate a group's distinct non-null values in sorted order; ``''`` if there are none."""
    return F.array_join(F.sort_array(F.collect_set(value)), separator)


def concat_ordered(
    value: Column | str, sort_key: Column | str, separator: str = ""
) -> Column:
    """Concatenate a group's values in ascending ``sort_key`` order."""
    item = F.struct(as_column(sort_key).alias("order"), as_column(value).alias("value"))
    return F.array_join(F.sort_array(F.collect_list(item))["value"], separator)
