"""URL filtering with wildcard rules indexed by their rarest literal token.

A rule can only match a URL that contains all of its literal tokens, so any one of them works as a
join key. Each rule is indexed by the token that appears in the fewest URLs in the corpus. Joining
on a URL's tokens yields a few candidate rules, and only their regular expressions are evaluated,
regardless of the total number of rules. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.llm.frames import join_lookup
from codeweft.operators.joins import skew_join
from codeweft.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A rule token is complete only if neither a wildcard nor the trailing prefix match can extend it.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^A-Za-z0-9*])"
# Added to every URL as the fallback join key for rules that have no complete token.
_CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, int]]
) -> DataFrame:
    """Build a DataFrame for :func:`classify_urls` from a short list of (rule, verdict, priority)."""
    rows = F.array([F.struct([F.lit(value) for value in rule]) for rule in rules])
    typed_rows = rows.cast("array<struct<rule string, verdict string, priority int>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has columns ``rule``, ``verdict`` and ``priority``. A rule such as ``example.org/es/``
    matches that host and its subdomains when the path starts with the rule's path. ``*`` matches
    any substring within the host or within the path. The highest priority wins, with ties going to
    the longest rule, then a blocking rule, then the last in code point order. If no rule matches,
    the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path is the remainder up to ``?`` or ``#``. Both are empty if ``url`` is null or has no
    ``://``. Every row of ``pages`` is returned exactly once. Rules with a null rule or verdict are
    ignored, and a null priority ranks lowest.
    """
    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    target = F.concat("host", "path")
    targets = materialize(pages.select(target.alias("target")).distinct())
    tokens = F.array_union(
        F.regexp_extract_all("target", F.lit(_TOKEN), 0),
        F.array(F.lit(_CATCH_ALL_TOKEN)),
    )
    url_tokens = targets.withColumn("token", F.explode(tokens))

    candidates = skew_join(
        url_tokens, materialize(index_rules(rules, url_tokens)), "token"
    )
    precedence = F.struct(
        "priority", F.length("rule"), F.col("verdict") == BLOCK, "rule"
    )
    best_matches = (
        candidates.filter(F.regexp_like("target", "regex"))
        .groupBy("target")
        .agg(F.max_by(F.struct("rule", "verdict"), precedence).alias("winner"))
    )
    classified = join_lookup(
        pages, best_matches.select("target", "winner.*"), target=target
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    key_cols = ["rule", "verdict", "priority"]
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    # A host is always followed by the path or the end of the URL, so its last token is complete.
    normalized_rule = F.concat(host, F.when(path == "", "/").otherwise(path))
    complete_tokens = F.regexp_extract_all(normalized_rule, F.lit(_WHOLE_TOKEN), 0)
    rule_tokens = (
        rules.dropna(subset=["rule", "verdict"])
        .select(*key_cols, F.explode_outer(complete_tokens).alias("token"))
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    rule_tokens = skew_join(
        rule_tokens, url_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min_by(
        "token", F.struct(F.coalesce("count", F.lit(0)), "token")
    ).alias("token")
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _glob_to_regex(path, ".*"),
    )
    return rule_tokens.groupBy(*key_cols).agg(rarest_token).withColumn("regex", regex)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    """Convert a glob ``pattern``, in which only ``*`` is special, to a regular expression."""
    escaped = F.regexp_replace(pattern, r"[\\.^$|?+()\[\]{}]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
