"""Search the medical dictionaries for terms that contain all the words of a query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import words
from codeweft.operators.crosswalks import build_bridge_crosswalk
from codeweft.operators.joins import (
    compute_set_membership,
    skew_join,
    union_by_name,
    tiled_join,
)
from codeweft.operators.lists import drop_blank_keys
from codeweft.storage.scratch import materialize, materialize_all

_CATEGORY = ["sheet", "category"]
_ENTRY = ["dictionary", "entry_id"]


def build_draft_lists(
    sheet_rows: DataFrame, aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    """Return the dictionary entries matching each category's terms, with the first matching sheet row.

    An entry is ``covered`` if one of the category's concepts also maps to it.
    """
    sheet_rows = drop_blank_keys(sheet_rows, "c0").withColumnsRenamed(
        {"c0": "category", "c3": "concept"}
    )
    entries = union_by_name(
        aurum_medcode.selectExpr(
            "'aurum' AS dictionary", "medcodeid AS entry_id", "term"
        ),
        gold_medcode.selectExpr(
            "'gold' AS dictionary", "medcode AS entry_id", "readterm AS term"
        ),
    )
    entries, queries = materialize_all(
        _with_word_set_hash(entries.distinct(), "term", "text"),
        _with_word_set_hash(
            sheet_rows.select(*_CATEGORY, "row_no", "c1"), "c1", "query"
        ),
    )
    matches = match_all_words(
        queries.select("query", "words").distinct(),
        entries.select("text", "words").distinct(),
    )
    category_queries = queries.groupBy(*_CATEGORY, "query").agg(
        F.min("row_no").alias("row_no")
    )
    matched_texts = tiled_join(category_queries, materialize(matches), "query").groupBy(
        *_CATEGORY, "text"
    )
    matched_texts = materialize(
        matched_texts.agg(F.min("row_no").alias("first_row_no"))
    )
    matched_entries = tiled_join(matched_texts, entries.drop("words"), "text")

    concepts = (
        drop_blank_keys(sheet_rows, "concept").select(*_CATEGORY, "concept").distinct()
    )
    covered_entries = tiled_join(
        concepts, _index_entries_by_concept(aurum_medcode, gold_medcode), "concept"
    )
    join_keys = [*_CATEGORY, *_ENTRY]
    drafts = skew_join(
        matched_entries,
        compute_set_membership(join_keys, covered=covered_entries),
        join_keys,
        "left",
    )
    return drafts.select(
        *join_keys, "term", "first_row_no", F.isnotnull("covered").alias("covered")
    )


def match_all_words(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each ``query`` with every ``text`` that contains all of the query's ``words``.

    A query's two rarest words are its blocking key, so only texts containing both are compared.
    """
    text_words = texts.withColumn("word", F.explode("words"))
    query_word_counts = skew_join(
        queries.select("query", F.explode("words").alias("word")),
        text_words.groupBy("word").count(),
        "word",
        "left",
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    query_keys = query_word_counts.groupBy("query").agg(
        words_by_frequency[0].alias("word"),
        F.coalesce(F.get(words_by_frequency, 1), words_by_frequency[0]).alias("second"),
    )
    query_keys = materialize(
        query_keys.join(queries.withColumnRenamed("words", "wanted"), "query")
    )
    first_word_matches = skew_join(
        text_words, query_keys.select("word").distinct(), "word", "left_semi"
    )
    text_keys = first_word_matches.select(
        "text", "word", F.explode("words").alias("second")
    )
    text_keys = skew_join(
        text_keys, query_keys.select("word", "second").distinct(), ["word", "second"]
    )
    candidates = tiled_join(
        query_keys, materialize(skew_join(text_keys, texts, "text")), ["word", "second"]
    )
    return candidates.filter("size(array_except(wanted, words)) = 0").select(
        "query", "text"
    )


def _with_word_set_hash(df: DataFrame, term_col: str, output_col: str) -> DataFrame:
    """Tokenize ``term_col`` into ``words`` and add a hash of the word set; drop rows with no words."""
    tokenized_df = df.withColumn("words", F.sort_array(words(term_col))).filter(
        "size(words) > 0"
    )
    return tokenized_df.withColumn(
        output_col, F.unhex(F.md5(F.array_join("words", " ")))
    )


def _index_entries_by_concept(
    aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    concept_sql = "snomedctconceptid AS concept"
    gold_crosswalk = build_bridge_crosswalk(
        aurum_medcode, gold_medcode.select("medcode", "readcode")
    )
    entries = union_by_name(
        aurum_medcode.selectExpr(
            "'aurum' AS dictionary", "medcodeid AS entry_id", concept_sql
        ),
        gold_crosswalk.selectExpr(
            "'gold' AS dictionary", "medcode AS entry_id", concept_sql
        ),
    )
    return materialize(entries.distinct())
