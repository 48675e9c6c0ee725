from collections import Counter, defaultdict

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from codeweft.models import categories, suggestions, topics
from codeweft.operators.lists import filter_visible_coded_lines
from codeweft.plans import learning
from codeweft.plans.quality_sql import READ_AMBIGUOUS_ROWS
from codeweft.plans.scopes_sql import AURUM_LIST
from codeweft.sources.inputs import open_inputs
from codeweft.storage.scratch import materialize
from tests.support import (
    to_multiset,
    make_list_tables,
    read_table,
    records,
    to_sorted_rows,
    run_sql,
    measure_shuffled_rows,
)


def test_category_model_beats_majority_class_baseline(spark, sample, out):
    predictions = to_sorted_rows(learning.predict_code_category(spark, sample, out))
    held_out = [(label, prediction) for _, label, prediction in predictions if label]
    accuracy = sum(label == prediction for label, prediction in held_out) / len(
        held_out
    )
    baseline_accuracy = Counter(label for label, _ in held_out).most_common(1)[0][
        1
    ] / len(held_out)
    assert accuracy >= baseline_accuracy + 0.2
    assert to_sorted_rows(spark.read.parquet(f"{out}/category_model_report")) == [
        (len(held_out), pytest.approx(accuracy), pytest.approx(baseline_accuracy))
    ]

    entries_df = spark.read.parquet(f"{sample}/aurum_medcode.parquet")
    rescored_df = categories.predict(
        spark.read.parquet(f"{out}/category_model"), entries_df
    )
    category_by_id = dict(
        to_sorted_rows(rescored_df, "medcodeid", "predicted_category")
    )
    assert all(
        category_by_id[medcodeid] == prediction
        for medcodeid, _, prediction in predictions
    )


def test_every_unlabelled_or_held_out_entry_gets_a_category(spark, awkward, out):
    predictions = to_sorted_rows(learning.predict_code_category(spark, awkward, out))
    expected_sql = """SELECT DISTINCT medcodeid, nullif(emiscodecategoryid, '') AS known
                FROM aurum_medcode WHERE known IS NULL OR right(medcodeid, 1) IN ('0', '5')"""
    assert [row[:2] for row in predictions] == sorted(
        to_multiset(run_sql(awkward, expected_sql))
    )
    assert {row[2] for row in predictions} <= {"1", "2"}


def test_product_matching_meets_holdout_accuracy_threshold(spark, sample, out):
    predictions = to_sorted_rows(learning.learn_product_matches(spark, sample, out))
    gold_to_dmd = {
        row["prodcode"]: row["dmdcode"] for row in read_table(sample, "gold_prodcode")
    }
    aurum_to_dmd = {
        row["prodcodeid"]: row["dmdid"] for row in read_table(sample, "aurum_prodcode")
    }
    is_correct = [
        aurum_to_dmd.get(predicted_id) == gold_to_dmd[prodcode]
        for prodcode, held_out, predicted_id, _ in predictions
        if held_out and gold_to_dmd[prodcode] in aurum_to_dmd.values()
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct) > 0
    assert to_sorted_rows(spark.read.parquet(f"{out}/product_model_report")) == [
        (len(is_correct), pytest.approx(sum(is_correct) / len(is_correct)))
    ]
    assert LogisticRegressionModel.load(f"{out}/product_model").numClasses == 2


def test_every_target_product_gets_one_row(spark, awkward, out):
    predictions = to_sorted_rows(learning.learn_product_matches(spark, awkward, out))
    expected_sql = """SELECT DISTINCT prodcode, coalesce(dmdcode, '') <> '' AS coded
                FROM gold_prodcode WHERE NOT coded OR right(prodcode, 1) IN ('0', '5')"""
    assert [row[:2] for row in predictions] == sorted(
        to_multiset(run_sql(awkward, expected_sql))
    )
    for *_, match, score in predictions:
        assert score is None if match is None else 0 <= score <= 1


def test_suggestions_recover_held_out_codes(spark, library, out):
    lists_sql = f"""SELECT list_path, list(code ORDER BY line_no) AS codes FROM list_rows
                WHERE {AURUM_LIST} AND code <> '' GROUP BY list_path"""
    codes_by_list = {
        row["list_path"]: row["codes"]
        for row in run_sql(library, lists_sql).to_pylist()
    }
    held_out = {
        path: codes[0] for path, codes in codes_by_list.items() if len(set(codes)) >= 5
    }
    training_codes = {
        path: set(codes) - {held_out.get(path)} for path, codes in codes_by_list.items()
    }

    suggestions_by_list = defaultdict(list)
    for path, *suggestion in to_sorted_rows(
        learning.suggest_list_codes(spark, library, out)
    ):
        suggestions_by_list[path].append(suggestion)
    hits = 0
    for path, list_suggestions in suggestions_by_list.items():
        ranks, suggested_codes, scores = zip(*list_suggestions)
        assert (
            ranks == tuple(range(1, len(set(suggested_codes)) + 1)) and len(ranks) <= 10
        )
        assert list(scores) == sorted(scores, reverse=True)
        assert (
            set(suggested_codes)
            <= set().union(*training_codes.values()) - training_codes[path]
        )
        hits += held_out.get(path) in suggested_codes
    assert hits >= 0.15 * len(held_out) > 0
    assert to_sorted_rows(spark.read.parquet(f"{out}/suggestion_model_report")) == [
        (len(held_out), pytest.approx(hits / len(held_out)))
    ]


def test_ambiguous_code_is_resolved_by_list_context(spark, make_tables):
    folder = make_tables(
        **make_list_tables(
            {"readcode/lungs.txt": ["COLD", "H3"], "readcode/nose.txt": ["COLD", "H0"]}
        ),
        gold_medcode=records(
            "medcode readcode readterm",
            ("1", "COLD", "Cold"),
            ("2", "H3", "Chronic obstructive airways disease"),
            ("3", "H0", "Viral rhinitis"),
        ),
        aurum_medcode=records(
            "medcodeid cleansedreadcode snomedctconceptid term",
            ("a", "COLD", "copd", "COLD - chronic obstructive disease"),
            ("b", "COLD", "copd", "COPD"),
            ("c", "COLD", "coryza", "Common viral cold"),
            ("d", "H3", "copd", "Chronic obstructive airways disease"),
        ),
    )
    chosen_df = learning.resolve_ambiguous_codes(spark, folder).filter("chosen")
    assert to_sorted_rows(chosen_df, "list_path", "medcodeid") == [
        ("readcode/lungs.txt", "a"),
        ("readcode/lungs.txt", "b"),
        ("readcode/nose.txt", "c"),
    ]


def test_every_ambiguous_code_has_a_chosen_candidate(spark, library):
    resolved_df = learning.resolve_ambiguous_codes(spark, library)
    candidates_sql = (
        f"SELECT list_path, cleansedreadcode, medcodeid FROM ({READ_AMBIGUOUS_ROWS})"
    )
    expected = to_multiset(run_sql(library, candidates_sql))
    assert to_multiset(resolved_df, "list_path", "readcode", "medcodeid") == expected
    chosen_keys = to_multiset(resolved_df.filter("chosen"), "list_path", "readcode")
    assert set(chosen_keys) == {candidate[:2] for candidate in expected}


def test_lists_in_different_coding_systems_share_a_topic(spark, make_tables):
    conditions = {100 * n: f"Condition {n}" for n in range(1, 7)}
    snomed_names = {1: "Any disorder"} | conditions
    parents = {
        child: parent
        for parent in conditions
        for child in range(parent + 1, parent + 4)
    }
    snomed_names |= {child: f"Detail {child}" for child in parents}
    concept_rows = [
        (concept_id, "SNOMED", f"s{concept_id}", name)
        for concept_id, name in snomed_names.items()
    ]
    concept_rows.append((9, "ICD10", "J45", None))
    edges = [
        ("Is a", *pair) for pair in (parents | dict.fromkeys(conditions, 1)).items()
    ]
    lists = {
        f"snomed_export/{parent}.csv": [f"s{parent + n}" for n in range(4)]
        for parent in conditions
    }
    lists |= {
        "readcode/x/narrow.txt": ["H33"],
        "snomed/y/pair.txt": ["m1", "m2", "unknown"],
        "icd_patterns/other.csv": ["j45.X"],
        "snomed_export/mixed.csv": [f"s{parent}" for parent in conditions],
    }
    folder = make_tables(
        **make_list_tables(lists),
        concept=records(
            "concept_id vocabulary_id concept_code concept_name", *concept_rows
        ),
        concept_relationship=records(
            "relationship_id concept_id_1 concept_id_2", *edges, ("Maps to", 9, 202)
        ),
        aurum_medcode=records(
            "medcodeid cleansedreadcode snomedctconceptid",
            ("m1", "H33", "s101"),
            ("m2", "", "s102"),
        ),
    )
    clustered_df = learning.cluster_lists_by_topic(spark, folder)
    groups = dict(to_sorted_rows(clustered_df, "list_path", "proposed_group"))
    assert groups.keys() == lists.keys()
    assert (
        groups["readcode/x/narrow.txt"]
        == groups["snomed/y/pair.txt"]
        == "condition_1_s100"
    )
    assert (
        groups["icd_patterns/other.csv"]
        == groups["snomed_export/200.csv"]
        == "condition_2_s200"
    )
    assert groups["snomed_export/mixed.csv"] is None


def test_topics_match_labels_derived_from_file_names(spark, sample):
    """File names and terms are not clustering features, so they serve as held-out labels.

    Many lists are named after a condition that covers only a small share of their codes, so a
    file name is used as a label only when most of the list's terms mention it.
    """
    labels_sql = """
        SELECT list_path, word FROM (
            SELECT list_path, count(*) OVER (PARTITION BY list_path) AS lines,
                   unnest(list_distinct(regexp_extract_all(lower(term), '[a-z]{7,}'))) AS word
            FROM list_rows
        ) WHERE contains(lower(split_part(list_path, '/', -1)), word)
        GROUP BY list_path, word, lines HAVING 2 * count(*) > lines"""
    topic_by_list = dict(
        to_sorted_rows(
            learning.cluster_lists_by_topic(spark, sample), "list_path", "topic_name"
        )
    )
    is_correct = [
        (topic_by_list[path] or "").lower() == condition
        for path, condition in to_multiset(run_sql(sample, labels_sql))
        if path in topic_by_list
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct) > 100


def test_topic_clustering_handles_cycles_and_blank_values(spark, awkward):
    assert set(
        to_multiset(
            learning.cluster_lists_by_topic(spark, awkward), "list_path"
        ).values()
    ) == {1}


def test_category_model_retains_rare_tokens(spark):
    common_df = spark.range(600_000).selectExpr(
        "'w' || id div 2 AS term", "'usual' AS known_category"
    )
    rare_df = spark.sql("SELECT 'seldom' AS term, 'rare' AS known_category")
    predictions_df = categories.predict(
        categories.train(common_df.union(rare_df)), rare_df
    )
    assert to_sorted_rows(predictions_df, "predicted_category") == [("rare",)]


def test_same_name_products_are_disambiguated_by_route(spark, make_tables, out):
    columns = "productname drugsubstancename substancestrength formulation routeofadministration"
    products = [
        (
            f"{index}{suffix}",
            f"d{index}{route}",
            f"{name} drops",
            name,
            "1%",
            "drops",
            route,
        )
        for index, name in enumerate(["alphazol", "betamide", "gammacin", "deltaprine"])
        for suffix, route in ((1, "oral"), (2, "ocular"))
    ]
    folder = make_tables(
        aurum_prodcode=records(f"prodcodeid dmdid {columns}", *products),
        gold_prodcode=records(
            f"prodcode dmdcode {columns}", *products[2:], ("9", None, *products[1][2:])
        ),
    )
    assert to_sorted_rows(
        learning.learn_product_matches(spark, folder, out), "prodcodeid"
    ) == [("02",)]


def test_oversized_cluster_is_split_and_retains_rare_codes(spark):
    codes_expr = "explode(array_append(sequence(1000L, 1030L), id)) AS code"
    members_df = spark.range(300).selectExpr("string(id) AS list_path", codes_expr)
    assignments_df = suggestions.assign_clusters(members_df)
    assert (
        suggestions.train(members_df, assignments_df).select("code").distinct().count()
        == 331
    )
    assert (
        max(to_multiset(assignments_df, "cluster").values())
        <= 3 * suggestions.LISTS_PER_CLUSTER
    )


def test_suggestions_are_exact_without_shuffling_a_row_per_code(spark):
    codes_by_list = {
        f"list{n}": {f"c{code}" for code in range(20 * n, 20 * n + 800)}
        for n in range(24)
    }
    rows = [(path, code) for path, codes in codes_by_list.items() for code in codes]
    members_df = spark.createDataFrame(rows, "list_path string, code string")
    assignments_df = materialize(suggestions.assign_clusters(members_df))

    def train_and_suggest():
        model_df = materialize(suggestions.train(members_df, assignments_df))
        return suggestions.suggest_codes(model_df, members_df, assignments_df, 10)

    suggestions_df, shuffled_rows = measure_shuffled_rows(train_and_suggest)
    clusters = defaultdict(list)
    scores_by_list = defaultdict(Counter)
    for path, cluster in to_sorted_rows(assignments_df):
        clusters[cluster].append(path)
    for paths in clusters.values():
        counts = Counter(code for path in paths for code in codes_by_list[path])
        for path in paths:
            scores_by_list[path].update(
                {c: counts[c] / len(paths) for c in counts.keys() - codes_by_list[path]}
            )
    expected = []
    for path, score_sums in scores_by_list.items():
        ranked = sorted(
            (-round(s / suggestions.NUM_HASH_FUNCTIONS, 9), c)
            for c, s in score_sums.items()
        )
        expected += [
            (path, rank, code, -score)
            for rank, (score, code) in enumerate(ranked[:10], 1)
        ]
    assert to_sorted_rows(suggestions_df) == sorted(expected) and len(expected) == 240
    assert shuffled_rows < len(rows)


def test_icd_pattern_expands_to_all_descendant_codes(spark, make_tables):
    concept_rows = [
        (1, "SNOMED", "s1"),
        (2, "SNOMED", "s2"),
        (8, "ICD10", "J45.1"),
        (9, "ICD10", "K00"),
    ]
    folder = make_tables(
        **make_list_tables(
            {"icd_patterns/a.csv": ["J45"], "icd_patterns/all.csv": ["X"]}
        ),
        concept=records("concept_id vocabulary_id concept_code", *concept_rows),
        concept_relationship=records(
            "relationship_id concept_id_1 concept_id_2",
            ("Maps to", 8, 1),
            ("Maps to", 9, 2),
        ),
    )
    lines_df, *lookup_dfs = open_inputs(spark, folder).tables(
        "list_rows", "aurum_medcode", "concept", "concept_relationship"
    )
    assert to_sorted_rows(
        topics.get_list_concepts(filter_visible_coded_lines(lines_df), *lookup_dfs)
    ) == [
        ("icd_patterns/a.csv", 1),
        ("icd_patterns/all.csv", 1),
        ("icd_patterns/all.csv", 2),
    ]


def test_topics_too_small_for_a_list_are_pruned(spark, make_tables):
    edges = [("Is a", n, n + 20 if n <= 60 else 0) for n in range(1, 81)]
    folder = make_tables(
        concept=records(
            "concept_id vocabulary_id", *[(n, "SNOMED") for n in range(81)]
        ),
        concept_relationship=records(
            "relationship_id concept_id_1 concept_id_2", *edges
        ),
    )
    graph_dfs = open_inputs(spark, folder).tables("concept", "concept_relationship")
    members_df = spark.range(10_000).selectExpr(
        "id div 20 AS list_path", "id % 20 + 1 AS concept_id"
    )
    assignments_df, shuffled_rows = measure_shuffled_rows(
        lambda: topics.assign_topics(members_df, *graph_dfs)
    )
    assert to_sorted_rows(assignments_df) == [(n, 0, 1.0) for n in range(500)]
    assert shuffled_rows < 30_000


def test_topic_at_minimum_size_is_retained(spark, make_tables):
    graph_dfs = open_inputs(spark, make_tables()).tables(
        "concept", "concept_relationship"
    )
    members_df = spark.range(11).selectExpr(
        "if(id < 5, 'five', 'six') list_path", "id concept_id"
    )
    assert to_sorted_rows(topics.assign_topics(members_df, *graph_dfs)) == [
        ("five", 4, 0.2)
    ]
