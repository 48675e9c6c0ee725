"""Test drafting, publishing and applying codelists. All patient data is synthetic."""

from codeweft import Destination
from codeweft.plans import studies
from tests.support import (
    day,
    read_first_fields,
    make_list_tables,
    read_tree,
    records,
    to_sorted_rows,
)

AURUM = records(
    "medcodeid cleansedreadcode snomedctconceptid term",
    ("1", "H33", "s1", "Asthma, acute"),
    ("2", "H34", "s2", "ACUTE severe asthma"),
    ("3", None, "s3", "Asthmatic acute"),
    ("4", None, "s4", None),
)
LIBRARY = {
    "readcode/lungs/a.txt": ["H33", "H34"],
    "snomed/lungs/a.txt": ["2", "3", "unknown"],
    "snomed/lungs/b.txt": ["1"],
    "readcode/lungs/exclusions/old/x.txt": ["H33"],
    "snomed/lungs/exclusions/y.txt": ["1"],
    "snomed/heart/c.txt": ["1"],
}


def test_search_matches_all_words_in_any_order(spark, make_tables, out):
    folder = make_tables(
        aurum_medcode=AURUM * 2,
        gold_medcode=records(
            "medcode readcode readterm",
            ("7", "H33", "acute asthma NOS"),
            ("8", "X", "Severe"),
        ),
        sheet_rows=records(
            "sheet sheet_kind row_no c0 c1 c3",
            ("s", "category", 1, "Lungs", "severe", None),
            ("s", "category", 2, "Other", "--", "s2"),
            ("s", "category", 3, "Lungs", "Acute asthma", "s1"),
        ),
    )
    drafts_df = studies.search_codelists(spark, folder, out)
    assert to_sorted_rows(drafts_df, "entry_id", "first_row_no", "covered") == [
        ("1", 3, True),
        ("2", 1, False),
        ("7", 3, True),
        ("8", 1, False),
    ]


def test_publish_merges_lists_applies_exclusions_and_preserves_ids(
    spark, make_tables, out, store
):
    store.commit(
        {
            "aurum_group": spark.sql(
                "SELECT 5 group_id, 'lungs' group_name, int(NULL) father_id"
            ),
            "aurum_list": spark.sql(
                "VALUES (7, 'a.txt', 5), (8, 'b.txt', 5), (9, 'z', 5)"
                " t(list_id, list_name, group_id)"
            ),
            "codes": spark.sql(
                "VALUES (7, 'old'), (8, 'old'), (9, 'theirs') t(list_id, code)"
            ),
        }
    )
    omitted_columns = (
        "term originalreadcode cleansedreadcode snomedctconceptid snomedctdescriptionid"
    )
    columns = dict.fromkeys(
        [*omitted_columns.split(), "release_tag", "emiscodecategoryid"]
    )
    name_overrides = {
        "tables": {"code": "codes"},
        "columns": columns | {"medcodeid": "code"},
    }
    folder = make_tables(**make_list_tables(LIBRARY), aurum_medcode=AURUM)
    for _ in range(2):
        merged_df = studies.publish_aurum_library(
            spark, folder, out, store, **name_overrides
        )

    first_exclusion = "lungs/exclusions/old/x.txt"
    assert to_sorted_rows(
        merged_df, "relative_path", "medcodeid", "origin", "excluded_by"
    ) == [
        ("heart/c.txt", "1", "hand_kept", None),
        ("lungs/a.txt", "1", "translated", first_exclusion),
        ("lungs/a.txt", "2", "both", None),
        ("lungs/a.txt", "3", "hand_kept", None),
        ("lungs/b.txt", "1", "hand_kept", first_exclusion),
        (first_exclusion, "1", "translated", None),
        ("lungs/exclusions/y.txt", "1", "hand_kept", None),
    ]
    written = read_first_fields(out / "publish_aurum_library")
    assert written["lungs/a.txt"] == ["2", "3"] and "lungs/b.txt" not in written
    assert (out / "read_to_aurum_report.txt").exists()
    assert to_sorted_rows(store.read("aurum_group")) == [
        (5, "lungs", None),
        (6, "heart", None),
        (7, "exclusions", 5),
        (8, "old", 7),
    ]
    inserted_rows = [(list_id, "1") for list_id in (10, 11, 12)]
    assert to_sorted_rows(store.read("codes")) == [
        (7, "2"),
        (7, "3"),
        (9, "theirs"),
        *inserted_rows,
    ]


def test_explicit_pairs_override_exclusion_folders(spark, make_tables, out):
    folder = make_tables(**make_list_tables(LIBRARY), aurum_medcode=AURUM)
    pairs = [("heart/c.txt", "lungs/a.txt")]
    merged_df = studies.publish_aurum_library(spark, folder, out, pairs=pairs)
    excluded_df = merged_df.dropna(subset="excluded_by")
    assert to_sorted_rows(excluded_df, "relative_path", "excluded_by") == [
        ("heart/c.txt", "lungs/a.txt")
    ]


def test_hospital_codelists_use_nearest_mapped_concepts(spark, make_tables, out):
    concepts = [(n, "SNOMED", f"s{n}", None) for n in range(1, 10)]
    concepts += [(11, "ICD10", "J1", "own"), (12, "ICD10", "J2", "near")]
    concepts += [(13, "OPCS4", "E3", "tied"), (14, "ICD10", "J4", "far")]
    concepts += [(15, "ICD10", "R", "top"), (16, "ICD10CM", "C", "")]
    parent_edges = [
        (1, 5),
        (2, 5),
        (2, 6),
        (2, 7),
        (7, 8),
        (5, 9),
        (6, 9),
        (8, 9),
        (3, 9),
    ]
    mappings = [(11, 1), (12, 5), (13, 6), (14, 8), (15, 9), (16, 3)]
    folder = make_tables(
        **make_list_tables({"snomed/g/a.txt": "123", "snomed/b.txt": "34"}),
        aurum_medcode=AURUM,
        concept=records(
            "concept_id vocabulary_id concept_code concept_name", *concepts
        ),
        concept_relationship=records(
            "relationship_id concept_id_1 concept_id_2",
            *[("Is a", *pair) for pair in parent_edges],
            *[("Maps to", *pair) for pair in mappings],
        ),
    )
    result_df = studies.hospital_codelists(spark, folder, out)
    assert to_sorted_rows(result_df, "concept_name", "distance") == [
        ("near", 1),
        ("own", 0),
        ("tied", 1),
    ]
    links = read_tree(out / "hospital_links")["OPCS4/g/a_link.txt"]
    assert links.splitlines()[1] == "E3\ttied\ts2\t\t1"

    studies.hospital_codelists(
        spark, folder, Destination(out / "plain", ".tsv", link_files=False)
    )
    assert read_tree(out / "plain") == {
        "hospital_codelists/ICD10/g/a.tsv": "code\tterm\nJ1\town\nJ2\tnear\n",
        "hospital_codelists/OPCS4/g/a.tsv": "code\tterm\nE3\ttied\n",
    }


def test_cohorts_include_first_and_last_match_per_patient(spark, make_tables, out):
    observations = [
        (1, day(2), "2"),
        (1, day(2), "1"),
        (1, day(5), "2"),
        (1, day(5), "2"),
    ]
    observations += [
        (1, day(0), "9"),
        (2, day(1), "3"),
        (2, None, "1"),
        (None, day(1), "1"),
    ]
    folder = make_tables(
        **make_list_tables({"snomed/a.txt": "122", "snomed/b.txt": "23"}),
        observations=records("patient_id observed_at medcodeid", *observations),
    )
    assert to_sorted_rows(studies.codelist_cohorts(spark, folder, out)) == [
        ("snomed/a.txt", 1, 4, 2, day(2), day(5), "1"),
        ("snomed/b.txt", 1, 3, 1, day(2), day(5), "2"),
        ("snomed/b.txt", 2, 1, 1, day(1), day(1), "3"),
    ]
