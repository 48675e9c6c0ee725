import pytest

from codeweft import FolderStore, Source
from codeweft.plans import icd
from tests.support import (
    read_first_fields,
    make_list_tables,
    read_tree,
    records,
    to_sorted_rows,
    write_tree,
)

VOCABULARY = {
    "concept": records(
        "concept_id vocabulary_id concept_code",
        (1, "ICD10", "I21.0"),
        (2, "ICD10CM", "I21.0"),
        (3, "ICD10CM", "I21.01"),
        (11, "SNOMED", "S1"),
        (12, "SNOMED", "S2"),
        (13, "SNOMED", "S3"),
        (21, "Read", "G30"),
    ),
    "concept_relationship": records(
        "concept_id_1 concept_id_2", (1, 11), (2, 12), (3, 11), (3, 13), (13, 21)
    ),
    "aurum_medcode": records("medcodeid snomedctconceptid", ("7", "S1"), ("8", "S2")),
    "gold_medcode": records("medcode readcode", ("9", "G30")),
}


@pytest.mark.parametrize(
    ("wildcard", "of_x60"), [("all", []), ("trailing", ["X60", "X60.1"])]
)
def test_patterns_match_expected_codes(spark, make_tables, wildcard, of_x60):
    codes = ["I10", "I21", "I21.0", "I21.9", "X60", "X60.1"]
    expected = {
        "I21.0": ["I21.0"],
        "i21": ["I21", "I21.0", "I21.9"],
        "I21.X": ["I21.0", "I21.9"],
        "I10x": ["I10"],
        "I210": [],
        "X60.1": ["X60.1"],
        "X60": of_x60,
        "X": codes,
    }
    folder = make_tables(
        **make_list_tables({"icd_patterns/p.csv": expected}),
        concept=[
            {"concept_id": n, "vocabulary_id": "ICD10", "concept_code": code}
            for n, code in enumerate(codes)
        ],
    )
    matches_df = icd.icd_pattern_matches(spark, folder, wildcard=wildcard)
    assert to_sorted_rows(matches_df, "icd_pattern", "concept_code") == sorted(
        (pattern, code)
        for pattern, matched_codes in expected.items()
        for code in matched_codes
    )


def test_fallback_vocabulary_is_used_only_for_unmapped_codes(spark, make_tables, out):
    folder = make_tables(
        **make_list_tables({"icd_patterns/Heart Attack.csv": ["I21"]}), **VOCABULARY
    )
    icd.icd_to_aurum(spark, folder, out)
    assert read_first_fields(out / "icd_to_aurum") == {"heart attack.txt": ["7"]}

    link_file = read_tree(out / "icd_links_snomed")["link/heart attack_link.txt"]
    rows = [line.split("\t") for line in link_file.splitlines()]
    assert [(row[1], row[5], row[-1]) for row in rows] == [
        ("ICD10", "SnomedCTConceptId", "ICD10CM"),
        ("I21.0; I21.01", "S1", "0; 1"),
        ("I21.01", "S3", "1"),
    ]


def test_colliding_file_names_are_reported_and_not_merged(spark, make_tables, out):
    list_tables = make_list_tables(
        {"icd_patterns/MI.csv": ["I21.01"], "icd_patterns/mi.txt": ["I21.0"]}
    )
    links_df = icd.icd_links_snomed(
        spark, make_tables(**list_tables, **VOCABULARY), out
    )
    assert links_df.count() == 3
    assert read_first_fields(out / "icd_links_snomed") == {
        "link/mi_link.txt": ["I21.0"]
    }
    assert to_sorted_rows(spark.read.parquet(f"{out}/icd_name_collisions")) == [
        ("icd_patterns/MI.csv", "mi.txt", "icd_patterns/mi.txt"),
        ("icd_patterns/mi.txt", "mi.txt", "icd_patterns/mi.txt"),
    ]


def test_pattern_files_in_subfolders(spark, make_tables, tmp_path, out):
    text = 'ICD10 TERM,ICD10 CODE\n"Infarction, acute",I21\n'
    input_dir = write_tree(tmp_path / "in", {"Top.csv": text, "Sub/Inner.csv": text})
    source = Source(make_tables(**VOCABULARY), lists={"icd_patterns": input_dir})
    icd.icd_to_gold(spark, source, out, subfolders=True)
    assert read_first_fields(out / "icd_to_gold") == {
        "top.txt": ["9"],
        "Sub/inner.txt": ["9"],
    }
    link_files = read_tree(out / "icd_links_read")
    assert set(link_files) == {"link/top_link.txt", "Sub/link/inner_link.txt"}


def test_source_and_target_vocabularies_are_configurable(spark, make_tables, out):
    folder = make_tables(
        **make_list_tables({"icd_patterns/a.csv": ["I21.0"]}), **VOCABULARY
    )
    with pytest.raises(ValueError, match="targets must be"):
        icd.icd_links_one_vocabulary(spark, folder, out, targets=["OPCS4"])
    links_df = icd.icd_links_one_vocabulary(
        spark, folder, out, source_vocabulary="ICD10CM"
    )
    assert to_sorted_rows(links_df, "concept_code") == [("S2",)]
    assert set(read_tree(out / "icd10cm_links_snomed")) == {"link/a_link.txt"}
    assert read_tree(out / "icd10cm_links_read") == {}


def test_consolidation_appends_on_rerun(spark, tmp_path, out):
    files = {
        "a.csv": "ICD10 CODE,ICD10 TERM\n",
        "b.dat": 'ICD10 TERM,ICD10 CODE\n"Crohn\'s",K50\n',
    }
    source = Source(lists={"icd_patterns": write_tree(tmp_path / "in", files)})
    for _ in range(2):
        icd.consolidate_icd_lists(spark, source, out)
    stored_df = FolderStore(spark, out / "vocabulary").read("icd10_codes")
    assert to_sorted_rows(stored_df) == [(2, "b.dat", "Crohn's", "K50")] * 2
