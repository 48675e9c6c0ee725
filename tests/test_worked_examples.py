"""Check job outputs against hand-computed results for a small code list library."""

from collections import Counter

import pytest

from tests.support import (
    to_multiset,
    day,
    make_list_tables,
    records,
    run_job,
    running_ahead,
    write_tables,
)

READ = "readcode/g/a.txt"
OTHER_READ = "readcode/g/b.txt"
AURUM = "snomed/g/a.txt"
PRODUCT_LIST_PATH = "prodcode/g/h/p.txt"


def make_aurum_line(
    code: str | None, concept_id: str, read_code: str | None, term: str
) -> dict:
    return {
        "code": code,
        "snomedctconceptid": concept_id,
        "alt_code": read_code,
        "term": term,
    }


TABLES = make_list_tables(
    {
        READ: ["A00", "A00", "M00", " B00", None],
        OTHER_READ: ["M00", "m00", {"code": "?", "alt_code": "3"}, "A"],
        "snomed_export/c.csv": ["s1", "s1", "s9"],
        AURUM: [
            make_aurum_line("1", "s1", "A00", "one"),
            make_aurum_line("2", "s2", "A00", "old"),
            make_aurum_line("3", "s0", "B00", "three"),
            make_aurum_line("4E+0", "s4", None, "four"),
            {"snomedctdescriptionid": "d1"},
        ],
        "snomed/g/b.txt": [make_aurum_line("1", "s1", "", "one")],
        PRODUCT_LIST_PATH: [{"code": "p1", "alt_code": "v1"}, "p2", "p2", "p3", None],
        "icd_patterns/i.csv": ["J1", "J1.0", "X6", "K99.9999999"],
        "icd10/g/x.txt": [{"code": "J", "term": "b"}, {"code": "J", "term": "b"}, "K"],
        "icd10/g/y.txt": ["K", {"code": "J", "term": "a"}],
    }
) | {
    "aurum_medcode": records(
        "medcodeid term cleansedreadcode snomedctconceptid snomedctdescriptionid",
        *[("1", "one", "A00", "s1", "d1")] * 2,
        ("2", "two", "A00", "s2", "d2"),
        ("3", "three", "B00", "s1", "d3"),
        ("4", "four", "Z00", "s4", "d4"),
    ),
    "gold_medcode": records(
        "medcode readcode clinicalevents testevents",
        ("1", "A00", 20, 10),
        ("2", "B00", 5, None),
        *[("3", "M00", None, 10)] * 2,
    ),
    "gold_prodcode": records(
        "prodcode dmdcode productname drugsubstancename",
        ("p1", "v1", "Pill", "Zinc"),
        ("p2", "a2", "Cream", None),
        ("p3", None, "DROPS", ""),
        ("p4", "v3", "Spray", "ZINC"),
    ),
    "aurum_prodcode": records(
        "prodcodeid dmdid productname",
        ("q1", "v1", "pill"),
        ("q2", "v2", "balm"),
        ("q3", "a3", "drops"),
        ("q4", "", "cream"),
    ),
    "dmd_products": records(
        "dmd_id dmd_level vpid",
        *[(f"v{number}", "VMP", None) for number in (1, 2, 3)],
        *[(f"a{number}", "AMP", f"v{number}") for number in (2, 3, 4)],
    ),
    "concept": records(
        "concept_id vocabulary_id concept_code",
        *[
            (1, "SNOMED", "s1"),
            (2, "SNOMED", "s2"),
            (5, "Read", "M00"),
            (6, "Read", "A00"),
        ],
        *[(10, "ICD10", "J1.0"), (11, "ICD10", "J1.1"), (12, "ICD10", "J1.2")],
        (13, "ICD10", "X60"),
    ),
    "concept_relationship": records(
        "relationship_id concept_id_1 concept_id_2",
        *[
            ("Maps to", *edge)
            for edge in [(5, 2), (10, 1), (1, 5), (1, 6), (11, 2), (99, 1)]
        ],
    ),
    "medcode_updates": records(
        "update_id change_type issued_at medcodeid cleansedreadcode snomedctconceptid",
        (1, "upsert", day(1), "1", "A00", "s1"),
        (2, "delete", day(2), "1", None, None),
        (3, "upsert", day(3), "1", "C00", "s1"),
    ),
}
# Five lists contain codes 1 and 2, and a sixth omits code 2.
SIBLING_LIST_TABLES = make_list_tables(
    {f"snomed/{n}.txt": "12" for n in range(5)} | {"snomed/short.txt": "1"}
)

EXPECTED = {
    "snomed_to_aurum": ("medcodeid", [("1",), ("3",)]),
    "aurum_to_gold": (
        "list_path medcode",
        [(AURUM, "1"), (AURUM, "2"), ("snomed/g/b.txt", "1")],
    ),
    "repair_read_codes": (
        "code repaired_code clue",
        [
            (" B00", "B00", "padding"),
            ("m00", "M00", "case"),
            ("?", "M00", "medcode"),
            ("A", "A00", "term_suffix"),
        ],
    ),
    "repair_aurum_ids": (
        "code repaired_code clue",
        [("4E+0", "4", "concept_and_term"), (None, "1", "description_id")],
    ),
    "list_omissions": (
        "list_path code rule_count confidence because_of",
        [("snomed/short.txt", "2", 1, round(5 / 6, 9), "1")],
    ),
    "read_ambiguous_rows": (
        "list_path medcodeid candidates",
        [(READ, "1", 2), (READ, "2", 2)],
    ),
    "missing_code_ranking": (
        "readcode list_count event_count priority",
        [
            ("M00", 2, 10, 1),
            (" B00", 1, 0, 2),
            ("?", 1, 0, 3),
            ("A", 1, 0, 4),
            ("m00", 1, 0, 5),
        ],
    ),
    "event_weighted_coverage": (
        "",
        [(READ, 3, 1, 40, 30, 0.75), (OTHER_READ, 4, 0, 10, 0, 0.0)],
    ),
    "recover_missing_codes": (
        "list_path readcode medcodeid",
        [(READ, "M00", "2"), (OTHER_READ, "M00", "2")],
    ),
    "read_round_trip": ("", [(READ, 1, 2, 1), (OTHER_READ, 0, 4, 0)]),
    "stale_list_lines": (
        "code finding list_value dictionary_value",
        [
            ("2", "term", "old", "two"),
            ("3", "concept", "s0", "s1"),
            ("4E+0", "unknown_id", None, None),
            (None, "no_id", None, None),
            ("1", "read_code", "", "A00"),
        ],
    ),
    "product_strategy_comparison": ("", [(PRODUCT_LIST_PATH, 4, 1, 2, 2, 1, 3)]),
    "snomed_gold_crosswalk": (
        "snomedctconceptid medcode entry_count medcodes_of_concept concepts_of_medcode",
        [("s1", "1", 1, 2, 2), ("s1", "2", 1, 2, 1), ("s2", "1", 1, 1, 2)],
    ),
    "product_name_crosswalk": ("", [("p1", "q1", "both"), ("p3", "q3", "name")]),
    "product_tiered_crosswalk": (
        "prodcode prodcodeid route",
        [("p1", "q1", "direct"), ("p2", "q2", "parent"), ("p4", "q3", "child")],
    ),
    "icd_pattern_audit": (
        "icd_pattern match_kind match_count trailing_match_count too_long",
        [
            ("J1", "prefix", 3, 3, False),
            ("J1.0", "exact", 1, 1, False),
            ("X6", "prefix", 0, 1, False),
            ("K99.9999999", "exact", 0, 0, True),
        ],
    ),
    "icd_mapping_gaps": (
        "concept_code gap",
        [("J1.1", "no_read"), ("J1.2", "no_snomed")],
    ),
    "icd_route_comparison": (
        "readcode route",
        [("A00", "both"), ("B00", "dictionary"), ("M00", "vocabulary")],
    ),
    "expand_by_substance": ("", [(PRODUCT_LIST_PATH, "p4", "Spray", "zinc")]),
    "catalog_load_products": (
        "list_id line_no prodcode productname",
        [
            (1, line_no, code, "")
            for line_no, code in enumerate(["p1", "p2", "p2", "p3", ""], 1)
        ],
    ),
    "catalog_rollup": (
        "",
        [
            ("readcode/g", 1, 0, 2, 9, 6),
            ("icd10/g", 1, 0, 2, 5, 2),
            ("prodcode/g", 1, 1, 1, 5, 3),
            ("prodcode/g/h", 2, 0, 1, 5, 3),
        ],
    ),
    "dictionary_history": (
        "medcodeid version_no cleansedreadcode valid_from valid_to",
        [
            ("1", 1, "A00", None, day(2)),
            ("1", 2, "C00", day(3), None),
            *[
                (medcodeid, 1, code, None, None)
                for medcodeid, code in zip("234", ["A00", "B00", "Z00"])
            ],
        ],
    ),
    "dictionary_integrity": (
        "",
        [
            ("read_not_in_gold", "Z00", 1),
            ("concept_unknown", "s4", 1),
            ("vmp_missing", "v4", 1),
            ("edge_source_unknown", "99", 1),
        ],
    ),
    "duplicate_lists": (
        "",
        [(f"icd10/g/{name}.txt", "icd10/g/x.txt", 2, 2) for name in "xy"],
    ),
    "folder_list_overlap": ("", [(AURUM, "snomed/g/b.txt", 4, 1, 1, "b_in_a")]),
    "code_usage_index": (
        "",
        [
            ("icd10", "J", 2, 3, 2, "a", "icd10/g/x.txt"),
            ("icd10", "K", 2, 2, 0, None, "icd10/g/x.txt"),
        ],
    ),
}
ICD10_LINES = [
    line for line in TABLES["list_rows"] if line["list_path"].startswith("icd10/")
]
TABLE_OVERRIDES = {
    "list_omissions": SIBLING_LIST_TABLES,
    "code_usage_index": {"list_rows": ICD10_LINES},
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run(job: str) -> Counter:
        (root / job).mkdir()
        tables_dir = write_tables(root / job, **TABLE_OVERRIDES.get(job, TABLES))
        return to_multiset(
            run_job(spark, job, tables_dir, root / job / "out"),
            *EXPECTED[job][0].split(),
        )

    with running_ahead(request, run) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(results, job):
    assert results[(job,)].result() == Counter(EXPECTED[job][1])
