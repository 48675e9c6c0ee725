from collections import Counter
from operator import itemgetter

import pytest

from codeweft import FilesRefused, Source
from codeweft.layouts import GOLD_PRODUCT
from codeweft.plans import sheets
from codeweft.plans.sheets_sql import OUTLINE_PATHS
from tests.plain_readers import read_product_extract
from tests.support import (
    to_multiset,
    make_raw_file,
    read_first_fields,
    read_tree,
    records,
    to_sorted_rows,
    run_sql,
    write_tree,
)

DICTIONARY = records(
    "medcodeid snomedctconceptid", ("1", "c1"), ("2", "c1"), ("3", "c1"), ("4", "c2")
)


def sheet(kind: str, *rows: dict) -> list[dict]:
    return [
        {"sheet": "s", "sheet_kind": kind, "row_no": n} | row
        for n, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(("rule", "written"), [("last", "4"), ("merge", "1231234")])
def test_repeated_category_follows_collision_rule(
    spark, make_tables, out, rule, written
):
    rows = records(
        "c0 c3", ("A", "c1"), (None, "c2"), ("a", "c1"), ("B", "c9"), ("A", "c2")
    )
    folder = make_tables(sheet_rows=sheet("category", *rows), aurum_medcode=DICTIONARY)
    sheets.category_codelists(spark, folder, out, on_collision=rule)
    assert read_first_fields(out / "category_codelists") == {"s/a.txt": list(written)}
    assert read_tree(out / "category_report") == {
        "s.txt": "filename\tcount\na\t6\nb\t0\na\t1\n"
    }
    assert to_sorted_rows(
        spark.read.parquet(f"{out}/category_set_aside"), "row_no"
    ) == [(2,)]


def test_reads_sheets_from_csv(spark, make_tables, tmp_path, out):
    files = {
        "frailty.csv": "category,term,old,concept\nFalls / trips - A/B x-y,t,,c1\n"
    }
    input_dir = write_tree(tmp_path / "in", files)
    source = Source(
        make_tables(aurum_medcode=DICTIONARY), sheets={"category": input_dir}
    )
    assert to_sorted_rows(sheets.category_report(spark, source, out)) == [
        ("frailty", 1, "falls_trips_a_b_x-y", 3, False)
    ]


def test_outline_paths_normalizes_names_and_quarantines_orphan_rows(
    spark, make_tables, out
):
    outline = sheet(
        "outline",
        {"c2": "A01", "c1": "Too early"},
        {"c0": "Blood, blood-forming - organs"},
        {"c3": "A01AA"},
        {"c2": " B01\n", "c1": "Anti->thrombotic\nagents"},
        {"c3": "B01AA", "c4": "Vit K"},
        {"c0": "Heart"},
        {"c3": "C07", "c4": "Beta-blockers, plain"},
    )
    paths_df = sheets.outline_paths(spark, make_tables(sheet_rows=outline), out)
    folder = "under_review/blood_blood_forming_organs/b01_antithromboticagents"
    assert to_sorted_rows(paths_df, "folder", "file_name") == [
        (folder, "b01aa_vit_k.txt"),
        (folder, "c07_beta_lockers_plain.txt"),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{out}/outline_set_aside"), "sheet", "row_no", "reason"
    ) == [
        ("s", 1, "folder_before_top_folder"),
        ("s", 3, "leaf_before_folder"),
    ]


def test_outline_codelists_rejects_path_traversal(spark, make_tables, out):
    outline = sheet(
        "outline",
        {"c0": "Blood", "c2": "B", "c3": "B01"},
        {"c3": "B02"},
        {"c0": "../../../..", "c2": "B", "c3": "B01"},
    )
    extract = make_raw_file(1, "atc", "x", b"ATC,prodcode\nB01,9\nB01,10\nB01AA,11\n")
    with pytest.warns(FilesRefused):
        sheets.outline_codelists(
            spark, make_tables(sheet_rows=outline, raw_files=[extract]), out
        )
    written = read_first_fields(out / "outline_codelists")
    assert written == {"s/under_review/blood/b_/b01_.txt": ["9", "10"]}
    rejected_df = spark.read.parquet(f"{out}/outline_codelists_refused")
    assert to_sorted_rows(rejected_df, "reason") == [("leaves_root",)]
    assert read_tree(out / "outline_report") == {
        "s.txt": "filename\tcode count\nb01_.txt\t2\nb02_.txt\t0\nb01_.txt\t2\n"
    }


@pytest.mark.filterwarnings("ignore::codeweft.FilesRefused")
def test_outline_codelists_matches_brute_force(spark, library, out):
    products = read_product_extract(library)
    latest_by_path = {}
    for leaf in sorted(
        run_sql(library, OUTLINE_PATHS).to_pylist(), key=itemgetter("row_no")
    ):
        matches = [product for product in products if product["atc"] == leaf["atc"]]
        if any(product["prodcode"] for product in matches):
            latest_by_path[leaf["sheet"], f"{leaf['folder']}/{leaf['file_name']}"] = (
                leaf["row_no"],
                matches,
            )
    expected = Counter(
        (
            sheet_name,
            row_no,
            path,
            *(product[column] for column in GOLD_PRODUCT.columns),
        )
        for (sheet_name, path), (row_no, matches) in latest_by_path.items()
        for product in matches
    )
    assert (
        expected
        and to_multiset(sheets.outline_codelists(spark, library, out)) == expected
    )


def test_outline_report_matches_brute_force(spark, library, out):
    atc_codes = [
        p["atc"] for p in read_product_extract(library) if p["prodcode"] and p["atc"]
    ]
    expected = Counter()
    for leaf in run_sql(library, OUTLINE_PATHS).to_pylist():
        exact_count = atc_codes.count(leaf["atc"])
        descendant_count = (
            sum(code.startswith(leaf["atc"]) for code in atc_codes) - exact_count
            if leaf["atc"]
            else 0
        )
        expected[
            leaf["sheet"],
            leaf["row_no"],
            leaf["file_name"],
            exact_count,
            descendant_count,
        ] += 1
    assert to_multiset(sheets.outline_report(spark, library, out)) == expected
