"""Tests for the translation jobs' output files, reports and directory inputs."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from codeweft import FilesRefused, Source
from codeweft.layouts import AUDIT_REPORT, AURUM_MEDICAL, EXPANSION_REPORT
from codeweft.plans import expansion, library, quality, translation
from tests.plain_readers import parse_delimited_text
from tests.support import (
    read_first_fields,
    make_list_tables,
    read_tree,
    records,
    to_sorted_rows,
    write_tree,
)

AURUM = records(
    "medcodeid cleansedreadcode snomedctconceptid",
    ("1", "H33", "c1"),
    ("2", "H33", "c2"),
    ("3", "h33", "c1"),
    ("3", "h33", "c1"),
    ("4", None, "c3"),
)
GOLD = records("medcode readcode clinicalevents", ("10", "H33", 7))
GOLD_PRODUCTS = records(
    "prodcode dmdcode productname",
    ("1", "10", "a"),
    ("2", "", "B"),
    ("3", "30", "c"),
    ("4", "99", "a"),
)
AURUM_PRODUCTS = records(
    "prodcodeid dmdid productname", ("A", "10", "a"), ("B", "20", "b"), ("C", "", "c")
)
DICTIONARIES = {
    "aurum_medcode": AURUM,
    "gold_medcode": GOLD,
    "gold_prodcode": GOLD_PRODUCTS,
    "aurum_prodcode": AURUM_PRODUCTS,
}


def test_read_to_aurum_mirrors_input_tree_and_writes_report(spark, make_tables, out):
    lists = {
        "readcode/é x/mixed.txt": ["H33", "H33", "h33", "ZΩé", None],
        "readcode/z/fans out.txt": ["H33"],
        "readcode/a/unknown.txt": ["ZZZ"],
        "readcode/a/empty.txt": [],
        "readcode/_old/hidden.txt": ["H33"],
    }
    translation.read_to_aurum(
        spark, make_tables(**make_list_tables(lists), **DICTIONARIES), out
    )

    assert read_first_fields(out / "read_to_aurum") == {
        "é x/mixed.txt": ["1", "2", "3"],
        "z/fans out.txt": ["1", "2"],
    }
    assert (out / "read_to_aurum/z/fans out.txt").read_text().splitlines()[:2] == [
        "MedCodeId\tTerm\tOriginalReadCode\tCleansedReadCode\tSnomedCTConceptId\t"
        "SnomedCTDescriptionId\tRelease\tEmisCodeCategoryId",
        "1\t\t\tH33\tc1\t\t\t",
    ]
    assert (out / "read_to_aurum_report.txt").read_text("latin-1").splitlines() == [
        "Name\tConverted\tNot converted\tMissing readcodes\tDuplicated readcodes",
        "empty.txt\t0\t0\t\t",
        "fans out.txt\t2\t-1\t\tH33",
        "mixed.txt\t3\t1\tZ?é\tH33",
        "unknown.txt\t0\t1\tZZZ\t",
    ]


@pytest.mark.parametrize(
    ("job", "name", "layout"),
    [
        (translation.read_conversion_audit, "read_to_aurum_report.txt", AUDIT_REPORT),
        (expansion.expansion_report, "expansion_report.txt", EXPANSION_REPORT),
    ],
)
def test_streamed_reports_match_returned_rows(
    spark, sample, out, many_partitions, job, name, layout
):
    report_rows = to_sorted_rows(
        job(spark, sample, out), "name", "list_path", *layout.columns[1:]
    )
    expected = [
        [
            str(value).encode("latin-1", "replace").decode("latin-1")
            for value in (row[0], *row[2:])
        ]
        for row in report_rows
    ]
    assert (
        parse_delimited_text((out / name).read_bytes().decode("latin-1"), "\t")[1:]
        == expected
    )


def test_streamed_report_quotes_entire_field(spark, make_tables, out):
    list_tables = make_list_tables({"readcode/a.txt": ["A", 'B"', "C\tD", "H33"]})
    translation.read_conversion_audit(
        spark, make_tables(**list_tables, **DICTIONARIES), out
    )
    report = (out / "read_to_aurum_report.txt").read_text()
    assert report.endswith('\na.txt\t2\t2\t"A;B"";C\tD"\tH33\n')


def test_expansion_report_does_not_truncate_repeated_codes(spark, make_tables, out):
    lists = {
        "snomed/a.txt": [{"code": "1", "snomedctconceptid": "c1"}],
        "snomed/b.txt": ["3"] * 25_000,
    }
    expansion.expansion_report(
        spark, make_tables(**make_list_tables(lists), **DICTIONARIES), out
    )
    first_line = (out / "expansion_report.txt").read_text().splitlines()[1]
    assert first_line == "a_extra.txt\t1\tb.txt:" + ",".join(["3"] * 25_000)


def test_rerun_replaces_and_archives_previous_output(spark, make_tables, out):
    for name in ("first", "second"):
        tables_dir = make_tables(
            **make_list_tables({f"readcode/{name}.txt": ["h33"]}), **DICTIONARIES
        )
        translation.read_to_aurum(spark, tables_dir, out)
    assert read_first_fields(out / "read_to_aurum") == {"second.txt": ["3"]}
    assert len(list(out.glob("_replaced/*/read_to_aurum/first.txt"))) == 1


def test_reads_lists_from_directory_tree(spark, make_tables, tmp_path, out):
    files = {
        "a b+c.txt": "readcode\tmedcode\nh33\t5\n",
        "deep/er/_kept.txt": '\N{BYTE ORDER MARK}note\treadcode\r\n"x\ty"\tH33\r\n',
        "_old/skipped.txt": "no such header\n",
        "empty.txt": "",
        "notes.docx": b"\xff\xfe",
    }
    input_dir = write_tree(tmp_path / "in", files)
    source = Source(make_tables(**DICTIONARIES), lists={"readcode": input_dir})
    translation.read_to_aurum(spark, source, out)
    written_codes = read_first_fields(out / "read_to_aurum")
    assert written_codes == {"a b+c.txt": ["3"], "deep/er/_kept.txt": ["1", "2"]}
    with pytest.raises(ValueError, match="overlaps"):
        translation.read_to_aurum(spark, source, tmp_path / "in/converted")


def test_unreadable_list_fails_job_unless_skipped(spark, make_tables, tmp_path, out):
    files = {"good.csv": 'id,concept_code\n"1,2",H33\n', "bad.csv": "code\nH33\n"}
    list_dirs = {"read_export": write_tree(tmp_path / "in", files)}
    source = Source(make_tables(**DICTIONARIES), lists=list_dirs)
    with pytest.raises(ValueError, match=r"bad.csv \(no_concept_code\)"):
        translation.read_to_gold(spark, source, out)
    assert not out.exists()

    for skip_options in ({"skip_unreadable": True}, {"ignored_names": ["bad.csv"]}):
        translation.read_to_gold(spark, replace(source, **skip_options), out)
        assert read_first_fields(out / "read_to_gold") == {"good.csv": ["10"]}


def test_ignored_names_filter_stored_lists(spark, make_tables):
    tables_dir = make_tables(
        **make_list_tables({"readcode/a/notes.txt": [], "readcode/a/x.txt": []})
    )
    preview_df = library.preview_conversion(
        spark, Source(tables_dir, ignored_names=["notes.txt"])
    )
    assert to_sorted_rows(preview_df, "list_path") == [("readcode/a/x.txt",)]


def test_snomed_to_gold_writes_entry_once_per_concept(spark, make_tables, out):
    list_tables = make_list_tables({"snomed_export/a.csv": ["c1", "c2", "c2", "c3"]})
    translation.snomed_to_gold(spark, make_tables(**list_tables, **DICTIONARIES), out)
    assert read_first_fields(out / "snomed_to_gold") == {"a.csv": ["10", "10"]}
    report = (out / "snomed_to_gold_report.txt").read_text()
    assert report == "Name\tConverted\tNot converted\na.csv\t2\t2\n"


def test_matches_products_by_code_or_name(spark, make_tables, out):
    tables_dir = make_tables(
        **make_list_tables({"prodcode/p.txt": "1234"}), **DICTIONARIES
    )
    translation.products_by_code_or_name(spark, tables_dir, out)
    assert read_first_fields(out / "products_by_code_or_name") == {
        "p.txt": ["A", "A", "B"]
    }
    assert (
        (out / "products_by_code_or_name_report.txt")
        .read_text()
        .endswith("p.txt\t3\t1\n")
    )


def test_products_by_code_requires_only_dmdcode_column(
    spark, make_tables, tmp_path, out
):
    input_dir = write_tree(
        tmp_path / "in", {"p.txt": "dmdcode\tx\n10\t\n10\t\n\ty\n77\t\n"}
    )
    source = Source(make_tables(**DICTIONARIES), lists={"prodcode": input_dir})
    translation.products_by_code(spark, source, out)
    assert read_first_fields(out / "products_by_code") == {"p.txt": ["A"]}
    assert (out / "products_by_code_report.txt").read_text().endswith("p.txt\t1\t2\n")


def test_product_hierarchy_is_used_only_as_fallback(spark, make_tables, out):
    codes = {
        "direct": "P1",
        "parent": "P2",
        "orphan": "P3",
        "child": "V2",
        "sibling": "P5",
    }
    parents = {
        "P1": "V1",
        "P2": "V1",
        "P3": "V9",
        "P4": "V2",
        "P5": "V2",
        "V1": None,
        "V2": None,
    }
    tables_dir = make_tables(
        **make_list_tables({f"prodcode/{name}.txt": [name] for name in codes}),
        gold_prodcode=records("prodcode dmdcode", *codes.items()),
        aurum_prodcode=records(
            "prodcodeid dmdid", *zip("ABCD", ["P1", "V1", "V9", "P4"])
        ),
        dmd_products=[
            {"dmd_id": code, "vpid": parent, "dmd_level": "AMP" if parent else "VMP"}
            for code, parent in parents.items()
        ],
    )
    translation.products_by_hierarchy(spark, tables_dir, out)
    assert read_first_fields(out / "products_by_hierarchy") == {
        "direct.txt": ["A"],
        "parent.txt": ["B"],
        "child.txt": ["D"],
    }
    report = (out / "products_by_hierarchy_report.txt").read_text()
    assert report.startswith("Name\tConverted\tOriginal Count\nchild.txt\t1\t1\n")


def test_expansion_writes_extra_codes_to_sibling_files(spark, make_tables, out):
    lists = {
        "snomed/g/a.txt": [{"code": "1", "snomedctconceptid": "c1"}],
        "snomed/g/b.txt": ["3", "3"],
        "snomed/h/c.txt": ["3"],
        "readcode/r.txt": ["h33"],
    }
    tables_dir = make_tables(**make_list_tables(lists), **DICTIONARIES)
    expansion.expand_by_concept(spark, tables_dir, out)
    assert read_first_fields(out / "expand_by_concept") == {"g/a_extra.txt": ["3"]}
    assert (out / "expansion_report.txt").read_text().splitlines() == [
        "Name\tExtra code count\tCodes present in other files",
        "a_extra.txt\t1\tb.txt:3,3",
        "b_extra.txt\t0\t",
        "c_extra.txt\t0\t",
    ]
    expansion.convert_and_expand(spark, tables_dir, out)
    assert read_first_fields(out / "convert_and_expand") == {
        "r.txt": ["3"],
        "r_extra.txt": ["1"],
    }


def test_extra_codes_are_written_separately_on_path_collision(spark, make_tables, out):
    list_tables = make_list_tables(
        {"readcode/r.txt": ["H33"], "readcode/r_extra.txt": ["H33"]}
    )
    expansion.convert_and_expand(spark, make_tables(**list_tables, **DICTIONARIES), out)
    assert read_first_fields(out / "convert_and_expand")["r_extra.txt"] == ["1", "2"]
    collisions_df = spark.read.parquet(f"{out}/convert_and_expand_collisions")
    assert to_sorted_rows(collisions_df, "output_path", "origin", "written_to") == [
        ("r_extra.txt", "converted", "r_extra.txt"),
        ("r_extra.txt", "extra", "_displaced/r_extra.txt"),
    ]
    assert read_first_fields(out / "convert_and_expand")["_displaced/r_extra.txt"] == [
        "3"
    ]


def test_convert_library_fails_if_list_cannot_be_written(spark, make_tables, out):
    tables_dir = make_tables(
        **make_list_tables({f"readcode/{'é' * 130}.txt": ["H33"]}), **DICTIONARIES
    )
    with pytest.warns(FilesRefused), pytest.raises(ValueError, match="name_too_long"):
        library.convert_library(spark, tables_dir, out, jobs=["read_to_aurum"])
    assert not (out / "manifest").exists()


def test_exclude_codes_preserves_order_duplicates_and_headers(spark, make_tables, out):
    lists = {
        "snomed/a_extra.txt": ["3", "1", "1", "2", None],
        "snomed/a.txt": ["2", "2"],
        "snomed/b_extra.txt": ["5"],
        "snomed/b.txt": ["5"],
    }
    expansion.exclude_codes(spark, make_tables(**make_list_tables(lists)), out)
    written_codes = read_first_fields(out / "exclude_codes")
    assert written_codes == {"a_extra.txt": ["3", "1", "1"], "b_extra.txt": []}
    assert (out / "exclude_codes/b_extra.txt").read_text() == AURUM_MEDICAL.header


def test_compare_codelists_reports_code_and_order_differences(spark, make_tables, out):
    lists = {
        f"readcode/{name}.txt": codes
        for name, codes in dict(a="AAB", b="AB", c="AB").items()
    }
    for name, codes in dict(a="AC", b="BA", c="AB").items():
        lists[f"snomed/{name}.txt"] = [{"alt_code": code} for code in codes]
    quality.compare_codelists(spark, make_tables(**make_list_tables(lists)), out)
    assert (out / "compare_codelists.txt").read_text().splitlines()[1:] == [
        "readcode/a.txt\taurum_only\tC\t1",
        "readcode/a.txt\tread_only\tA\t1",
        "readcode/a.txt\tread_only\tB\t1",
        "readcode/b.txt\tposition\tA\t1",
        "readcode/b.txt\tposition\tB\t1",
    ]


def test_exported_files_match_returned_text(spark, awkward, out, many_partitions):
    file_texts = to_sorted_rows(
        library.export_codelists(spark, awkward, out), "list_path", "file_text"
    )
    expected = {path.removeprefix("snomed/"): text for path, text in file_texts}
    assert read_tree(out / "export_codelists") == expected


@pytest.fixture
def small_library(make_tables):
    lists = {
        "readcode/r.txt": ["H33"],
        "read_export/e.csv": ["H33"],
        "read_export/none.csv": [],
    }
    return make_tables(**make_list_tables(lists), **DICTIONARIES)


def test_convert_library_resumes_after_interruption(
    spark, small_library, out, monkeypatch
):
    jobs = ["read_to_aurum", "read_to_gold"]
    started_jobs = []
    jobs_to_fail = ["read_to_gold"]

    def make_conversion_spy(name: str) -> library.Conversion:
        conversion = library.CONVERSIONS[name]

        def run(*args):
            started_jobs.append(name)
            if name in jobs_to_fail:
                raise RuntimeError(f"{jobs_to_fail.pop()} was interrupted")
            return conversion.run(*args)

        return replace(conversion, run=run)

    monkeypatch.setattr(
        library, "CONVERSIONS", {name: make_conversion_spy(name) for name in jobs}
    )
    with pytest.raises(RuntimeError, match="interrupted"):
        library.convert_library(spark, small_library, out, jobs)
    assert not (out / "manifest").exists() and not (out / "read_to_gold").exists()

    started_jobs.clear()
    assert to_sorted_rows(library.convert_library(spark, small_library, out, jobs)) == [
        ("read_export/e.csv", "read_to_gold", 1, "read_to_gold/e.csv"),
        ("read_export/none.csv", "read_to_gold", 0, None),
        ("readcode/r.txt", "read_to_aurum", 2, "read_to_aurum/r.txt"),
    ]
    assert started_jobs == ["read_to_gold"]
    assert read_first_fields(out / "read_to_gold") == {"e.csv": ["10"]}

    started_jobs.clear()
    library.convert_library(spark, small_library, out, jobs)
    assert sorted(started_jobs) == jobs


def test_convert_library_validates_inputs_before_writing(spark, small_library, out):
    with pytest.raises(ValueError, match="jobs must be"):
        library.convert_library(spark, small_library, out, ["read_to_mars"])
    pq.write_table(
        pa.table({"medcode": ["1"]}), f"{small_library}/gold_medcode.parquet"
    )
    with pytest.raises(
        ValueError, match="gold_medcode lacks the required columns: readcode"
    ):
        library.convert_library(spark, small_library, out)
    assert not out.exists()
