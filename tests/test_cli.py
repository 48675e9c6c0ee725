import json

import pytest

from codeweft import DatabaseStore
from codeweft.cli import main
from codeweft.jobs import JOBS
from tests.support import (
    read_first_fields,
    make_list_tables,
    records,
    to_sorted_rows,
    write_tree,
)


def test_lists_all_jobs_when_no_job_is_given(capsys):
    main([])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    }
    assert listed_jobs == set(JOBS)


def test_describe_prints_job_options(capsys):
    main(["similar_product_names", "--describe"])
    assert "--set edits=2" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["read_to_aurum"], "needs --output"),
        (["duplicate_lists", "--set", "colour=red"], "colour"),
        (["duplicate_lists", "--separator", "reed=;"], "none of the libraries"),
        (["no_such_job"], "invalid choice"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_translates_folder_of_lists(spark, make_tables, tmp_path, out):
    tables = make_tables(gold_medcode=records("medcode readcode", ("1", "H33")))
    input_dir = write_tree(tmp_path / "in", {"a.csv": "concept_code\nH33\n"})
    main(
        [
            "read_to_gold",
            f"--tables={tables}",
            f"--lists=read_export={input_dir}",
            f"--output={out}",
        ]
    )
    assert read_first_fields(out / "read_to_gold") == {"a.csv": ["1"]}


def test_writes_result_as_parquet(spark, make_tables, out):
    tables = make_tables(**make_list_tables({"icd10/a.txt": "AAAB"}))
    main(
        [
            "approx_frequent_codes",
            f"--tables={tables}",
            "--set=share=0.6",
            f"--output={out}",
        ]
    )
    assert to_sorted_rows(spark.read.parquet(f"{out}/approx_frequent_codes")) == [
        ("icd10", "A", 3, 4)
    ]


def test_writes_tables_to_database(spark, make_tables, tmp_path, out, database):
    (tmp_path / "database.json").write_text(json.dumps({"url": database.url}))
    tables = make_tables(gold_medcode=records("medcode readcode", ("1", "H33")))
    store_arg = f"--store-database={tmp_path}/database.json"
    main(["dictionary_snapshot", f"--tables={tables}", store_arg, f"--output={out}"])
    assert to_sorted_rows(
        DatabaseStore(spark, database).read("gold_medcode"), "readcode"
    ) == [("H33",)]


def test_applies_input_and_output_options(spark, make_tables, tmp_path, out):
    tables = make_tables(
        aurum_medcode=records("medcodeid cleansedreadcode", ("1", "H33"))
    )
    input_dir = write_tree(
        tmp_path / "in", {"a.lst": "n;Code\n1;H33\n", "b.txt": "n;Code\n1;H33\n"}
    )
    arguments = [
        "read_to_aurum",
        f"--tables={tables}",
        f"--lists=readcode={input_dir}",
        "--ending=.tsv",
    ]
    arguments += [
        "--key-column=readcode=Code",
        "--separator=readcode=;",
        f"--output={out}",
    ]

    main([*arguments, "--endings=readcode=.lst", "--no-report"])
    assert read_first_fields(out) == {"read_to_aurum/a.tsv": ["1"]}
    main([*arguments, "--report-name=audit.tsv", f"--report-folder={tmp_path}/reports"])
    assert read_first_fields(tmp_path / "reports") == {"audit.tsv": ["b.txt"]}

    write_tree(tmp_path / "in", {"a.txt": "n;Code\n1;H33\n"})
    with pytest.raises(ValueError, match="2 lists would be a.tsv"):
        main([*arguments, "--endings=readcode=.lst,.txt"])


def test_exclude_codes_accepts_arbitrary_list_pairs(spark, make_tables, out):
    tables = make_tables(
        **make_list_tables({"snomed/a.txt": "123", "snomed/x/b.txt": "2"})
    )
    pairs_arg = '--set=pairs=[["a.txt", "x/b.txt"]]'
    main(["exclude_codes", f"--tables={tables}", pairs_arg, f"--output={out}"])
    assert read_first_fields(out / "exclude_codes") == {"a.txt": ["1", "3"]}


def test_rejected_files_fail_the_command(spark, make_tables, out):
    tables = make_tables(**make_list_tables({"snomed/../a.txt": "1"}))
    with pytest.raises(SystemExit, match="refused"):
        main(["export_codelists", f"--tables={tables}", f"--output={out}"])
