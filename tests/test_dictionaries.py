from dataclasses import replace

import pytest

from codeweft import DatabaseStore, Source
from codeweft.libraries import READ_EXPORTS
from codeweft.plans import dictionaries, dictionaries_sql
from codeweft.sources.inputs import open_inputs
from tests.support import (
    to_multiset,
    day,
    read_first_fields,
    make_list_tables,
    read_table,
    records,
    to_sorted_rows,
    run_sql,
    watching_writes,
)


def test_snapshot_overwrites_or_appends(spark, awkward, out, store):
    expected = to_multiset(run_sql(awkward, dictionaries_sql.DICTIONARY_SNAPSHOT))
    for _ in range(2):
        assert (
            to_multiset(dictionaries.dictionary_snapshot(spark, awkward, out, store))
            == expected
        )
    appended_df = dictionaries.dictionary_snapshot(
        spark, awkward, out, store, append=True
    )
    assert to_multiset(appended_df) == expected + expected


def test_snapshot_reads_database_with_partition_predicates(spark, out, database):
    dictionary_df = spark.sql(
        """SELECT 900101000000000001 + id AS MedCodeId, 't' AS Term, 'H33' AS OriginalReadCode,
                  'H33..00' AS CleansedReadCode, 7 AS SnomedCTConceptId, 8 AS SnomedCTDescriptionId,
                  '202003' AS `Release`, 31 AS EmisCodeCategoryId FROM range(2)"""
    )
    DatabaseStore(spark, database).commit({"aurum_medcode": dictionary_df})
    predicates = [f'MOD("MedCodeId", 2) = {remainder}' for remainder in (0, 1)]
    source = Source(database=replace(database, splits={"aurum_medcode": predicates}))
    snapshot_df = dictionaries.dictionary_snapshot(
        spark, source, out, table="aurum_medcode"
    )
    assert to_sorted_rows(snapshot_df, "medcodeid", "release_tag") == [
        ("900101000000000001", "202003"),
        ("900101000000000002", "202003"),
    ]


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward, make_tables, out, store
):
    updates = read_table(awkward, "medcode_updates")
    base_rows = read_table(awkward, "aurum_medcode")
    for batch in (updates[120:], updates[:120], updates[60:180]):
        folder = make_tables(aurum_medcode=base_rows, medcode_updates=batch)
        merged_df = dictionaries.dictionary_upsert(spark, folder, out, store)
    assert to_multiset(merged_df) == to_multiset(
        run_sql(awkward, dictionaries_sql.DICTIONARY_UPSERT)
    )

    invalid_changes_sql = (
        f"FROM medcode_updates EXCEPT FROM {dictionaries_sql.VALID_CHANGES}"
    )
    quarantined_rows = to_multiset(
        store.read(dictionaries.QUARANTINE_TABLE).drop("reason")
    )
    assert quarantined_rows == to_multiset(run_sql(awkward, invalid_changes_sql))


def test_only_affected_lists_are_refreshed(spark, make_tables, out):
    folder = make_tables(
        **make_list_tables(
            {f"readcode/{codes}.txt": codes for codes in ("A", "B", "AB", "C")}
        ),
        aurum_medcode=records(
            "medcodeid cleansedreadcode", ("1", "A"), ("2", "B"), ("3", "C")
        ),
        medcode_updates=records(
            "update_id change_type issued_at medcodeid cleansedreadcode term",
            (1, "upsert", day(0), "1", "B", None),
            (2, "upsert", day(0), "3", "C", "only the term is new"),
        ),
    )
    assert to_sorted_rows(
        dictionaries.dictionary_change_impact(spark, folder, out)
    ) == [
        ("readcode/A.txt", "1", "lost", "A"),
        ("readcode/B.txt", "1", "gained", "B"),
    ]
    assert read_first_fields(out / "refreshed_lists") == {
        "A.txt": [],
        "B.txt": ["1", "2"],
    }


@pytest.mark.parametrize(
    "key", ["nullif(id * 7 - 50, 6)", "nullif(id, 6) || repeat('x', id % 3)"]
)
def test_database_read_is_partitioned_automatically(spark, database, key):
    store = DatabaseStore(spark, database)
    df = spark.range(90).selectExpr(f"{key} AS k", "id")
    store.commit({"entries": df})
    assert to_multiset(store.read("entries")) == to_multiset(df)
    assert (
        len(to_multiset(store.read("entries").selectExpr("spark_partition_id()"))) >= 10
    )


def test_library_filter_is_pushed_down_to_database(spark, make_tables, database):
    lists = {"read_export/a.csv": "12", "readXexport/a.csv": "3", "snomed/a.txt": "456"}
    folder = make_tables(**make_list_tables(lists))
    store = DatabaseStore(spark, database)
    store.commit({"list_rows": spark.read.parquet(f"{folder}/list_rows.parquet")})
    lines_df = open_inputs(spark, Source(database=database)).lines(READ_EXPORTS)
    assert sorted(row.code for row in lines_df.collect()) == ["1", "2"]
    scan_node = lines_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() == 3


def test_upsert_writes_one_row_for_a_single_change(spark, make_tables, out):
    base_rows = records("medcodeid term", *[(str(n), "old") for n in range(500)])
    updates = records(
        "update_id change_type issued_at medcodeid term", (1, "upsert", day(0), "7", "")
    )
    dictionaries.dictionary_upsert(spark, make_tables(aurum_medcode=base_rows), out)
    folder = make_tables(aurum_medcode=base_rows, medcode_updates=updates)
    row_counts = []
    with watching_writes(lambda df: row_counts.append(df.count())):
        for _ in range(2):
            merged_df = dictionaries.dictionary_upsert(spark, folder, out)
    assert sum(row_counts) == 1 and to_multiset(merged_df, "term") == {
        ("old",): 499,
        ("",): 1,
    }


def test_curated_lists_are_refreshed_for_new_release(spark, make_tables, out):
    entries = [
        ("same", "c1"),
        ("edited", "c1"),
        ("gone", "c2"),
        ("spurned", "c1"),
        ("far", "c3"),
    ]
    changes = [
        ("upsert", "edited", "c9"),
        ("delete", "gone", None),
        ("upsert", "spurned", "c2"),
    ]
    changes += [
        ("upsert", "far", "c2"),
        ("upsert", "new", "c1"),
        ("upsert", "other", "c9"),
    ]
    folder = make_tables(
        **make_list_tables(
            {"snomed/a.txt": ["same", "edited", "gone", "?"], "snomed/b.txt": ["?"]}
        ),
        aurum_medcode=records("medcodeid snomedctconceptid", *entries),
        medcode_updates=records(
            "update_id issued_at change_type medcodeid snomedctconceptid",
            *[(update_id, day(0), *change) for update_id, change in enumerate(changes)],
        ),
    )
    refreshed_df = dictionaries.refresh_aurum_lists(spark, folder, out)
    assert to_sorted_rows(refreshed_df, "medcodeid", "snomedctconceptid", "action") == [
        *[("?", None, "unknown")] * 2,
        ("edited", "c9", "updated"),
        ("far", "c2", "added"),
        ("gone", None, "deleted"),
        ("new", "c1", "added"),
        ("same", "c1", "unchanged"),
    ]
    assert read_first_fields(out / "refresh_aurum_lists") == {
        "a.txt": ["edited", "far", "new", "same"]
    }
    assert (out / "refresh_aurum_lists_report.txt").read_text().splitlines() == [
        "list_path\tunchanged\tupdated\tadded\tdeleted\tunknown",
        "snomed/a.txt\t1\t1\t2\t1\t1",
        "snomed/b.txt\t0\t0\t0\t0\t1",
    ]
