import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from codeweft import FolderStore, Source
from codeweft.libraries import READ_BY_POSITION
from codeweft.operators import catalog as operators
from codeweft.plans import catalog
from codeweft.plans.catalog_sql import CATALOG_TREE
from tests.plain_readers import get_latest_changes
from tests.support import (
    to_multiset,
    make_raw_file,
    make_list_tables,
    read_table,
    to_sorted_rows,
    run_sql,
    watching_writes,
    write_tree,
)


def test_reloading_folder_tree_is_idempotent(spark, tmp_path, out, store):
    text = "code\tplain\tterm\nA1.1\t\tit's\n"
    paths = ["a/x.txt", "a/b/y.txt", "a/_old/z.txt", "a/p.zip", "top.txt"]
    input_dir = write_tree(tmp_path / "in", dict.fromkeys(paths, text))
    (tmp_path / "in/empty").mkdir()
    for _ in range(2):
        catalog.catalog_load_opcs4(
            spark, Source(lists={"opcs4": input_dir}), out, store
        )
    assert to_sorted_rows(store.read("opcs4_group")) == [
        (1, "a", None),
        (2, "b", 1),
        (3, "empty", None),
    ]
    assert to_sorted_rows(store.read("opcs4_list")) == [
        (1, "y.txt", 2),
        (2, "x.txt", 1),
    ]
    assert to_sorted_rows(store.read("opcs4_code")) == [
        (n, 1, "A1.1", "", "it's") for n in (1, 2)
    ]


def test_failed_load_preserves_previous_catalog(spark, make_tables, out, monkeypatch):
    catalog.catalog_load_icd10(
        spark, make_tables(**make_list_tables({"icd10/a/old.txt": ["I1"]})), out
    )
    original_catalog_codes = operators.catalog_codes
    monkeypatch.setattr(
        operators,
        "catalog_codes",
        lambda *args: original_catalog_codes(*args).withColumn("list_id", F.lit(99)),
    )
    with pytest.raises(ValueError, match="code_without_list for id 99"):
        catalog.catalog_load_icd10(
            spark, make_tables(**make_list_tables({"icd10/b/new.txt": ["I2"]})), out
        )
    assert to_sorted_rows(FolderStore(spark, out / "catalog").read("icd10_list")) == [
        (1, "old.txt", 1)
    ]


def test_readcode_lists_are_appended_only_once(spark, make_tables, out):
    initial_lists = {"readcode/m/x.txt": ["H33"]}
    updated_lists = initial_lists | {
        "readcode/a/y.txt": ["G20"],
        "readcode/m/n/z.txt": [],
    }
    for lists in (initial_lists, updated_lists, updated_lists):
        loaded_df = catalog.catalog_load_read(
            spark, make_tables(**make_list_tables(lists)), out
        )
    assert to_sorted_rows(loaded_df, "list_id", "readcode") == [(1, "H33"), (2, "G20")]
    catalog_store = FolderStore(spark, out / "catalog")
    assert to_sorted_rows(catalog_store.read("readcode_group")) == [
        (1, "m", None),
        (2, "a", None),
        (3, "n", 1),
    ]
    assert to_sorted_rows(catalog_store.read("readcode_list")) == [
        (1, "x.txt", 1),
        (2, "y.txt", 2),
        (3, "z.txt", 3),
    ]


def test_loads_readcode_lists_by_column_position(spark, tmp_path, out):
    text = "a\tb\tc\td\te\tf\tg\n007\t\t\t\t\tH33\tAsthma\n"
    input_dir = write_tree(tmp_path / "in", {"a/x.txt": text})
    source = Source(
        lists={"readcode": input_dir}, list_formats={"readcode": READ_BY_POSITION}
    )
    assert to_sorted_rows(catalog.catalog_load_read(spark, source, out)) == [
        (1, "readcode/a/x.txt", 1, "H33", "Asthma", "007")
    ]


def test_sync_matches_reference(spark, library, out):
    nodes = run_sql(library, CATALOG_TREE).to_pylist()
    ids_by_path = {
        node["list_path"]: node["node_id"]
        for node in nodes
        if (node["library"], node["node_kind"]) == ("readcode", "list")
    }
    row_counts = Counter(line["list_path"] for line in read_table(library, "list_rows"))
    expected = {
        path: (list_id, "kept", None, row_counts[path])
        for path, list_id in ids_by_path.items()
    }
    for path, change in sorted(
        get_latest_changes(library).items(), key=lambda c: c[0].split("/")
    ):
        if not re.fullmatch(r"readcode(/[^._/][^/]*){2,}", path):
            continue
        file_id_and_count = (change.file["file_id"], len(change.numbered()))
        if path in ids_by_path:
            status = "removed" if change.status == "removed" else "replaced"
            expected[path] = (ids_by_path[path], status, *file_id_and_count)
        elif change.status != "removed":
            expected[path] = (len(expected) + 1, "added", *file_id_and_count)
    assert to_multiset(catalog.catalog_sync(spark, library, out)) == Counter(
        (path, *row) for path, row in expected.items()
    )


def test_sync_is_idempotent_and_never_reuses_ids(spark, make_tables, out, store):
    def sync(*files: dict) -> list[tuple]:
        lists = make_list_tables({"readcode/a/x.txt": ["X"], "readcode/a/y.txt": ["Y"]})
        folder = make_tables(**lists, raw_files=list(files))
        return to_sorted_rows(
            catalog.catalog_sync(spark, folder, out, store), "list_id", "status"
        )

    def read_catalog_tables() -> list[list[tuple]]:
        return [
            to_sorted_rows(store.read(f"readcode_{name}"))
            for name in ("group", "list", "code")
        ]

    first_batch = [
        make_raw_file(1, "list", "readcode/a/x.txt", b"readcode\nX1\nX2\n", on=5),
        make_raw_file(2, "removal", "readcode/a/y.txt", None, on=5),
    ]
    assert sync(*first_batch) == [(1, "replaced"), (2, "removed")]
    snapshot = read_catalog_tables()

    stale_file = make_raw_file(3, "list", "readcode/a/y.txt", b"readcode\nY0\n", on=1)
    assert sync(*first_batch, stale_file) == [(1, "kept")]
    assert read_catalog_tables() == snapshot
    assert sync(make_raw_file(5, "removal", "readcode/a/y.txt", None, on=6)) == [
        (1, "kept")
    ]

    assert sync(make_raw_file(4, "list", "readcode/a/b/z.txt", b"readcode\nZ\n")) == [
        (1, "kept"),
        (3, "added"),
    ]
    assert read_catalog_tables() == [
        [(1, "a", None), (2, "b", 1)],
        [(1, "x.txt", 1), (3, "z.txt", 2)],
        [(1, 1, "X1", None, None), (1, 2, "X2", None, None), (3, 1, "Z", None, None)],
    ]


def test_sync_into_existing_tables_with_custom_schema(spark, make_tables, out, store):
    store.commit(
        {
            "folders": spark.sql(
                "SELECT 7 AS group_id, 'a' AS title, int(NULL) AS father_id"
            ),
            "sets": spark.sql(
                "VALUES (4, 'x.txt', 7), (5, 'y.txt', 7) t(id, title, group_id)"
            ),
            "members": spark.sql("VALUES (4, 'old'), (5, 'Y') t(list_id, code)"),
        }
    )
    name_mappings = {
        "tables": {"group": "folders", "list": "sets", "code": "members"},
        "columns": {"group_name": "title", "list_name": "title", "list.list_id": "id"}
        | {"readcode": "code", "line_no": None, "readterm": None, "medcode": None},
    }
    files = [
        make_raw_file(1, "list", "readcode/a/x.txt", b"readcode\nnew\n"),
        make_raw_file(2, "removal", "readcode/a/y.txt", None),
        make_raw_file(3, "list", "readcode/a/z.txt", b"readcode\nZ\n"),
    ]
    catalog.catalog_sync(
        spark, make_tables(raw_files=files), out, store, **name_mappings
    )
    assert to_sorted_rows(store.read("folders")) == [(7, "a", None)]
    assert to_sorted_rows(store.read("sets")) == [(4, "x.txt", 7), (6, "z.txt", 7)]
    assert to_sorted_rows(store.read("members")) == [(4, "new"), (6, "Z")]


def test_incremental_sync_does_not_rewrite_catalog(spark, make_tables, out):
    lists = make_list_tables(
        {"readcode/a/large.txt": ["H33"] * 500, "readcode/a/x.txt": ["X"]}
    )
    catalog.catalog_load_read(spark, make_tables(**lists), out)
    change = make_raw_file(1, "list", "readcode/a/x.txt", b"readcode\nY\n")
    written_counts = []
    with watching_writes(lambda df: written_counts.append(df.count())):
        synced_df = catalog.catalog_sync(
            spark, make_tables(**lists, raw_files=[change]), out
        )
    assert to_sorted_rows(synced_df, "status", "code_count") == [
        ("kept", 500),
        ("replaced", 1),
    ]
    assert sum(written_counts) < 20
