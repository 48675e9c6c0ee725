import pytest

from codeweft import Source
from codeweft.plans import insights
from codeweft.sources import folders
from codeweft.sources.delimited import parse_files
from codeweft.sources.deliveries import LIST_DELIVERY_FORMAT
from tests.awkward import READ_CODES, RandomDataGenerator, generate_malformed_csv
from tests.support import to_multiset, make_list_tables, to_sorted_rows, write_tree


@pytest.mark.parametrize("folders_per_task", [1, 100])
def test_listing_includes_hidden_and_empty_entries(spark, tmp_path, folders_per_task):
    root = write_tree(tmp_path, {"_a/.b/c.txt": "xy", "é f/empty.txt": "", "g": "z"})
    (tmp_path / "é f/nothing").mkdir()
    assert to_sorted_rows(
        folders.list_tree(spark, root, folders_per_task), "file_path", "size"
    ) == [
        ("_a", None),
        ("_a/.b", None),
        ("_a/.b/c.txt", 2),
        ("g", 1),
        ("é f", None),
        ("é f/empty.txt", 0),
        ("é f/nothing", None),
    ]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folders.list_tree(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("piece_bytes", [48, 101])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, piece_bytes):
    # Synthetic files, some deliberately malformed.
    rng = RandomDataGenerator(piece_bytes)
    headers = ["medcode", '"readcode"', "readterm"]
    values = [*READ_CODES, '"' + 'many\n""lines"",\t\n' * 9 + '"', "long" * 40]
    files = {
        f"{n}.txt": generate_malformed_csv(rng, headers, values, "\t")
        for n in range(25)
    }
    files |= {
        f"{n}.csv": generate_malformed_csv(rng, headers, values, ",") for n in range(25)
    }
    files["marked.txt"] = "\N{BYTE ORDER MARK}readcode\n" + "H33\n" * 90
    files["spoilt late.txt"] = b"readcode\n" + b"H33\n" * 90 + b"\xff\n"
    files["spoilt twice.txt"] = "other\n" + "H33\n" * 90 + '"open'
    root = write_tree(tmp_path, files)

    listing_df = folders.list_tree(spark, root)
    whole_files_df = folders.read_whole_files(listing_df, root).select(
        "file_path", "file_bytes"
    )
    chunked_df = folders.read_delimited(
        listing_df, root, LIST_DELIVERY_FORMAT, piece_bytes
    )
    assert to_multiset(chunked_df) == to_multiset(
        parse_files(whole_files_df, LIST_DELIVERY_FORMAT)
    )


def test_folder_source_reads_lists_regardless_of_extension(
    spark, make_tables, tmp_path, out
):
    file_names = ["a.txt", "b.TXT", "c.bak"]
    # The ZIP file contains dummy bytes.
    files = dict.fromkeys(file_names, "readcode\nH33\n") | {"d.zip": b"PK\xff\xfe"}
    folder_source = Source(lists={"readcode": write_tree(tmp_path / "in", files)})
    table_source = make_tables(
        **make_list_tables({f"readcode/{name}": ["H33"] for name in file_names})
    )
    for source in (folder_source, table_source):
        assert to_sorted_rows(
            insights.code_usage_index(spark, source, out), "list_count"
        ) == [(3,)]
    unreadable_df = spark.read.parquet(f"{out}/readcode_unreadable")
    assert to_sorted_rows(unreadable_df, "file_path", "reason") == [
        ("d.zip", "bad_encoding")
    ]
