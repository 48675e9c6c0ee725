"""Test codelist delivery and product extract parsing against pure-Python reference readers."""

from collections import Counter, defaultdict
from itertools import pairwise
from operator import itemgetter

from codeweft import Source
from codeweft.layouts import GOLD_PRODUCT
from codeweft.plans import deliveries, drug_classes
from codeweft.plans.crosswalks_sql import PRODUCT_TIERED_CROSSWALK
from tests import plain_readers as plain
from tests.awkward import RandomDataGenerator
from tests.support import (
    to_multiset,
    make_raw_file,
    read_table,
    read_tree,
    to_sorted_rows,
    run_sql,
    write_tree,
)


def get_expected_scan_rows(folder: str) -> Counter:
    return Counter(
        (parsed.file["file_id"], parsed.file["file_path"], record_no)
        + tuple(record.get(name) for name in ("readcode", "readterm", "medcode"))
        for parsed in plain.read_list_files(folder)
        for record_no, record in parsed.numbered()
    )


def test_scan_reads_valid_records_and_quarantines_invalid_ones(spark, library, out):
    assert to_multiset(
        deliveries.scan_codelists(spark, library, out)
    ) == get_expected_scan_rows(library)

    expected = Counter()
    for parsed in plain.read_list_files(library):
        if parsed.status != "readable":
            expected[parsed.file["file_id"], None, parsed.status] += 1
        for record_no, record in enumerate(parsed.records, 1):
            expected[parsed.file["file_id"], record_no, "too_many_fields"] += (
                record is None
            )
    quarantine_df = spark.read.parquet(f"{out}/scan_quarantine")
    assert to_multiset(quarantine_df, "file_id", "record_no", "reason") == expected


def test_scan_matches_reference_reader_on_fuzzed_input(spark, make_tables, out):
    # Synthetic files, deliberately malformed.
    rng = RandomDataGenerator(7)
    fuzzed_texts = [
        "".join(rng.choices('ab""",\t\r\n\n é', k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    files = [
        make_raw_file(file_id, "list", "x.csv", f"medcode,readcode\n{text}".encode())
        for file_id, text in enumerate(fuzzed_texts)
    ]
    folder = make_tables(raw_files=files)
    assert to_multiset(
        deliveries.scan_codelists(spark, folder, out)
    ) == get_expected_scan_rows(folder)


def test_scan_handles_large_fields_and_large_files(spark, make_tables, out):
    term = 'a "b"\n' * 100_000
    long_field = 'readcode\treadterm\nH33\t"' + term.replace('"', '""') + '"\n'
    long_file = "readcode\treadterm\n" + 'G20\t"x"\n\r\n' * 200_000
    texts = enumerate([long_field, long_file])
    files = [
        make_raw_file(file_id, "list", "x.txt", text.encode())
        for file_id, text in texts
    ]
    result_df = deliveries.scan_codelists(spark, make_tables(raw_files=files), out)
    expected = [(term, 1)] + [("x", record_no) for record_no in range(1, 200_001)]
    assert to_sorted_rows(result_df, "readterm", "record_no") == expected


def test_scan_handles_special_characters_in_paths(spark, tmp_path, out):
    files = {
        "a b+c%20.txt": "medcode\treadcode\n1\tH33\n",
        "é/_it's.csv": "readcode,medcode\r\nG20,2",
        "header only.txt": "readcode\n",
        ".empty.txt": "",
    }
    source = Source(deliveries={"list": write_tree(tmp_path / "in", files)})
    assert to_sorted_rows(
        deliveries.scan_codelists(spark, source, out), "file_path", "readcode"
    ) == [
        ("a b+c%20.txt", "H33"),
        ("é/_it's.csv", "G20"),
    ]
    quarantine_df = spark.read.parquet(f"{out}/scan_quarantine")
    assert to_sorted_rows(quarantine_df, "file_path", "reason") == [
        (".empty.txt", "no_bytes")
    ]


def test_validation_counts_match_reference(spark, library, out):
    known_codes = {row["readcode"] for row in read_table(library, "gold_medcode")}
    expected = Counter()
    for parsed in plain.read_list_files(library):
        codes = parsed.codes()
        counts = (
            len(parsed.records),
            parsed.records.count(None),
            len(parsed.numbered()) - len(codes),
            sum(code not in known_codes for code in codes),
            len(codes) - len(set(codes)),
        )
        file_info = (parsed.file["file_id"], parsed.file["file_path"], parsed.status)
        expected[
            file_info + (counts if parsed.status == "readable" else (None,) * 5)
        ] += 1
    assert to_multiset(deliveries.validate_deliveries(spark, library, out)) == expected
    unreadable_files = Counter(row[:3] for row in expected if row[2] != "readable")
    assert (
        to_multiset(spark.read.parquet(f"{out}/delivery_quarantine"))
        == unreadable_files
    )


def test_version_diff_matches_reference(spark, library):
    versions_by_path = defaultdict(list)
    for parsed in sorted(plain.read_list_files(library), key=plain.ParsedFile.version):
        if parsed.status == "readable":
            versions_by_path[parsed.file["file_path"]].append(parsed)
    expected = Counter()
    for path, history in versions_by_path.items():
        for old, new in pairwise(history):
            count_deltas = Counter(new.codes())
            count_deltas.subtract(old.codes())
            diff_key = (path, new.file["file_id"], old.file["file_id"])
            expected.update(
                (*diff_key, code, n) for code, n in count_deltas.items() if n
            )
    assert to_multiset(deliveries.list_version_diff(spark, library)) == expected


def test_product_extract_matches_reference(spark, library, out):
    expected = Counter(
        tuple(product.values()) for product in plain.read_product_extract(library)
    )
    assert to_multiset(drug_classes.read_atc_extract(spark, library, out)) == expected


def test_product_extract_is_decoded_as_windows_1252(spark, make_tables, out):
    files = [
        make_raw_file(
            1, "atc", "x", b'productname,ATC\n"a \x96 b\xe9\x81",C07\n1,2,3\n'
        )
    ]
    result_df = drug_classes.read_atc_extract(spark, make_tables(raw_files=files), out)
    assert to_sorted_rows(result_df, "atc", "productname") == [
        ("C07", "a – bé\N{REPLACEMENT CHARACTER}")
    ]
    quarantine_df = spark.read.parquet(f"{out}/atc_extract_quarantine")
    assert to_sorted_rows(quarantine_df, "record_no", "record") == [(2, "1,2,3")]


def get_class_members(folder: str) -> dict[tuple[str, int], dict[str, dict]]:
    members = defaultdict(dict)
    for product in sorted(
        plain.read_product_extract(folder), key=itemgetter("file_id", "record_no")
    ):
        for level, prefix_length in enumerate([1, 3, 4, 5, 7], 1):
            if product["prodcode"] and len(product["atc"] or "") >= prefix_length:
                members[product["atc"][:prefix_length], level][
                    product["prodcode"]
                ] = product
    return members


def test_class_codelists_include_subclasses(spark, library, out):
    expected = Counter(
        (atc_code, *(product[column] for column in GOLD_PRODUCT.columns))
        for (atc_code, level), products in get_class_members(library).items()
        for product in products.values()
        if level > 1
    )
    assert (
        to_multiset(drug_classes.atc_class_codelists(spark, library, out)) == expected
    )
    assert set(read_tree(out / "atc_class_codelists")) == {
        f"{row[0]}.txt" for row in expected
    }


def test_class_coverage_matches_reference(spark, library):
    crosswalk = run_sql(library, PRODUCT_TIERED_CROSSWALK).to_pylist()
    is_direct = {row["prodcode"]: row["route"] == "direct" for row in crosswalk}
    expected = Counter()
    for drug_class, products in get_class_members(library).items():
        route_counts = Counter(map(is_direct.get, products))
        expected[
            *drug_class,
            len(products),
            route_counts[True],
            route_counts[False],
            route_counts[None],
        ] += 1
    assert to_multiset(drug_classes.atc_class_coverage(spark, library)) == expected
