"""Test XML release parsing against a reference DOM parser."""

from collections import Counter
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from codeweft import FolderStore, Source
from codeweft.plans import releases
from codeweft.sources import xml
from tests.awkward import ONE_TABLE_SCHEMA, SECTIONS_SCHEMA
from tests.plain_readers import (
    children,
    get_field_text,
    read_files_by_kind,
    parse_xml_root,
)
from tests.support import (
    to_multiset,
    make_raw_file,
    read_table,
    read_tree,
    records,
    to_sorted_rows,
    write_tree,
)


def get_declared_elements(complex_type) -> list:
    return children(children(complex_type)[0], "element")


def cells(folder: str) -> Counter:
    """Return the expected cells of all releases. The section is None for single-table documents."""
    schemas = {
        file["file_path"][:-4]: parse_xml_root(file["file_bytes"])
        for file in sorted(read_files_by_kind(folder, "xsd"), key=itemgetter("file_id"))
    }
    cell_counts = Counter()
    for file in read_files_by_kind(folder, "xml"):
        root, schema = parse_xml_root(file["file_bytes"]), schemas.get(
            file["file_path"][:-4]
        )
        if root is None or schema is None:
            continue
        types = {
            node.getAttribute("name"): node for node in children(schema, "complexType")
        }
        top_level_elements = get_declared_elements(
            children(children(schema, "element")[0])[0]
        )
        for element in top_level_elements:
            nested_elements = get_declared_elements(children(element)[0])
            if len(top_level_elements) == 1:
                section, columns, parents = None, nested_elements, [root]
            else:
                section = element.getAttribute("name")
                columns = get_declared_elements(
                    types[nested_elements[0].getAttribute("type")]
                )
                parents = children(root, section)[:1]
            column_names = [column.getAttribute("name") for column in columns]
            cell_counts.update(
                (
                    file["file_id"],
                    section,
                    record_no,
                    column_no,
                    name,
                    get_field_text(record, name),
                )
                for parent in parents
                for record_no, record in enumerate(children(parent), 1)
                for column_no, name in enumerate(column_names, 1)
            )
    return cell_counts


def test_flatten_xml_matches_dom_parser(spark, library, out):
    expected = Counter((row[0], *row[2:]) for row in cells(library) if row[1] is None)
    assert (
        expected and to_multiset(releases.flatten_xml(spark, library, out)) == expected
    )


def test_flatten_xml_sections_matches_dom_parser(spark, library, out):
    expected = Counter(row for row in cells(library) if row[1] is not None)
    assert (
        expected
        and to_multiset(releases.flatten_xml_sections(spark, library, out)) == expected
    )


def test_flatten_xml_writes_files_and_quarantines_invalid_documents(
    spark, make_tables, out
):
    # File 4 is intentionally truncated.
    files = [
        make_raw_file(1, "xsd", "d/a.xsd", ONE_TABLE_SCHEMA),
        make_raw_file(
            2,
            "xml",
            "d/a.xml",
            "<R><V><NM>é≥</NM><VPID>001</VPID></V></R>".encode(),
            on=2,
        ),
        make_raw_file(
            3, "xml", "d/a.xml", b'<R xmlns="urn:x"><V><NM>old</NM></V></R>', on=1
        ),
        make_raw_file(4, "xml", "d/a.xml", b"<R><V><NM>cut</NM></V><V>", on=3),
        make_raw_file(5, "xml", "d/b.xml", b"<R/>"),
    ]
    releases.flatten_xml(spark, make_tables(raw_files=files), out)
    assert read_tree(out / "flatten_xml", "latin-1") == {
        "d/a.csv": "VPID\tNM\n001\té?\n",
        "superseded/3/d/a.csv": "VPID\tNM\n\told\n",
    }
    quarantine_df = spark.read.parquet(f"{out}/flatten_xml_quarantine")
    assert to_sorted_rows(quarantine_df, "file_id", "reason") == [
        (4, "malformed"),
        (5, "no_schema"),
    ]


@pytest.mark.parametrize(
    ("root", "closing"),
    [("R", "R"), ('R xmlns="urn:x"', "R"), ('d:R xmlns:d="urn:x"', "d:R")],
)
def test_namespaces_are_ignored(spark, make_tables, out, root, closing):
    record = "<VMP><VPID>001</VPID><NM>x</NM></VMP>"
    files = [
        make_raw_file(1, "xsd", "a.xsd", ONE_TABLE_SCHEMA),
        make_raw_file(2, "xml", "a.xml", f"<{root}>{record}</{closing}>".encode()),
        make_raw_file(3, "xsd", "b.xsd", SECTIONS_SCHEMA),
        make_raw_file(
            4, "xml", "b.xml", f"<{root}><VMPS>{record}</VMPS></{closing}>".encode()
        ),
    ]
    folder = make_tables(raw_files=files)
    for job in (releases.flatten_xml, releases.flatten_xml_sections):
        assert to_sorted_rows(job(spark, folder, out), "cell") == [("001",), ("x",)]
    merged_df = releases.hierarchy_release_merge(spark, folder, out)
    assert to_sorted_rows(merged_df) == [("001", "VMP", None, "x", "inserted")]


@pytest.mark.parametrize("sections", [[""], ["A", "B"]])
def test_chunked_parsing_matches_whole_document_parsing(spark, sections):
    edge_cases = """<V k="/>"><N>1</N></V><V/><!-- <V> --><V><N><![CDATA[</V><V>]]></N><V/></V>
                <?note <V>?><d:V k='>' /><V><N>é &lt;</N></V>"""
    text = f'<d:R xmlns:d="urn:x"><A/><A>{edge_cases * 3}</A><d:B>{edge_cases}</d:B><A>{edge_cases}</A></d:R>'
    latin1_bytes = f'<?xml version="1.0" encoding="ISO-8859-1"?>{text}'.encode(
        "latin-1"
    )
    # The last three documents are intentionally malformed.
    malformed = [text[:-40], text.replace("</d:B>", "</A>"), text + text]
    contents = [
        text.encode(),
        latin1_bytes,
        text.encode("utf-16"),
        *map(str.encode, malformed),
    ]
    columns = F.lit(["N"]).alias("column_names")
    tables = [F.struct(F.lit(name).alias("section_name"), columns) for name in sections]
    documents_df = spark.createDataFrame(
        enumerate(contents), "file_id long, file_bytes binary"
    )
    documents_df = documents_df.coalesce(1).withColumn("tables", F.array(tables))

    def parse(chunk_bytes: int) -> tuple:
        parsed_df = xml.read_records(documents_df, chunk_bytes).withColumn(
            "cells", F.col("cells")[0]
        )
        status_df = xml.with_parse_status(documents_df.select("file_id"), parsed_df)
        return (
            to_multiset(xml.filter_well_formed_records(parsed_df, status_df)),
            parsed_df.filter("well_formed").count(),
        )

    (unchunked_rows, valid_doc_count), (chunked_rows, valid_chunk_count) = parse(
        10**6
    ), parse(30)
    assert (
        unchunked_rows
        and chunked_rows == unchunked_rows
        and valid_doc_count == 3 < valid_chunk_count
    )


def test_empty_section_writes_header_only_file(spark, tmp_path, out):
    files = {
        "a.xsd": SECTIONS_SCHEMA,
        "a.xml": "<R><AMPS><X><APID>1</APID></X></AMPS></R>",
    }
    source = Source(deliveries={"xml": write_tree(tmp_path / "in", files)})
    releases.flatten_xml_sections(spark, source, out)
    assert read_tree(out / "flatten_xml_sections") == {
        "a_VMPS.csv": "VPID\tNM\n",
        "a_AMPS.csv": "APID\tVPID\n1\t\n",
    }


def test_hierarchy_merge_matches_reference_upsert(spark, library, out):
    before = {
        row["dmd_id"]: tuple(row.values())
        for row in read_table(library, "dmd_products")
    }
    after = dict(before)
    for file in sorted(
        read_files_by_kind(library, "xml"), key=itemgetter("modified_at", "file_id")
    ):
        root = parse_xml_root(file["file_bytes"])
        for section in children(root) if root else []:
            level = {"VMPS": "VMP", "AMPS": "AMP"}.get(section.localName)
            for record in children(section, level) if level else []:
                apid, vpid, name = (
                    get_field_text(record, f) or None for f in ("APID", "VPID", "NM")
                )
                row = (
                    (apid, level, vpid, name)
                    if level == "AMP"
                    else (vpid, level, None, name)
                )
                if row[0] and vpid:
                    after[row[0]] = row
    expected = Counter(
        (*row, {None: "inserted", row: "unchanged"}.get(before.get(key), "updated"))
        for key, row in after.items()
    )
    assert (
        to_multiset(releases.hierarchy_release_merge(spark, library, out)) == expected
    )


def test_hierarchy_merge_ignores_duplicate_and_stale_releases(spark, make_tables, out):
    def make_release(file_id: int, name: str, modified_day: int) -> dict:
        text = f"<R><VMPS><VMP><VPID>1</VPID><NM>{name}</NM></VMP><VMP/></VMPS></R>"
        return make_raw_file(file_id, "xml", "r.xml", text.encode(), modified_day)

    def merge(*files: dict) -> list[tuple]:
        existing_products = records("dmd_id dmd_level nm", ("1", "VMP", "loaded"))
        folder = make_tables(raw_files=list(files), dmd_products=existing_products)
        return to_sorted_rows(
            releases.hierarchy_release_merge(spark, folder, out), "nm", "status"
        )

    assert merge(make_release(1, "new", modified_day=5)) == [("new", "updated")]
    assert merge(make_release(1, "new", modified_day=5)) == [("new", "unchanged")]
    assert merge(make_release(2, "old", modified_day=1)) == [("new", "unchanged")]
    assert to_sorted_rows(
        FolderStore(spark, out / "hierarchy").read("dmd_products"), "nm"
    ) == [("new",)]
    assert to_sorted_rows(
        spark.read.parquet(f"{out}/hierarchy_quarantine"), "reason"
    ) == [("no_id",)]
