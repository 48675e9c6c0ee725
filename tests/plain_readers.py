"""Simple, unoptimized reference parsers for raw files, used to verify the Spark readers."""

from dataclasses import dataclass, field
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from codeweft.layouts import GOLD_PRODUCT
from tests.support import read_table


@dataclass
class ParsedFile:
    file: dict
    status: str
    # One dict per record, keyed by header name, or None if the record has too many fields.
    records: list[dict | None] = field(default_factory=list)

    def numbered(self) -> list[tuple[int, dict]]:
        return [
            (n, record)
            for n, record in enumerate(self.records, 1)
            if record is not None
        ]

    def codes(self) -> list[str]:
        return [
            record["readcode"] for _, record in self.numbered() if record["readcode"]
        ]

    def version(self) -> tuple:
        return self.file["modified_at"], self.file["file_id"]


def parse_delimited_text(text: str, separator: str) -> list[list[str]] | None:
    """Parse text character by character into rows of fields; return None on an unclosed quote."""
    rows = []
    fields = []
    value = ""
    state = "start"
    position = 0
    while position < len(text):
        char = text[position]
        lookahead = text[position : position + 2]
        position += 1
        if state == "quoted":
            if lookahead == '""':
                value, position = value + '"', position + 1
            elif char == '"':
                state = "plain"
            else:
                value += char
        elif state == "start" and char == '"':
            state = "quoted"
        elif char == separator:
            fields = [*fields, value]
            value = ""
            state = "start"
        elif char == "\n":
            if fields or state != "start":
                rows.append([*fields, value])
            fields, value, state = [], "", "start"
        elif lookahead != "\r\n":
            value, state = value + char, "plain"
    if state == "quoted":
        return None
    return rows + ([[*fields, value]] if fields or state != "start" else [])


def _parse_file(file: dict, text: str, separator: str) -> ParsedFile:
    rows = parse_delimited_text(text, separator)
    if rows is None:
        return ParsedFile(file, "open_quote")
    header, *body = rows or [[]]
    if file["file_kind"] == "list" and "readcode" not in header:
        return ParsedFile(file, "no_readcode")

    def to_record(fields: list[str]) -> dict:
        padded = fields + [""] * len(header)
        return {name: padded[header.index(name)] or None for name in header}

    return ParsedFile(
        file,
        "readable",
        [to_record(r) if len(r) <= len(header) else None for r in body],
    )


def parse_list_file(file: dict) -> ParsedFile:
    if not file["file_bytes"]:
        return ParsedFile(file, "no_bytes")
    try:
        text = file["file_bytes"].decode("utf-8-sig")
    except UnicodeDecodeError:
        return ParsedFile(file, "bad_encoding")
    return _parse_file(file, text, "," if file["file_path"].endswith(".csv") else "\t")


def read_files_by_kind(folder: str, kind: str) -> list[dict]:
    return [
        file for file in read_table(folder, "raw_files") if file["file_kind"] == kind
    ]


def read_list_files(folder: str) -> list[ParsedFile]:
    return [parse_list_file(file) for file in read_files_by_kind(folder, "list")]


def get_latest_changes(folder: str) -> dict[str, ParsedFile]:
    changes = [
        parsed for parsed in read_list_files(folder) if parsed.status == "readable"
    ]
    changes += [
        ParsedFile(file, "removed") for file in read_files_by_kind(folder, "removal")
    ]
    return {
        change.file["file_path"]: change
        for change in sorted(changes, key=ParsedFile.version)
    }


def read_product_extract(folder: str) -> list[dict]:
    products = []
    for file in read_files_by_kind(folder, "atc"):
        text = (file["file_bytes"] or b"").decode("windows-1252", errors="replace")
        for record_no, record in _parse_file(file, text, ",").numbered():
            base_fields = {
                "file_id": file["file_id"],
                "record_no": record_no,
                "atc": record.get("ATC"),
            }
            products.append(
                base_fields | {name: record.get(name) for name in GOLD_PRODUCT.columns}
            )
    return products


def parse_xml_root(content: bytes | None) -> minidom.Element | None:
    try:
        return minidom.parseString(content or b"").documentElement
    except ExpatError:
        return None


def children(
    element: minidom.Element, name: str | None = None
) -> list[minidom.Element]:
    nodes = [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]
    return [node for node in nodes if name in (None, node.localName)]


def get_field_text(record: minidom.Element, name: str) -> str:
    nodes = [node for child in children(record, name)[:1] for node in child.childNodes]
    return "".join(node.data for node in nodes if isinstance(node, minidom.Text))
