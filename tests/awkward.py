"""Synthetic code list library generated from small value pools, so that collisions are frequent.

All codes, terms and malformed files here are made up for the tests.
"""

import random
from datetime import date

from codeweft.layouts import GOLD_PRODUCT
from tests.support import day, make_raw_file

NULL_OR_EMPTY = [None, ""]
READ_CODES = [
    "H33",
    "h33",
    "H33.",
    " H33",
    "G20",
    "NA",
    "é1",
    "C10",
    "C11",
    "Z9",
    "a;b",
    "Ω1",
]
CONCEPT_IDS = [f"{number}" for number in range(100, 114)]
MEDCODE_IDS = [f"9001010000000000{number:02}" for number in range(40)]
DRUG_IDS = [f"7{number}" for number in range(16)]
PRODCODES = [f"{number:02}" for number in range(25)]
ICD_CODES = [*"I2 I21 I21.0 i21.0 I21.9 I21.X1 X60 X60.1 60 A_1 A%".split(), ""]
ICD_PATTERNS = [
    *ICD_CODES,
    "X",
    "x",
    "I21.X",
    "i2x",
    "I210",
    "IX21",
    "A",
    " I21",
    "I21.0000000",
]
WORDS = [
    "acute",
    "Acute",
    "asthma",
    "severe",
    "état",
    "type 2",
    "left",
    "NOS",
    "β-form",
    "x",
]
TERM_SUFFIXES = ["", "", "", ' "quoted"', "\ttab", "\nline", "\r", " \\ it's", " 日本"]
PRODUCT_NAMES = [
    "Alfa 5mg tabs",
    "alfa 5 mg tabs",
    "Alfa 50mg tab",
    "Béta",
    "BÉTA",
    "ab",
    "b",
    " ",
]
FOLDERS = [
    "",
    "a/",
    "a/",
    "a/",
    "a/b/",
    "a b/",
    "a-b/é+%/",
    "_old/",
    "a/.git/",
    "p.zip/",
    "B/",
]
FILE_STEMS = [
    "x",
    "X",
    "y",
    "x_extra",
    "x_extra_extra",
    "y_extra",
    "_z",
    ".h",
    "x.y",
    "it's",
]
FILE_EXTENSIONS = [".txt", ".txt", ".txt", ".txt", ".csv", ".csv", ".TXT", ".zip", ""]
ATC_CODES = ["C", "C07", "C07A", "C07AB", "C07AB02", "C07AB0", "c07", "B01", "B01AA03X"]
ATC_LABELS = [
    "Blood",
    " Beta-blockers, plain ",
    "A - B / C",
    "a->b",
    "x--y-",
    "É\nz",
    "L" * 210,
    "",
]

LIBRARY_CODES = {
    "readcode": (READ_CODES, PRODCODES),
    "read_export": (READ_CODES, []),
    "snomed": (MEDCODE_IDS[:9], READ_CODES),
    "snomed_export": (CONCEPT_IDS, []),
    "prodcode": (PRODCODES, DRUG_IDS),
    "icd_patterns": (ICD_PATTERNS, []),
    "icd10": (ICD_CODES, []),
    "opcs4": (ICD_CODES, ICD_CODES),
}
SPECIAL_FILES = [
    "readcode/medcode_20200601.txt",
    "readcode/a/medcode_20200601.txt",
    "prodcode/prodcode_20200601.txt",
    "prodcode/prodcode_20201019.txt",
    "icd_patterns/icd10_extraction_report.txt",
    "icd_patterns/Heart.csv",
    "icd_patterns/heart.txt",
    "icd_patterns/lung.csv",
    "read_export/top.csv",
]

XS_NAMESPACE = 'xmlns:xs="http://www.w3.org/2001/XMLSchema"'
ONE_TABLE_SCHEMA = (
    f"""<xs:schema {XS_NAMESPACE}><xs:element name="ROOT"><xs:complexType><xs:sequence>
<xs:element name="VMP"><xs:complexType><xs:sequence>
<xs:element name="VPID"/><xs:element name="NM"/>
</xs:sequence></xs:complexType></xs:element>
</xs:sequence></xs:complexType></xs:element></xs:schema>""".encode()
)
SECTIONS_SCHEMA = (
    f"""<xs:schema {XS_NAMESPACE}><xs:element name="ROOT"><xs:complexType><xs:sequence>
<xs:element name="VMPS"><xs:complexType><xs:sequence>
<xs:element name="VMP" type="Generic"/></xs:sequence></xs:complexType></xs:element>
<xs:element name="AMPS"><xs:complexType><xs:sequence>
<xs:element name="AMP" type="Branded"/></xs:sequence></xs:complexType></xs:element>
</xs:sequence></xs:complexType></xs:element>
<xs:complexType name="Generic"><xs:all><xs:element name="VPID"/><xs:element name="NM"/></xs:all>
</xs:complexType>
<xs:complexType name="Branded"><xs:all><xs:element name="APID"/><xs:element name="VPID"/></xs:all>
</xs:complexType></xs:schema>""".encode()
)


class RandomDataGenerator(random.Random):
    def maybe(self, values: list, blank_rate: float = 0.15):
        return self.choice(
            NULL_OR_EMPTY if not values or self.random() < blank_rate else values
        )

    def term(self) -> str | None:
        words = self.sample(WORDS, self.randint(1, 6))
        return self.maybe([", ".join(words) + self.choice(TERM_SUFFIXES)])

    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 4)

    def positions(self, count: int) -> list[int]:
        """Return sorted row numbers with gaps large enough to span several blocks."""
        return sorted(self.sample(range(-100_000, 300_000), count))

    def path(self, library: str) -> str:
        return f"{library}/{self.choice(FOLDERS)}{self.choice(FILE_STEMS)}{self.choice(FILE_EXTENSIONS)}"


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    tables = (
        _generate_lists(rng) | _generate_dictionaries(rng) | _generate_vocabulary(rng)
    )
    readcode_paths = [
        row["list_path"] for row in tables["list_files"] if not row["is_folder"]
    ]
    readcode_paths = [path for path in readcode_paths if path.startswith("readcode/")]
    return tables | {
        "sheet_rows": _sheets(rng),
        "raw_files": _generate_raw_files(rng, readcode_paths),
    }


def _generate_lists(rng: RandomDataGenerator) -> dict:
    paths = {rng.path(library) for library in LIBRARY_CODES for _ in range(45)}
    paths |= {path.replace("readcode", "snomed", 1) for path in paths}
    files, rows = [], []
    for path in sorted(paths) + SPECIAL_FILES:
        codes, alt_codes = LIBRARY_CODES[path.split("/")[0]]
        if rng.random() < 0.9:
            files.append({"list_path": path, "is_folder": False, "modified_at": day(0)})
        num_rows = (
            25 if path in SPECIAL_FILES else rng.choice([0, 1, 2, 3, 3, 3, 12, 25])
        )
        for line_no in rng.positions(num_rows):
            rows.append(
                {
                    "list_path": path,
                    "line_no": line_no,
                    "code": rng.maybe(codes),
                    "alt_code": rng.maybe(alt_codes),
                    "term": rng.term(),
                    "snomedctconceptid": rng.maybe(CONCEPT_IDS[:5]),
                    "snomedctdescriptionid": rng.maybe(PRODCODES),
                    "formulation": rng.maybe(WORDS),
                }
            )
    for library, codes in (
        ("readcode", READ_CODES[:10]),
        ("snomed", MEDCODE_IDS[20:30]),
    ):
        for copy_no in range(9):
            sampled_codes = rng.sample(codes, rng.choice([8, 9, 10]))
            base_row = {"list_path": f"{library}/copies/{copy_no}.txt"}
            rows += [
                base_row | {"line_no": n, "code": code}
                for n, code in enumerate(sampled_codes)
            ]
    for folder in (
        "icd10",
        "icd10/empty",
        "opcs4/a",
        "opcs4/q.7z",
        "readcode/d.txt",
        "icd10/_x/y",
    ):
        files.append({"list_path": folder, "is_folder": True, "modified_at": day(0)})
    return {"list_files": files, "list_rows": rows}


def _generate_dictionaries(rng: RandomDataGenerator) -> dict:
    def make_medcode_row(medcodeid: str | None) -> dict:
        return {
            "medcodeid": medcodeid,
            "term": rng.term(),
            "cleansedreadcode": rng.maybe(READ_CODES[:8], 0.4),
            "snomedctconceptid": rng.maybe(CONCEPT_IDS[: rng.choice([3, 12])]),
            "snomedctdescriptionid": rng.maybe(PRODCODES),
            "emiscodecategoryid": rng.maybe(["1", "2"]),
        }

    def make_product_row(key_column: str, dmd_column: str, product_id: str) -> dict:
        return {
            key_column: product_id,
            dmd_column: rng.maybe(DRUG_IDS, 0.35),
            "productname": rng.maybe(PRODUCT_NAMES, 0.25),
            "drugsubstancename": rng.maybe(WORDS),
        }

    aurum_medcodes = [make_medcode_row(medcodeid) for medcodeid in MEDCODE_IDS[1:]]
    gold_medcodes = [
        {
            "medcode": str(i),
            "readcode": rng.maybe(READ_CODES[1:]),
            "clinicalevents": rng.choice([None, 0, 5, -5, 10**12]),
            "testevents": rng.choice([None, 0, 1]),
            "readterm": rng.maybe([f"{aurum_medcodes[i]['term']} {rng.choice(WORDS)}"]),
        }
        for i in range(20)
    ]
    updates = [
        make_medcode_row(rng.maybe([*MEDCODE_IDS[:12], "new"], 0.1))
        | {
            "update_id": update_id,
            "change_type": rng.maybe(
                ["upsert", "upsert", "upsert", "delete", "UPSERT"], 0.1
            ),
            "issued_at": rng.choice([None, *map(day, range(12))]),
            "received_at": day(rng.random()),
        }
        for update_id in range(200)
    ]
    gold_products = [
        make_product_row("prodcode", "dmdcode", code) for code in PRODCODES[1:]
    ]
    aurum_products = [
        make_product_row("prodcodeid", "dmdid", f"p{i}") for i in range(14)
    ]
    return {
        "aurum_medcode": rng.with_copies(aurum_medcodes),
        "gold_medcode": rng.with_copies(gold_medcodes),
        "aurum_prodcode": rng.with_copies(aurum_products),
        "gold_prodcode": rng.with_copies(gold_products),
        "medcode_updates": rng.with_copies(updates),
        "dmd_products": [
            {
                "dmd_id": drug_id,
                "dmd_level": "VMP" if drug_id in DRUG_IDS[:4] else "AMP",
                "vpid": None if drug_id in DRUG_IDS[:4] else rng.maybe(DRUG_IDS[:6]),
                "nm": rng.maybe(PRODUCT_NAMES),
            }
            for drug_id in DRUG_IDS[1:]
        ],
    }


def _generate_vocabulary(rng: RandomDataGenerator) -> dict:
    codes = {
        "ICD10": ICD_CODES,
        "ICD10CM": ICD_CODES,
        "SNOMED": CONCEPT_IDS,
        "Read": READ_CODES,
    }
    validity_period = {
        "valid_start_date": date(2000, 1, 1),
        "valid_end_date": date(2099, 12, 31),
    }
    concepts = [
        validity_period
        | {
            "concept_id": concept_id,
            "concept_name": rng.term(),
            "concept_code": rng.choice(codes[vocabulary]),
            "domain_id": rng.choice(WORDS),
            "vocabulary_id": vocabulary,
            "concept_class_id": rng.choice(WORDS),
            "valid_start_date": date(rng.randint(1970, 2020), 1, 1),
            "invalid_reason": rng.choice([None, None, "U", "D"]),
        }
        for concept_id, vocabulary in enumerate([*codes, "SNOMED"] * 11)
    ]
    snomed_ids = [
        row["concept_id"] for row in concepts if row["vocabulary_id"] == "SNOMED"
    ]
    all_ids = list(range(len(concepts) + 2))
    edges = [
        validity_period
        | {
            "concept_id_1": rng.choice(candidate_ids),
            "concept_id_2": rng.choice(candidate_ids),
            "relationship_id": relationship_id,
            "invalid_reason": rng.choice([None, None, None, None, "D"]),
        }
        for relationship_id, candidate_ids, count in [
            ("Maps to", all_ids, 170),
            ("Is a", snomed_ids, 35),
            ("Is a", all_ids, 20),
            ("Concept replaced by", snomed_ids, 45),
        ]
        for _ in range(count)
    ]
    return {"concept": concepts, "concept_relationship": rng.with_copies(edges)}


def _sheets(rng: RandomDataGenerator) -> list[dict]:
    def generate_sparse_value(values: list) -> str | None:
        return rng.choice(values) if rng.random() < 0.2 else None

    def generate_cells(sheet_kind: str) -> dict:
        if sheet_kind == "category":
            return {
                "c0": rng.maybe(["A / b", "a_B", "a  - b", "É-x"]),
                "c3": rng.maybe(CONCEPT_IDS),
            }
        return {
            "c0": generate_sparse_value([*ATC_LABELS, ".."]),
            "c1": rng.maybe(ATC_LABELS),
            "c2": generate_sparse_value(ATC_CODES),
            "c3": rng.maybe([*ATC_CODES, " C07\n"]),
            "c4": (
                rng.maybe(ATC_LABELS[:3])
                if rng.random() < 0.5
                else rng.choice(ATC_LABELS)
            ),
        }

    return [
        {
            "sheet": sheet,
            "sheet_kind": sheet_kind,
            "row_no": row_no,
            "c1": RandomDataGenerator(row_no).term(),
        }
        | generate_cells(sheet_kind)
        for sheet in ("one", "two", "três")
        for row_no in rng.positions(90)
        for sheet_kind in [rng.choice(["category", "outline"])]
    ]


def generate_malformed_csv(
    rng: RandomDataGenerator, headers: list[str], values: list[str], separator: str
) -> str:
    """Generate delimited text with stray quotes, mixed line endings, and missing or extra fields."""
    edge_cases = [
        "",
        '""',
        f'"a{separator}b"',
        '"two\nlines"',
        '"say ""hi"""',
        'a"b',
        '"a"b',
        "a\rb",
    ]
    lines = [separator.join(headers)]
    for _ in range(rng.choice([0, 3, 8, 15])):
        num_fields = len(headers) + rng.choice([-1, 0, 0, 0, 0, 1])
        lines.append(
            separator.join(
                rng.choice(values * 2 + edge_cases) for _ in range(num_fields)
            )
        )
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\n\n", "\n\r\n"]) for line in lines
    )
    return rng.choice(["", "", "\n"]) + text + rng.choice([""] * 6 + ["last", '"open'])


def _generate_release_xml(rng: RandomDataGenerator, has_sections: bool) -> bytes:
    texts = [
        *DRUG_IDS[:5],
        "007",
        "",
        " a &amp; b ",
        "<![CDATA[<≥>]]>",
        "a<!-- note -->b",
        't\t"q',
    ]

    def generate_record(tag: str) -> str:
        field_names = rng.choices(["VPID", "APID", "NM", "OTHER"], k=rng.randint(0, 6))
        return f"<{tag}>{''.join(f'<{n}>{rng.choice(texts)}</{n}>' for n in field_names)}</{tag}>"

    def generate_records(tags: list[str]) -> str:
        return "\n".join(
            generate_record(rng.choice(tags)) for _ in range(rng.randint(0, 6))
        )

    if has_sections:
        section_names = rng.choices(["VMPS", "AMPS", "EXTRA"], k=rng.randint(1, 4))
        body = "".join(
            f"<{n}>{generate_records([n[:3], n[:3], 'VMP'])}</{n}>"
            for n in section_names
        )
    else:
        body = generate_records(["VMP", "STRAY"])
    return f"<ROOT>{body}</ROOT>".encode()[: rng.choice([None, None, None, None, -3])]


def _generate_raw_files(
    rng: RandomDataGenerator, readcode_paths: list[str]
) -> list[dict]:
    files = []
    list_paths = rng.sample(readcode_paths, 12) + [
        rng.path("readcode/new") for _ in range(8)
    ]
    for _ in range(70):
        path = rng.choice(list_paths)
        headers = rng.choices(
            ["readcode", '"readcode"', "readterm", "medcode", "Readcode"], k=3
        )
        text = generate_malformed_csv(
            rng, headers, READ_CODES, "," if path.endswith(".csv") else "\t"
        )
        content = text.encode(rng.choice(["utf-8"] * 5 + ["utf-8-sig", "utf-16"]))
        files.append(("list", path, rng.choice([content] * 12 + [b"", None])))
    files += [("removal", path, None) for path in rng.sample(list_paths, 10)]

    for i in range(10):
        headers = ["ATC", *GOLD_PRODUCT.columns[: rng.choice([2, 12])]]
        text = generate_malformed_csv(
            rng, headers, [*ATC_CODES, *PRODCODES[:6], "é–™"], ","
        )
        content = text.encode("windows-1252").replace(b"last", b"\x81")
        files.append(("atc", f"atc/{i}.txt", content if i else None))

    for i in range(8):
        schema = SECTIONS_SCHEMA if i % 2 else ONE_TABLE_SCHEMA
        files += [
            ("xml", f"dmd/r{i}.xml", _generate_release_xml(rng, i % 2))
            for _ in range(3)
        ]
        if i != 6:
            files.append(("xsd", f"dmd/r{i}.xsd", schema[: -5 if i == 7 else None]))
    files += [("xml", "dmd/r0.xml", None), ("xsd", "dmd/r2.xsd", SECTIONS_SCHEMA)]
    return [
        make_raw_file(i, *file, on=rng.randint(0, 3)) for i, file in enumerate(files)
    ]
