"""Layouts of the TSV output files: columns, headers and encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from codeweft.schemas import SCHEMAS


@dataclass(frozen=True)
class Layout:
    """A TSV file layout in which ``columns`` are written in order, labeled with ``headers``."""

    columns: Sequence[str]
    headers: Sequence[str]
    encoding: str = "utf-8"

    @property
    def header(self) -> str:
        """The header row, including its trailing newline."""
        return "\t".join(self.headers) + "\n"

    @classmethod
    def plain(cls, columns: Sequence[str], encoding: str = "utf-8") -> "Layout":
        """Create a layout that uses the column names as headers."""
        return cls(columns, columns, encoding)


# Headers match the dictionaries published by the Aurum and GOLD databases.
AURUM_MEDICAL = Layout(
    SCHEMAS["aurum_medcode"].names,
    (
        "MedCodeId",
        "Term",
        "OriginalReadCode",
        "CleansedReadCode",
        "SnomedCTConceptId",
        "SnomedCTDescriptionId",
        "Release",
        "EmisCodeCategoryId",
    ),
)
AURUM_PRODUCT = Layout(
    SCHEMAS["aurum_prodcode"].names,
    (
        "ProdCodeId",
        "dmdid",
        "TermfromEMIS",
        "ProductName",
        "Formulation",
        "RouteOfAdministration",
        "DrugSubstanceName",
        "SubstanceStrength",
        "BNFChapter",
        "Release",
    ),
)
GOLD_MEDICAL = Layout.plain(SCHEMAS["gold_medcode"].names)
GOLD_PRODUCT = Layout.plain(SCHEMAS["gold_prodcode"].names)
HOSPITAL_CODES = Layout(("concept_code", "concept_name"), ("code", "term"))
HOSPITAL_LINKS = Layout(
    ("concept_code", "concept_name", "start_code", "start_name", "distance"),
    ("code", "term", "SnomedCTConceptId", "concept_name", "distance"),
)

# Layouts of the researcher-facing reports.
CONVERSION_REPORT = Layout(
    ("name", "converted", "not_converted"),
    ("Name", "Converted", "Not converted"),
    "latin-1",
)
AUDIT_REPORT = Layout(
    ("name", "converted", "not_converted", "missing_readcodes", "duplicated_readcodes"),
    ("Name", "Converted", "Not converted", "Missing readcodes", "Duplicated readcodes"),
    "latin-1",
)
HIERARCHY_REPORT = Layout(
    ("name", "converted", "original_count"),
    ("Name", "Converted", "Original Count"),
    "latin-1",
)
EXPANSION_REPORT = Layout(
    ("name", "extra_count", "present_in_other_files"),
    ("Name", "Extra code count", "Codes present in other files"),
    "latin-1",
)
CATEGORY_REPORT = Layout(("slug", "code_count"), ("filename", "count"))
OUTLINE_REPORT = Layout(
    ("file_name", "code_count"), ("filename", "code count"), "latin-1"
)
