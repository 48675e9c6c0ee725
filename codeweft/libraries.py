"""File formats of the codelist libraries, and the path filters that select each job's input."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeweft.functions import paths
from codeweft.sources.delimited import FileFormat

# For each library, maps the ``list_rows`` columns to a source header name or field position.
LIST_FORMATS = {
    "readcode": FileFormat(
        {"code": "readcode", "alt_code": "medcode", "term": "readterm"}, "\t"
    ),
    "snomed": FileFormat(
        {
            "code": "MedCodeId",
            "term": "Term",
            "originalreadcode": "OriginalReadCode",
            "alt_code": "CleansedReadCode",
            "snomedctconceptid": "SnomedCTConceptId",
            "snomedctdescriptionid": "SnomedCTDescriptionId",
            "release_tag": "Release",
            "emiscodecategoryid": "EmisCodeCategoryId",
        },
        "\t",
    ),
    "prodcode": FileFormat(
        {
            "code": "prodcode",
            "alt_code": "dmdcode",
            "term": "productname",
            "drugsubstancename": "drugsubstancename",
            "substancestrength": "substancestrength",
            "formulation": "formulation",
            "routeofadministration": "routeofadministration",
        },
        "\t",
    ),
    "snomed_export": FileFormat({"code": "concept_code", "term": "concept_name"}, ","),
    "read_export": FileFormat({"code": "concept_code", "term": "concept_name"}, ","),
    "icd_patterns": FileFormat({"code": "ICD10 CODE", "term": "ICD10 TERM"}, ","),
    "icd10": FileFormat({"code": 0, "term": 1}, "\t"),
    "opcs4": FileFormat({"code": 0, "alt_code": 1, "term": 2}, "\t"),
}

# Legacy Read lists have unreliable headers but fixed field positions.
READ_BY_POSITION = FileFormat({"code": 5, "term": 6, "alt_code": 0}, "\t")


@dataclass(frozen=True)
class ListScope:
    """A path filter that selects a job's input files in one library. Rules are case-sensitive."""

    library: str
    endings: tuple[str, ...] = ()
    excluded_names: tuple[str, ...] = ()
    derived_suffix: str | None = None
    subfolders: bool = True
    hidden_folders: bool = False

    def takes(self, path: Column) -> Column:
        """Return whether the path is in scope. The library prefix is pushed down to the scan."""
        in_scope = path.startswith(f"{self.library}/")
        for is_excluded in self._objections(path).values():
            in_scope &= ~is_excluded
        return in_scope

    def decision(self, path: Column) -> Column:
        """Return the first exclusion reason for a path in this library, or ``taken`` if none."""
        reasons = [
            F.when(condition, reason)
            for reason, condition in self._objections(path).items()
        ]
        return F.coalesce(*reasons, F.lit("taken"))

    def _objections(self, path: Column) -> dict[str, Column]:
        exclusions = {}
        if not self.hidden_folders:
            exclusions["hidden"] = paths.is_in_hidden_folder(path)
        if not self.subfolders:
            exclusions["subfolder"] = paths.relative_path(path).contains("/")
        if self.endings:
            exclusions["extension"] = ~_ends_with_any(path, self.endings)
        if self.excluded_names:
            exclusions["excluded"] = _ends_with_any(
                path, [f"/{n}" for n in self.excluded_names]
            )
        if self.derived_suffix:
            derived_suffixes = [
                self.derived_suffix + extension for extension in self.endings
            ]
            exclusions["derived"] = _ends_with_any(path, derived_suffixes)
        return exclusions


@dataclass(frozen=True)
class CatalogScope(ListScope):
    """The catalog's path filter: files of any extension in subfolders, excluding hidden paths."""

    skip_archives: bool = False

    def takes(self, path: Column) -> Column:
        return self.takes_folder(path) & paths.relative_path(path).contains("/")

    def takes_folder(self, path: Column) -> Column:
        """Return whether a folder becomes a group. Unlike files, it may be in the library root."""
        in_scope = path.startswith(f"{self.library}/") & ~paths.has_hidden_segment(path)
        return (
            in_scope & ~paths.has_archive_segment(path)
            if self.skip_archives
            else in_scope
        )


def _ends_with_any(path: Column, suffixes: Sequence[str]) -> Column:
    first, *rest = suffixes
    condition = path.endswith(first)
    for suffix in rest:
        condition |= path.endswith(suffix)
    return condition


def whole_library(library: str) -> ListScope:
    """Return a scope that includes every file in a library, regardless of name or folder."""
    return ListScope(library, hidden_folders=True)


EXTRA_SUFFIX = "_extra"

# The excluded files are dictionary dumps and an old report stored alongside the lists.
READ_LISTS = ListScope("readcode", (".txt",), ("medcode_20200601.txt",))
PRODUCT_LISTS = ListScope("prodcode", (".txt",), ("prodcode_20200601.txt",))
HIERARCHY_PRODUCT_LISTS = replace(
    PRODUCT_LISTS, excluded_names=("prodcode_20200601.txt", "prodcode_20201019.txt")
)
PATTERN_LISTS = ListScope(
    "icd_patterns", (".csv", ".txt"), ("icd10_extraction_report.txt",), subfolders=False
)
AURUM_LISTS = ListScope("snomed", (".txt",), derived_suffix=EXTRA_SUFFIX)
CONCEPT_LISTS = ListScope("snomed_export", (".csv",))
READ_EXPORTS = ListScope("read_export", (".csv",), subfolders=False)
