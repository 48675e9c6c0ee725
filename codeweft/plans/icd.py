"""Build codelists from ICD-10 pattern lists and audit the mappings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import layouts, libraries
from codeweft.concurrency import run_concurrently
from codeweft.functions.paths import link_file_path, pattern_list_path
from codeweft.layouts import Layout
from codeweft.operators import catalog, translation, vocabulary
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.operators.lists import resolve_output_paths
from codeweft.sources.inputs import Inputs, SourceLike, open_inputs, open_job
from codeweft.storage.output import Output, OutputLike
from codeweft.storage.scratch import materialize, materialize_all
from codeweft.storage.store import TableStore

CODE_COLUMNS = {"SNOMED": "snomedctconceptid", "Read": "readcode"}
# Link file headers that differ from their column names.
LINK_HEADERS = {
    "icd10": "ICD10",
    "icd10_term": "ICD10_term",
    "snomedctconceptid": "SnomedCTConceptId",
}


@dataclass(frozen=True)
class PatternSettings:
    """Keyword options for the pattern mapping jobs.

    Attributes:
        vocabularies: source vocabularies in priority order; each code uses the first containing it.
        wildcard: ``all`` strips every X from a prefix pattern, ``trailing`` only trailing ones.
        subfolders: whether to include lists in subfolders; outputs mirror the folder structure.
    """

    vocabularies: Sequence[str] = vocabulary.ICD_VOCABULARIES
    wildcard: str = "all"
    subfolders: bool = False

    def patterns(self, inputs: Inputs) -> DataFrame:
        """Return the classified patterns of the lists in scope."""
        lines = inputs.lines(
            replace(libraries.PATTERN_LISTS, subfolders=self.subfolders)
        )
        return vocabulary.classify_patterns(lines, self.wildcard)

    def links(self, inputs: Inputs, target: str) -> DataFrame:
        """Build the links from the patterns to the target vocabulary, ``SNOMED`` or ``Read``."""
        graph = inputs.tables("concept", "concept_relationship")
        return vocabulary.build_icd_links(
            self.patterns(inputs), *graph, target, self.vocabularies
        )

    def link_layout(self, target: str) -> Layout:
        """Return the link file layout for ``target``.

        If there is a fallback vocabulary, a final column named after it flags where it was used.
        """
        columns = [name for name in vocabulary.LINK_COLUMNS if name != "preferences"]
        names = [
            CODE_COLUMNS[target] if name == "concept_code" else name for name in columns
        ]
        headers = [LINK_HEADERS.get(name, name) for name in names]
        if len(self.vocabularies) == 1:
            return Layout(columns, headers)
        return Layout([*columns, "preferences"], [*headers, self.vocabularies[1]])


class _IcdMapping:
    """Build the ``links`` from all pattern lists to each target and write the output files.

    Output names are lowercased, so ``Asthma.csv`` and ``asthma.txt`` map to the same file. The
    list whose path sorts last is written, and the collision is recorded in
    ``icd_name_collisions``.
    """

    def __init__(
        self, inputs: Inputs, output: Output, settings: PatternSettings, *targets: str
    ):
        self._output, self._settings = output, settings
        lists = settings.patterns(inputs).select("list_path").distinct()
        output_paths = resolve_output_paths(lists, pattern_list_path("list_path"))
        self._collisions, *links = materialize_all(
            output_paths.filter("collides").drop("collides"),
            *[settings.links(inputs, target) for target in targets],
        )
        self.links = dict(zip(targets, links))

    def write_links(self, prefix: str = "icd") -> None:
        """Write each target's link files under ``<prefix>_links_<target>``."""

        def write_target(target: str) -> None:
            name = f"{prefix}_links_{target}".lower()
            layout = self._settings.link_layout(target)
            self._write(
                name, self.links[target], layout, link_file_path, "concept_code"
            )

        targets = self.links if self._output.destination.link_files else ()
        run_concurrently(
            self._collisions.sparkSession,
            partial(self._output.write_table, "icd_name_collisions", self._collisions),
            *[partial(write_target, target) for target in targets],
        )

    def write_lists_and_links(
        self, name: str, converted: DataFrame, layout: Layout
    ) -> None:
        run_concurrently(
            converted.sparkSession,
            partial(
                self._write,
                name,
                converted,
                layout,
                pattern_list_path,
                layout.columns[0],
            ),
            self.write_links,
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: Layout,
        path: Callable[[str], Column],
        order: str,
    ) -> None:
        skipped_lists = self._collisions.filter("list_path != written_from")
        output_df = skew_join(df, skipped_lists, "list_path", "left_anti")
        self._output.write_codelists(
            name, output_df, layout, path("list_path"), [order]
        )


def icd_links_snomed(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None, **settings
) -> DataFrame:
    """Map ICD-10 patterns to SNOMED concepts and record each concept's provenance.

    ``icd10cm`` contains 0 for a match via the preferred vocabulary and 1 via the fallback.

    Accepts ``vocabularies``, ``wildcard`` and ``subfolders``; see :class:`PatternSettings`.
    """
    return _links(
        *open_job(spark, source, output_root), PatternSettings(**settings), "SNOMED"
    )


def icd_links_read(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None, **settings
) -> DataFrame:
    """Map ICD-10 patterns to Read codes via SNOMED and record each code's provenance.

    Accepts ``vocabularies``, ``wildcard`` and ``subfolders``; see :class:`PatternSettings`.
    """
    return _links(
        *open_job(spark, source, output_root), PatternSettings(**settings), "Read"
    )


def icd_links_one_vocabulary(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    source_vocabulary: str = "ICD10",
    targets: Sequence[str] = ("SNOMED", "Read"),
    **settings,
) -> DataFrame:
    """Map ICD-10 patterns to each target using a single source vocabulary, with no fallback."""
    if not targets or not set(targets) <= set(CODE_COLUMNS):
        raise ValueError(
            f"targets must be out of {list(CODE_COLUMNS)}, not {targets!r}"
        )
    pattern_settings = PatternSettings(vocabularies=[source_vocabulary], **settings)
    mapping = _IcdMapping(
        *open_job(spark, source, output_root), pattern_settings, *targets
    )
    mapping.write_links(prefix=source_vocabulary)
    return union_by_name(*mapping.links.values()).drop("preferences")


def icd_to_aurum(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None, **settings
) -> DataFrame:
    """Build Aurum medical lists from ICD-10 pattern lists, with link files for review.

    Accepts ``vocabularies``, ``wildcard`` and ``subfolders``; see :class:`PatternSettings`.
    """
    inputs, output = open_job(spark, source, output_root)
    dictionary = inputs.table("aurum_medcode")
    mapping = _IcdMapping(inputs, output, PatternSettings(**settings), "SNOMED")
    codes = mapping.links["SNOMED"].withColumnRenamed("concept_code", "code")
    converted = materialize(translation.snomed_to_aurum(codes, dictionary))
    mapping.write_lists_and_links("icd_to_aurum", converted, layouts.AURUM_MEDICAL)
    return converted


def icd_to_gold(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None, **settings
) -> DataFrame:
    """Build GOLD medical lists from ICD-10 pattern lists, with link files for review.

    Accepts ``vocabularies``, ``wildcard`` and ``subfolders``; see :class:`PatternSettings`.
    """
    inputs, output = open_job(spark, source, output_root)
    dictionary = inputs.table("gold_medcode")
    mapping = _IcdMapping(inputs, output, PatternSettings(**settings), "Read")
    codes = mapping.links["Read"].withColumnRenamed("concept_code", "code")
    converted = materialize(translation.read_to_gold(codes, dictionary))
    mapping.write_lists_and_links("icd_to_gold", converted, layouts.GOLD_MEDICAL)
    return converted


def icd_pattern_matches(
    spark: SparkSession, source: SourceLike, **settings
) -> DataFrame:
    """Expand each list's ICD patterns into the full codes they match.

    Accepts ``vocabularies``, ``wildcard`` and ``subfolders``; see :class:`PatternSettings`.
    """
    inputs = open_inputs(spark, source)
    pattern_settings = PatternSettings(**settings)
    icd = vocabulary.apply_vocabulary_preference(
        inputs.table("concept"), pattern_settings.vocabularies
    )
    return vocabulary.match_code_patterns(
        pattern_settings.patterns(inputs), icd
    ).select(
        "list_path",
        "icd_pattern",
        "match_kind",
        "concept_id",
        "concept_code",
        "concept_name",
        F.col("preference").alias("icd10cm"),
    )


def icd_pattern_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag patterns that match nothing, are too long, or contain an X that is not a wildcard."""
    inputs = open_inputs(spark, source)
    return vocabulary.audit_patterns(
        inputs.lines(libraries.PATTERN_LISTS), inputs.table("concept")
    )


def icd_mapping_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the ICD codes that match a pattern list but have no GOLD mapping, with the reason."""
    inputs = open_inputs(spark, source)
    return vocabulary.find_mapping_gaps(
        PatternSettings().patterns(inputs),
        *inputs.tables("concept", "concept_relationship", "gold_medcode"),
    )


def icd_route_comparison(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare ICD-to-GOLD mappings via concept relationships with those via Aurum's Read codes."""
    inputs = open_inputs(spark, source)
    return vocabulary.compare_routes(
        PatternSettings().patterns(inputs),
        *inputs.tables(
            "concept", "concept_relationship", "aurum_medcode", "gold_medcode"
        ),
    )


def consolidate_icd_lists(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Combine all ICD pattern files into one table that records each line's source file.

    The lines are appended atomically to the ``icd10_codes`` table.
    """
    inputs, output = open_job(spark, source, output_root)
    scope = libraries.ListScope(libraries.PATTERN_LISTS.library, subfolders=False)
    lines = catalog.consolidate_lists(inputs.files(scope), inputs.lines(scope))
    lines = materialize(
        lines.selectExpr("id", "filename", "line_no", "term", "code AS icd10")
    )
    (store or output.store("vocabulary")).commit(
        append={"icd10_codes": lines.drop("line_no")}
    )
    return lines


def _links(
    inputs: Inputs, output: Output, settings: PatternSettings, target: str
) -> DataFrame:
    mapping = _IcdMapping(inputs, output, settings, target)
    mapping.write_links()
    column_renames = {"concept_code": CODE_COLUMNS[target], "preferences": "icd10cm"}
    return mapping.links[target].withColumnsRenamed(column_renames)
