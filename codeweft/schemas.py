"""Input table schemas. All codes are strings, even those that look numeric."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_TIME = TimestampType()
_DATE = DateType()


def _build_schema(columns: str, **type_overrides: DataType) -> StructType:
    """Build a schema of nullable columns in the given order, defaulting to string type."""
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in columns.split()
        ]
    )


_AURUM_ENTRY_COLUMNS = (
    "medcodeid term originalreadcode cleansedreadcode snomedctconceptid snomedctdescriptionid "
    "release_tag emiscodecategoryid"
)

SCHEMAS = {
    "list_files": _build_schema(
        "list_path is_folder modified_at", is_folder=BooleanType(), modified_at=_TIME
    ),
    "list_rows": _build_schema(
        "list_path line_no code alt_code term snomedctconceptid originalreadcode "
        "snomedctdescriptionid release_tag emiscodecategoryid drugsubstancename "
        "substancestrength formulation routeofadministration",
        line_no=_LONG,
    ),
    "raw_files": _build_schema(
        "file_id file_kind file_path file_bytes modified_at received_at",
        file_id=_LONG,
        file_bytes=BinaryType(),
        modified_at=_TIME,
        received_at=_TIME,
    ),
    "sheet_rows": _build_schema("sheet sheet_kind row_no c0 c1 c2 c3 c4", row_no=_LONG),
    "aurum_medcode": _build_schema(_AURUM_ENTRY_COLUMNS),
    "gold_medcode": _build_schema(
        "medcode readcode clinicalevents immunisationevents referralevents testevents readterm "
        "databasebuild",
        clinicalevents=_LONG,
        immunisationevents=_LONG,
        referralevents=_LONG,
        testevents=_LONG,
    ),
    "aurum_prodcode": _build_schema(
        "prodcodeid dmdid termfromemis productname formulation routeofadministration "
        "drugsubstancename substancestrength bnfchapter release_tag"
    ),
    "gold_prodcode": _build_schema(
        "prodcode dmdcode therapyevents gemscriptcode productname drugsubstancename "
        "substancestrength formulation routeofadministration bnfcode bnfheader databasebuild",
        therapyevents=_LONG,
    ),
    "medcode_updates": _build_schema(
        f"update_id change_type {_AURUM_ENTRY_COLUMNS} issued_at received_at",
        update_id=_LONG,
        issued_at=_TIME,
        received_at=_TIME,
    ),
    "observations": _build_schema(
        "patient_id observed_at medcodeid", patient_id=_LONG, observed_at=_TIME
    ),
    "dmd_products": _build_schema("dmd_id dmd_level vpid nm"),
    "concept": _build_schema(
        "concept_id concept_name concept_code domain_id vocabulary_id concept_class_id "
        "valid_start_date valid_end_date invalid_reason",
        concept_id=_LONG,
        valid_start_date=_DATE,
        valid_end_date=_DATE,
    ),
    "concept_relationship": _build_schema(
        "concept_id_1 concept_id_2 relationship_id valid_start_date valid_end_date invalid_reason",
        concept_id_1=_LONG,
        concept_id_2=_LONG,
        valid_start_date=_DATE,
        valid_end_date=_DATE,
    ),
}


def conform_to_schema(df: DataFrame, table: str, as_text: bool = False) -> DataFrame:
    """Select and cast columns to match the schema of ``table``, or to strings if ``as_text``.

    Column names are matched case-insensitively. Raises ``ValueError`` listing any missing columns.
    """
    schema = SCHEMAS[table]
    if df.schema == schema and not as_text:
        return df
    source_columns = {name.lower(): name for name in df.columns}
    if "release" in source_columns:
        # The Aurum dictionaries ship with this column name, which is a reserved word in SQL.
        source_columns.setdefault("release_tag", source_columns["release"])
    missing = [name for name in schema.names if name not in source_columns]
    if missing:
        raise ValueError(
            f"table {table} lacks the required columns: {', '.join(missing)}"
        )
    types = {field.name: "string" if as_text else field.dataType for field in schema}
    return df.select(
        [
            df[source_columns[name]].cast(dtype).alias(name)
            for name, dtype in types.items()
        ]
    )
