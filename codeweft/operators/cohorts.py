"""Build cohorts by applying codelists to patient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.joins import tiled_join
from codeweft.operators.lists import select_keys
from codeweft.storage.scratch import materialize_all


def build_cohorts(lines: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate matching observations per list and patient into counts and first and last times.

    ``observations`` has ``patient_id``, ``observed_at`` and ``medcodeid``; rows with a null in any
    of them are dropped. Observations are pre-aggregated per patient and code before the join,
    which is tiled because common codes are skewed on both sides.
    """
    patient_code_stats = (
        observations.dropna(subset=["patient_id", "observed_at", "medcodeid"])
        .groupBy("patient_id", "medcodeid")
        .agg(
            F.count("*").alias("observations"),
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
    )
    list_codes = select_keys(lines, medcodeid="code").distinct()
    return (
        tiled_join(*materialize_all(list_codes, patient_code_stats), "medcodeid")
        .groupBy("list_path", "patient_id")
        .agg(
            F.sum("observations").alias("observation_count"),
            F.count("*").alias("code_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min(F.struct("first_at", "medcodeid"))["medcodeid"].alias(
                "first_medcodeid"
            ),
        )
    )
