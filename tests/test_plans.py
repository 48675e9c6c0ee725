"""Check the physical plans of queries that must scale to a large codelist library."""

import pytest
from pyspark.sql import functions as F

from codeweft import libraries
from codeweft.operators import crosswalks, expansion
from codeweft.operators.lists import select_keys
from codeweft.operators.translation import products_by_code_or_name
from codeweft.plans import translation
from codeweft.sources.inputs import open_inputs
from tests.support import assert_scalable, get_physical_plan, watching_writes


def test_nested_loop_join_is_detected_on_write(spark, awkward, out, monkeypatch):
    def join_on_either_key(gold_df, aurum_df):
        condition = F.expr(
            "dmdcode = dmdid OR lower(g.productname) = lower(a.productname)"
        )
        return (
            gold_df.alias("g")
            .join(aurum_df.alias("a"), condition)
            .select("prodcode", "prodcodeid")
        )

    monkeypatch.setattr(crosswalks, "either_key_crosswalk", join_on_either_key)
    with watching_writes(assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        translation.products_by_code_or_name(spark, awkward, out)


def test_tiled_join_plans_scan_list_rows_at_most_twice(spark, sample):
    inputs = open_inputs(spark, sample)
    lines_df = inputs.lines(libraries.AURUM_LISTS)
    members_df = select_keys(
        lines_df, medcodeid="code", snomedctconceptid="snomedctconceptid"
    )
    product_dfs = inputs.tables("gold_prodcode", "aurum_prodcode")
    for result_df in (
        expansion.expand_by_concept(members_df, inputs.table("aurum_medcode")),
        products_by_code_or_name(inputs.lines(libraries.PRODUCT_LISTS), *product_dfs),
    ):
        file_scans = [
            line
            for line in get_physical_plan(result_df).splitlines()
            if "FileScan" in line
        ]
        assert 0 < sum("list_path#" in line for line in file_scans) <= 2
