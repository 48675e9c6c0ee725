"""Translate code lists in bulk from one coding system to another."""

from pyspark.sql import DataFrame

from codeweft.layouts import AURUM_MEDICAL, AURUM_PRODUCT, GOLD_MEDICAL
from codeweft.operators import crosswalks
from codeweft.operators.joins import skew_join
from codeweft.operators.lists import (
    drop_blank_keys,
    lookup_codes,
    select_keys,
    select_layout_columns,
)
from codeweft.storage.scratch import materialize


def read_to_aurum(lines: DataFrame, aurum_medcode: DataFrame) -> DataFrame:
    """Return all Aurum entries that match each list's Read codes."""
    list_codes = select_keys(lines, cleansedreadcode="code")
    return select_layout_columns(
        lookup_codes(list_codes, aurum_medcode, "cleansedreadcode"), AURUM_MEDICAL
    )


def translate_matches_to_aurum(
    matches: DataFrame, aurum_medcode: DataFrame
) -> DataFrame:
    """Translate like :func:`read_to_aurum`, given distinct codes with a known ``match_count``."""
    list_codes = matches.filter("match_count > 0").selectExpr(
        "list_path", "code AS cleansedreadcode"
    )
    entries = drop_blank_keys(aurum_medcode, "cleansedreadcode").distinct()
    return select_layout_columns(
        skew_join(list_codes, entries, "cleansedreadcode"), AURUM_MEDICAL
    )


def read_to_gold(lines: DataFrame, gold_medcode: DataFrame) -> DataFrame:
    """Return all GOLD entries that match each list's Read codes."""
    list_codes = select_keys(lines, readcode="code")
    return select_layout_columns(
        lookup_codes(list_codes, gold_medcode, "readcode"), GOLD_MEDICAL
    )


def snomed_to_aurum(lines: DataFrame, aurum_medcode: DataFrame) -> DataFrame:
    """Return all Aurum entries that match each list's SNOMED concepts."""
    list_codes = select_keys(lines, snomedctconceptid="code")
    return select_layout_columns(
        lookup_codes(list_codes, aurum_medcode, "snomedctconceptid"), AURUM_MEDICAL
    )


def snomed_to_gold(
    lines: DataFrame, aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    """Map each list to GOLD entries via Aurum's Read codes, one row per entry and concept."""
    list_codes = select_keys(lines, snomedctconceptid="code").distinct()
    read_codes = skew_join(
        list_codes,
        crosswalks.map_concepts_to_read_codes(aurum_medcode),
        "snomedctconceptid",
    )
    gold_entries = skew_join(read_codes, gold_medcode.distinct(), "readcode")
    return select_layout_columns(gold_entries, GOLD_MEDICAL, "snomedctconceptid")


def aurum_to_gold(
    lines: DataFrame, aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    """Map each list's Aurum ids to GOLD entries via the Read codes in the Aurum dictionary."""
    read_codes = aurum_medcode.selectExpr("medcodeid", "cleansedreadcode AS code")
    read_lines = lookup_codes(
        select_keys(lines, medcodeid="code"), read_codes, "medcodeid"
    )
    return read_to_gold(read_lines, gold_medcode)


def products_by_code(lines: DataFrame, aurum_prodcode: DataFrame) -> DataFrame:
    """Return each list's Aurum products, matched on the dm+d codes in the list itself."""
    list_codes = select_keys(lines, dmdid="alt_code")
    return select_layout_columns(
        lookup_codes(list_codes, aurum_prodcode, "dmdid"), AURUM_PRODUCT
    )


def products_by_code_or_name(
    lines: DataFrame, gold_prodcode: DataFrame, aurum_prodcode: DataFrame
) -> DataFrame:
    """Match each list to Aurum products by dm+d code or name, one row per GOLD-Aurum pair."""
    list_codes = select_keys(lines, prodcode="code").distinct()
    gold_products = gold_prodcode.join(
        list_codes.select("prodcode").distinct(), "prodcode", "left_semi"
    )
    gold_products = materialize(
        gold_products.select("prodcode", "dmdcode", "productname")
    )
    pairs = skew_join(
        list_codes,
        crosswalks.either_key_crosswalk(gold_products, aurum_prodcode),
        "prodcode",
    )
    products = skew_join(pairs, aurum_prodcode.distinct(), "prodcodeid")
    return select_layout_columns(products, AURUM_PRODUCT, "prodcode")


def match_product_ids_by_code_or_name(
    lines: DataFrame, gold_prodcode: DataFrame, aurum_prodcode: DataFrame
) -> DataFrame:
    """Return only the ``prodcodeid`` values of :func:`products_by_code_or_name` for each list.

    Names are deduplicated per list, however many products share them, so an id appears at most
    twice.
    """

    def explode_join_keys(products: DataFrame, id_col: str, code_col: str) -> DataFrame:
        key_expr = f"explode(array('code ' || {code_col}, 'name ' || lower(productname))) AS key"
        return products.selectExpr(id_col, key_expr)

    gold_keys = explode_join_keys(gold_prodcode, "prodcode", "dmdcode")
    aurum_keys = explode_join_keys(
        drop_blank_keys(aurum_prodcode, "dmdid"), "prodcodeid", "dmdid"
    )
    list_keys = lookup_codes(select_keys(lines, prodcode="code"), gold_keys, "prodcode")
    return lookup_codes(list_keys.select("list_path", "key"), aurum_keys, "key").drop(
        "key"
    )


def products_by_hierarchy(
    lines: DataFrame,
    gold_prodcode: DataFrame,
    aurum_prodcode: DataFrame,
    dmd_products: DataFrame,
) -> DataFrame:
    """Match lists to distinct Aurum products by dm+d code, falling back to parent or children."""
    dmd_lookup = drop_blank_keys(gold_prodcode, "dmdcode").select("prodcode", "dmdcode")
    list_codes = lookup_codes(
        select_keys(lines, prodcode="code"), dmd_lookup, "prodcode"
    )
    routes = crosswalks.build_tiered_routes(aurum_prodcode, dmd_products)
    mapped_codes = skew_join(
        list_codes.select("list_path", "dmdcode").distinct(), routes, "dmdcode"
    )
    products = lookup_codes(
        mapped_codes.select("list_path", "dmdid"), aurum_prodcode, "dmdid"
    )
    return select_layout_columns(products, AURUM_PRODUCT)
