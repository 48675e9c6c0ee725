"""Slugify spreadsheet labels into file and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeweft.functions.text import null_to_empty, strip

# Patterns replaced with "_" in each type of name. Published lists already use these names, so a
# quirk is kept for compatibility: in leaf names, a hyphen also consumes the next character.
CATEGORY_SEPARATORS = " [/-] |[/ ]"
FOLDER_SEPARATORS = " - |, |[- ]"
LEAF_SEPARATORS = " - |, | |-[^>-]"

# These limits keep the full path within the 256-character limit of a Windows share.
MAX_FOLDER_PATH_LENGTH = 200
MAX_LEAF_STEM_LENGTH = 51


def category_slug(label: Column | str) -> Column:
    """Slugify a category label: ``Falls / trips`` -> ``falls_trips``."""
    return _slugify(label, CATEGORY_SEPARATORS)


def top_folder_slug(label: Column | str) -> Column:
    """Slugify a folder label: ``Blood, blood-forming organs`` -> ``blood_blood_forming_organs``."""
    return _slugify(_to_single_line(label), FOLDER_SEPARATORS)


def class_folder_path(root: str, top_folder: str, code: str, label: str) -> Column:
    """Build ``root/top_folder/<code>_<label>``; return null if the top folder or code is null."""
    folder_name = _slugify(
        F.replace(_join_code_and_label(code, label), F.lit("->")), FOLDER_SEPARATORS
    )
    path = F.concat(F.lit(f"{root}/"), top_folder, F.lit("/"), folder_name)
    return F.substring(path, 1, MAX_FOLDER_PATH_LENGTH)


def leaf_file_name(code: str, label: str) -> Column:
    """``C07`` and ``Beta-blockers, plain`` give ``c07_beta_lockers_plain.txt``."""
    stem = _slugify(_join_code_and_label(code, label), LEAF_SEPARATORS)
    return F.concat(F.substring(stem, 1, MAX_LEAF_STEM_LENGTH), F.lit(".txt"))


def _slugify(text: Column | str, separator_regex: str) -> Column:
    return F.lower(F.regexp_replace(text, separator_regex, "_"))


def _to_single_line(cell: Column | str) -> Column:
    return F.replace(strip(cell), F.lit("\n"))


def _join_code_and_label(code: str, label: str) -> Column:
    return F.concat(
        _to_single_line(code), F.lit("_"), _to_single_line(null_to_empty(label))
    )
