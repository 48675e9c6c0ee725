"""Column expressions for codelist paths such as ``readcode/asthma/broad.txt``.

The first segment is the library and the last is the file name. Everything before the file name
is the folder, and everything after the library is the relative path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeweft.functions.text import as_column


def library_of(path: Column | str) -> Column:
    """Return the library: ``readcode/asthma/broad.txt`` -> ``readcode``."""
    return F.substring_index(path, "/", 1)


def get_file_name(path: Column | str) -> Column:
    """Return the file name: ``readcode/asthma/broad.txt`` -> ``broad.txt``."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column | str) -> Column:
    """Return the parent folder: ``readcode/asthma/broad.txt`` -> ``readcode/asthma``."""
    return _remove_suffix(path, F.concat(F.lit("/"), get_file_name(path)))


def relative_path(path: Column | str) -> Column:
    """Strip the library prefix: ``readcode/asthma/broad.txt`` -> ``asthma/broad.txt``."""
    return F.substr(as_column(path), F.instr(path, "/") + 1)


def split_path(path: Column | str) -> Column:
    """Split a path into segments. As a sort key, this puts a folder just before its contents."""
    return F.split(path, "/")


def has_hidden_segment(path: Column) -> Column:
    """Return whether any folder or file name in the path starts with ``.`` or ``_``."""
    return (
        path.contains("/.")
        | path.contains("/_")
        | path.startswith(".")
        | path.startswith("_")
    )


def is_in_hidden_folder(path: Column) -> Column:
    """Return whether any folder in the path starts with ``.`` or ``_``.

    The substring checks short-circuit, so the regex is evaluated for few paths.
    """
    return has_hidden_segment(path) & path.rlike(r"(?:\A|/)[._][^/]*/")


def has_archive_segment(path: Column) -> Column:
    """Return whether any folder or file name in the path has an archive extension."""
    return path.rlike(r"\.(?:zip|rar|7z)(?:/|\z)")


def get_extension(path: Column | str) -> Column:
    """Return the file extension, or ``''`` if there is none: ``a/b.v2.txt`` -> ``.txt``."""
    extension = F.concat(F.lit("."), F.substring_index(path, ".", -1))
    return F.when(get_file_name(path).contains("."), extension).otherwise("")


def strip_extension(path: Column | str) -> Column:
    """Remove the file extension: ``a/b.v2.txt`` -> ``a/b.v2``."""
    return _remove_suffix(path, get_extension(path))


def add_stem_suffix(path: Column | str, suffix: str) -> Column:
    """Insert a suffix before the extension: ``a/b.txt`` with ``_extra`` -> ``a/b_extra.txt``."""
    return F.concat(strip_extension(path), F.lit(suffix), get_extension(path))


def build_output_path(path: Column | str, suffix: str, subfolder: str = "") -> Column:
    """Build a path from the relative folder, optional subfolder, lowercased stem and suffix."""
    folder = _remove_suffix(relative_path(path), get_file_name(path))
    stem = F.lower(strip_extension(get_file_name(path)))
    return F.concat(
        folder, F.lit(f"{subfolder}/" if subfolder else ""), stem, F.lit(suffix)
    )


def pattern_list_path(path: Column | str) -> Column:
    """Return the output path of the codelist built from an ICD pattern list."""
    return build_output_path(path, ".txt")


def link_file_path(path: Column | str) -> Column:
    """Return the provenance file path for the codelist built from an ICD pattern list."""
    return build_output_path(path, "_link.txt", "link")


def _remove_suffix(path: Column | str, suffix: Column) -> Column:
    """Remove the suffix by byte length, which avoids the cost of counting characters."""
    byte_length = F.octet_length(path) - F.octet_length(suffix)
    return F.left(as_column(path).cast("binary"), byte_length).cast("string")
