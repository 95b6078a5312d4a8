"""Column functions over file paths, kept exactly as stored (no percent-decoding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scheme(uri: Column | str) -> Column:
    """Text before the first ':'."""
    return F.substring_index(_col(uri), ":", 1)


def file_name(uri: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(uri), "/", -1)


def extension(uri: Column | str) -> Column:
    """Lower-cased text after the last '.' of the file name.

    '' when the name has no '.' or only a leading one (as in '.profile').
    """
    name = file_name(uri)
    stem = F.substring(name, 2, 1 << 30)
    return F.when(F.instr(stem, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def is_hidden(uri: Column | str) -> Column:
    """True for names a folder reader skips: those starting with '_' or '.'."""
    name = file_name(uri)
    return name.startswith("_") | name.startswith(".")


def is_compressed(uri: Column | str) -> Column:
    """True for gzip files, whose name ends in '.gz' in any case."""
    return F.lower(file_name(uri)).endswith(".gz")
