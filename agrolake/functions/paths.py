"""Path expressions over '/'-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_root(root: str) -> str:
    """Root without a trailing slash (a bare '/' stays '/')."""
    return root.rstrip("/") or "/"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.split_part(path, F.lit("/"), F.lit(-1))


def parent_folder(path: Column) -> Column:
    """Name of the immediate parent folder; a file directly under a root takes the root's name."""
    return F.split_part(path, F.lit("/"), F.lit(-2))


def relative_path(path: Column, root: str) -> Column:
    """Path below ``root`` (no leading slash); paths outside the root stay whole."""
    prefix = normalize_root(root)
    prefix = prefix if prefix.endswith("/") else prefix + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def folder_path(rel: Column) -> Column:
    """Folders between the root and the file name, '' for a file directly under the root."""
    kept = F.length(rel) - F.length(file_name(rel)) - 1
    return F.when(kept > 0, F.substring(rel, F.lit(1), kept)).otherwise("")


def extension(name: Column) -> Column:
    """Lower-cased text after the last '.' of a file name, '' when it has no '.'."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.split_part(name, F.lit("."), F.lit(-1)))).otherwise(F.lit(""))


def has_suffix(name: Column, suffixes: tuple[str, ...]) -> Column:
    """Lower-cased name ends with one of ``suffixes`` (a plain suffix test, not a regex)."""
    low = F.lower(name)
    cond = None
    for s in suffixes:
        c = low.endswith(s.lower())
        cond = c if cond is None else (cond | c)
    return cond
