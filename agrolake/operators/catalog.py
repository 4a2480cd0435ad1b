"""Image catalog: a listing of file paths becomes one labelled row per image.

Chain: distinct paths -> image filter -> path parts -> folder labels ->
keyed split -> catalog columns.  Every step is a narrow projection or filter,
so the whole chain runs in one stage after the optional de-duplication of
listed paths.  Image bytes are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.functions import keyed_draw, labels, paths

# File-name suffixes the catalog keeps, compared lower-cased.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")
# Extensions (without the dot) that count as images in extension reports.
IMAGE_EXTENSION_NAMES = ("jpg", "jpeg", "png")
# Root of the plant image tree in the stored listings.
DEFAULT_ROOT = "/data/plant_images"

CATALOG_COLUMNS = ("filename", "plant_name", "disease_type", "file_path", "dataset_split")


def distinct_paths(files: DataFrame, path_col: str = "file_path", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per path.  Listed copies of a path are identical, so any copy will do."""
    cols = [path_col, *keep]
    if keep:
        return files.select(*cols).dropDuplicates([path_col])
    return files.select(*cols).distinct()


def image_filter(files: DataFrame, path_col: str = "file_path",
                 extensions: tuple[str, ...] = IMAGE_EXTENSIONS) -> DataFrame:
    """Rows whose file name ends, ignoring case, with one of ``extensions``."""
    return files.filter(paths.has_suffix(paths.file_name(F.col(path_col)), extensions))


def non_image_filter(files: DataFrame, path_col: str = "file_path",
                     extensions: tuple[str, ...] = IMAGE_EXTENSIONS) -> DataFrame:
    """The complement of :func:`image_filter`."""
    return files.filter(~paths.has_suffix(paths.file_name(F.col(path_col)), extensions))


def path_parts(files: DataFrame, root: str = DEFAULT_ROOT, path_col: str = "file_path") -> DataFrame:
    """Adds filename, folder (immediate parent), relative_path and folder_path."""
    p = F.col(path_col)
    rel = paths.relative_path(p, root)
    return (files
            .withColumn("filename", paths.file_name(p))
            .withColumn("folder", paths.parent_folder(p))
            .withColumn("relative_path", rel)
            .withColumn("folder_path", paths.folder_path(rel)))


def folder_labels(files: DataFrame, folder_col: str = "folder",
                  sep: str = labels.LABEL_SEPARATOR, unknown: str = labels.UNKNOWN_LABEL) -> DataFrame:
    """Adds plant_name and disease_type parsed from the folder name."""
    folder = F.col(folder_col)
    return (files
            .withColumn("plant_name", labels.plant_name(folder, sep))
            .withColumn("disease_type", labels.disease_type(folder, sep, unknown)))


def dataset_split(df: DataFrame, key_col: str = "relative_path",
                  cuts: tuple[float, float] = keyed_draw.SPLIT_CUTS,
                  seed: int = keyed_draw.DEFAULT_SEED) -> DataFrame:
    """Adds dataset_split, a repeatable draw keyed by ``key_col`` (the root-relative path).

    The relative path is the key because file names repeat across folders and
    absolute paths change when a tree is moved.
    """
    u = keyed_draw.unit_draw(keyed_draw.draw_key("split", seed, F.col(key_col)))
    return df.withColumn("dataset_split", keyed_draw.split_label(u, cuts))


def catalog_project(df: DataFrame) -> DataFrame:
    """The five catalog columns in handoff order."""
    return df.select(*CATALOG_COLUMNS)


def labelled_images(files: DataFrame, root: str = DEFAULT_ROOT, path_col: str = "file_path",
                    seed: int = keyed_draw.DEFAULT_SEED, dedupe: bool = True,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Images with every working column (filename, folder, relative_path,
    folder_path, plant_name, disease_type, dataset_split) plus ``keep``."""
    base = files.withColumnRenamed(path_col, "file_path") if path_col != "file_path" else files
    base = distinct_paths(base, "file_path", keep) if dedupe else base.select("file_path", *keep)
    return (base
            .transform(image_filter)
            .transform(lambda d: path_parts(d, root))
            .transform(folder_labels)
            .transform(lambda d: dataset_split(d, seed=seed)))


def image_catalog(files: DataFrame, root: str = DEFAULT_ROOT, path_col: str = "file_path",
                  seed: int = keyed_draw.DEFAULT_SEED, dedupe: bool = True) -> DataFrame:
    """The finished catalog: filename, plant_name, disease_type, file_path, dataset_split.

    ``dedupe`` removes listed copies of a path (one narrow shuffle of paths);
    a listing that is known to be unique can skip it and stay shuffle-free.
    """
    return catalog_project(labelled_images(files, root, path_col, seed, dedupe))
