"""Image catalog jobs over the ``image_files`` listing.

The listing may hold copies of a path; every job counts a path once.  The
catalog itself is built by :mod:`agrolake.operators.catalog`; the reports here
are aggregations over it or over the raw listing, each planned as partial
(map-side) aggregation followed by one shuffle on the report key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions import paths
from agrolake.functions.keyed_draw import DEFAULT_SEED, SPLIT_CUTS, SPLIT_LABELS
from agrolake.operators import catalog as cat
from agrolake.session import path_exists, report_counts, run_dir
from agrolake.sources.handoff import catalog_csv_write, handoff_csv_read
from agrolake.sources.listing import list_files
from agrolake.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


@dataclass
class CatalogHandoff:
    """Result of a catalog handoff: where it was written and how many images it holds."""
    path: str
    n_images: int


def write_catalog(catalog: DataFrame, path: str) -> CatalogHandoff:
    """Write a catalog as a CSV handoff folder and count its rows in the same pass."""
    obs = Observation("catalog_rows")
    catalog_csv_write(catalog.observe(obs, F.count(F.lit(1)).alias("n")), path)
    return CatalogHandoff(path, int(obs.get["n"]))


def image_catalog_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        root: str = cat.DEFAULT_ROOT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled catalog of the listed images with a repeatable split, handed off as CSV.

    The CSV folder replaces earlier output; the number of images is counted
    while writing, logged, and written beside it.  Returns the handoff as read back.
    """
    path = out_dir or run_dir(spark, "image_catalog") + "/image_catalog.csv"
    catalog = cat.image_catalog(_files(spark, tables_dir), root=root, seed=seed)
    handoff = write_catalog(catalog, path)
    report_counts(spark, path, n_images=handoff.n_images)
    return handoff_csv_read(spark, path, "catalog", multi_line=True)


def non_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files the image filter leaves out, with extension and size, for curation."""
    files = cat.distinct_paths(_files(spark, tables_dir), keep=("size_bytes",))
    name = paths.file_name(F.col("file_path"))
    return (cat.non_image_filter(files)
            .select("file_path", name.alias("filename"), paths.extension(name).alias("extension"),
                    "size_bytes"))


def folder_labels(spark: SparkSession, tables_dir: str, root: str = cat.DEFAULT_ROOT) -> DataFrame:
    """Each image folder with the labels its name yields and its image count."""
    images = cat.labelled_images(_files(spark, tables_dir), root=root)
    return (images.groupBy("folder_path", "folder", "plant_name", "disease_type")
            .agg(F.count(F.lit(1)).alias("n_images")))


def catalog_label_counts(spark: SparkSession, tables_dir: str, root: str = cat.DEFAULT_ROOT,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Images per (plant, disease) label, in total and per split, for class balance."""
    images = cat.labelled_images(_files(spark, tables_dir), root=root, seed=seed)
    s = F.col("dataset_split")
    return (images.groupBy("plant_name", "disease_type")
            .agg(F.count(F.lit(1)).alias("n_images"),
                 F.count(F.when(s == "train", 1)).alias("n_train"),
                 F.count(F.when(s == "validation", 1)).alias("n_validation"),
                 F.count(F.when(s == "test", 1)).alias("n_test")))


def split_balance(spark: SparkSession, tables_dir: str, root: str = cat.DEFAULT_ROOT,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Observed share of each split against its intended share (70/15/15)."""
    images = cat.labelled_images(_files(spark, tables_dir), root=root, seed=seed)
    targets = {SPLIT_LABELS[0]: SPLIT_CUTS[0], SPLIT_LABELS[1]: SPLIT_CUTS[1] - SPLIT_CUTS[0],
               SPLIT_LABELS[2]: 1.0 - SPLIT_CUTS[1]}
    target = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(round(v, 10)))])
    counts = images.groupBy("dataset_split").agg(F.count(F.lit(1)).alias("n_images"))
    # At most three rows remain, so a window over all of them is free.
    total = F.sum("n_images").over(Window.partitionBy())
    return counts.select("dataset_split", "n_images",
                         (F.col("n_images") / total).alias("share"),
                         target[F.col("dataset_split")].alias("target"))


def filename_collisions(spark: SparkSession, tables_dir: str, root: str = cat.DEFAULT_ROOT) -> DataFrame:
    """Image file names found in more than one folder."""
    images = cat.labelled_images(_files(spark, tables_dir), root=root)
    folder = paths.folder_path(F.col("file_path"))
    per_folder = (images.groupBy("filename", folder.alias("folder_dir"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_folder.groupBy("filename")
            .agg(F.count(F.lit(1)).alias("n_folders"), F.sum("n").alias("n_files"))
            .filter(F.col("n_folders") >= 2))


def case_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed paths that collide on a case-insensitive file system."""
    files = cat.distinct_paths(_files(spark, tables_dir)).withColumn("clash_key", F.lower("file_path"))
    # A clash group holds the case variants of one path, so it stays small
    # whatever the size of the listing.
    n = F.count(F.lit(1)).over(Window.partitionBy("clash_key"))
    return (files.select("file_path", "clash_key", n.alias("n_variants"))
            .filter(F.col("n_variants") >= 2))


def extension_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files by extension: count, bytes and whether the catalog keeps them."""
    files = cat.distinct_paths(_files(spark, tables_dir), keep=("size_bytes",))
    ext = paths.extension(paths.file_name(F.col("file_path")))
    return (files.groupBy(ext.alias("extension"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
            .withColumn("is_image", F.col("extension").isin(*cat.IMAGE_EXTENSION_NAMES)))


def suspect_images(spark: SparkSession, tables_dir: str, root: str = cat.DEFAULT_ROOT) -> DataFrame:
    """Catalogued images that cannot be real pictures: empty files and hidden '.' files."""
    images = cat.labelled_images(_files(spark, tables_dir), root=root, keep=("size_bytes",))
    zero = F.col("size_bytes") == 0
    hidden = F.col("filename").startswith(".")
    return (images.filter(zero | hidden)
            .select("file_path", "size_bytes", zero.alias("zero_bytes"), hidden.alias("hidden_name")))


def catalog_from_tree(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                      partitions: int | None = None) -> DataFrame:
    """Catalog straight from a folder tree: every file below ``root`` at any depth,
    hidden and empty files included, without reading any file content.  The
    listing holds each path once, so the catalog needs no shuffle."""
    listing = list_files(spark, root, partitions)
    return cat.image_catalog(listing, root=root, seed=seed, dedupe=False)


def extend_catalog(spark: SparkSession, catalog_path: str, listing: DataFrame,
                   root: str = cat.DEFAULT_ROOT, seed: int = DEFAULT_SEED) -> int:
    """Append to a written catalog the images of ``listing`` it does not hold yet.

    Existing rows are never rewritten, and a path already present is never
    added again, so no image moves to another split.  The catalog is a parquet
    table; returns the number of rows appended.
    """
    new = cat.image_catalog(listing, root=root, seed=seed)
    if path_exists(spark, catalog_path):
        have = spark.read.parquet(catalog_path).select("file_path")
        new = new.join(have, "file_path", "left_anti").select(*cat.CATALOG_COLUMNS)
    obs = Observation("appended")
    new.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(catalog_path)
    return int(obs.get["n"])



def listing_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Images added, removed or resized between two listings, each with both sizes.

    Both listings are combined per path before one shuffle; a path listed twice counts once.
    """
    sizes = [F.max(F.when(F.col("_new") == is_new, F.col("size_bytes"))).alias(name)
             for is_new, name in ((False, "old_size_bytes"), (True, "new_size_bytes"))]
    both = (old.select("file_path", "size_bytes", F.lit(False).alias("_new"))
            .unionByName(new.select("file_path", "size_bytes", F.lit(True).alias("_new")))
            .transform(cat.image_filter).groupBy("file_path").agg(*sizes))
    change = (F.when(F.col("old_size_bytes").isNull(), "added").when(F.col("new_size_bytes").isNull(), "removed")
              .when(F.col("old_size_bytes") != F.col("new_size_bytes"), "resized"))
    return (both.select("file_path", change.alias("change"), "old_size_bytes", "new_size_bytes")
            .filter(F.col("change").isNotNull()))


def catalog_tree_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has changed in the image tree since the listing that the catalog was built from."""
    return listing_changes(_files(spark, tables_dir), read_table(spark, tables_dir, "image_relisting"))
