"""Catalogued images with their pixels, as a table to train on, and a classifier of plant diseases."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators.catalog import labelled_images
from agrolake.session import run_dir
from agrolake.sources.tables import read_table

STORE_COLUMNS = ("file_path", "plant_name", "disease_type", "dataset_split", "width", "height", "channels", "pixels")
#: A colour is told by the shares of red and green in its light, in so many steps each.
STEPS = 12


def load_images(files: DataFrame, thumbnails: DataFrame, path: str) -> DataFrame:
    """Write labelled images with their pixels to ``path``/images, a folder per split, and the
    paths of images without pixels to ``path``/missing.  Returns the images as read back.

    Both tables are replaced, so loading again adds no row.
    """
    images = labelled_images(files).select("file_path", "plant_name", "disease_type", "dataset_split")
    readable = thumbnails.filter(F.col("pixels").isNotNull())
    pixels = readable.select("file_path", "width", "height", "channels", "pixels").dropDuplicates(["file_path"])
    images.join(pixels, "file_path").write.mode("overwrite").partitionBy("dataset_split").parquet(f"{path}/images")
    images.join(readable.select("file_path"), "file_path", "left_anti").write.mode("overwrite").parquet(f"{path}/missing")
    return files.sparkSession.read.parquet(f"{path}/images").select(*STORE_COLUMNS)


def image_store_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogued images with pixels and labels, in a table that is read one split at a time."""
    return load_images(read_table(spark, tables_dir, "image_files"), read_table(spark, tables_dir, "image_thumbnails"),
                       out_dir or run_dir(spark, "image_store"))


def colour_shares() -> Column:
    """Share of an image's pixels in each colour, whatever the light; a grey picture has one colour.

    Marks may lie anywhere on a leaf, so their place plays no part.
    """
    def step(part: str) -> str:
        return f"least(floor({STEPS} * p.{part} / greatest(p.r + p.g + p.b, 1)), {STEPS - 1})"

    pixel = "struct(" + ", ".join(f"pixels[i * channels + if(channels = 3, {k}, 0)] as {part}" for k, part in enumerate("rgb")) + ")"
    colours = f"""transform(transform(sequence(0, cast(size(pixels) / channels as int) - 1), i -> {pixel}),
        p -> {step("r")} * {STEPS} + {step("g")})"""
    return F.expr(f"""transform(array({colours}), seen -> transform(sequence(0, {STEPS * STEPS - 1}),
        c -> size(filter(seen, x -> x = c)) / cast(size(seen) as double)))[0]""")


def train_disease_model(images: DataFrame):
    """A multinomial logistic regression of ``disease_type`` on the colours of ``images``."""
    return Pipeline(stages=[
        StringIndexer(inputCol="disease_type", outputCol="label", handleInvalid="keep", stringOrderType="alphabetAsc"),
        LogisticRegression(maxIter=60, regParam=1e-4),
    ]).fit(images)


def disease_model_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a disease classifier on the images of the train split, keep the model, and report its
    quality on the other two.

    One row per split and disease: images, right predictions and their share, and the
    accuracy over the whole split.  Images whose folder names no disease aren't used.
    """
    base = out_dir or run_dir(spark, "disease_model")
    known = image_store_load(spark, tables_dir, f"{base}/store").filter(
        ~F.col("disease_type").isin("Unknown", "") & (F.size("pixels") > 0) & F.col("channels").isin(1, 3))
    known.select("disease_type", "dataset_split", array_to_vector(colour_shares()).alias("features")) \
        .write.mode("overwrite").parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    model = train_disease_model(features.filter("dataset_split = 'train'"))
    model.write().overwrite().save(f"{base}/model")
    names = F.array(*map(F.lit, model.stages[0].labels))
    guessed = (model.transform(features.filter("dataset_split <> 'train'"))
               .select("dataset_split", "disease_type", F.get(names, F.col("prediction").cast("int")).alias("guess")))
    per = guessed.groupBy("dataset_split", "disease_type").agg(
        F.count("*").alias("n_images"), F.count_if(F.col("guess") == F.col("disease_type")).alias("n_right"))
    whole = per.groupBy("dataset_split").agg((F.sum("n_right") / F.sum("n_images")).alias("split_accuracy"))
    return per.join(whole, "dataset_split").select(
        "dataset_split", "disease_type", "n_images", "n_right", (F.col("n_right") / F.col("n_images")).alias("recall"), "split_accuracy")
