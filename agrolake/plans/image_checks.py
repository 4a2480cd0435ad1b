"""Checks of catalogued pictures before a model is trained on them: near copies that would sit in more
than one split, and pictures that probably lie in the wrong folder."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import labels, paths
from agrolake.operators.catalog import DEFAULT_ROOT, dataset_split, distinct_paths, image_filter
from agrolake.operators.components import connected_components
from agrolake.plans.image_training import STEPS, colour_shares, train_disease_model
from agrolake.sources.staging import staged
from agrolake.sources.tables import read_table

#: Pictures of 8 by 8 places are near copies if at most so many of the places differ in being bright.
NEAR_PLACES = 7
#: Models of disease are trained on all parts of the pictures but one, which they then judge.
PARTS = 4


def bright_places(thumbnails: DataFrame) -> DataFrame:
    """``file_path`` and ``bright``: a bit for each of the 64 places of a picture that is brighter than
    its mean.  Pictures of another size and those with nulls are left out."""
    whole = thumbnails.filter("width = 8 and height = 8 and channels > 0 and size(pixels) = 64 * channels"
                              " and not exists(pixels, p -> p is null)")
    light = "transform(sequence(0, 63), i -> aggregate(slice(pixels, i * channels + 1, channels), 0L, (s, p) -> s + p))"
    # Arrays of one element bind what is used more than once.
    bits = f"""transform(transform(array({light}), v -> struct(v, aggregate(v, 0L, (s, x) -> s + x) as total)),
        l -> aggregate(sequence(0, 63), 0L, (b, i) -> b | if(64 * l.v[i] > l.total, shiftleft(1L, i), 0L)))[0]"""
    return whole.select("file_path", F.expr(bits).alias("bright")).dropDuplicates(["file_path"])


def near_pairs(pictures: DataFrame) -> DataFrame:
    """Links (a, b) between different ``bright`` values that differ in at most ``NEAR_PLACES`` bits.

    Of four blocks of 16 bits, one differs in a single bit at most.  One side is therefore
    filed under its blocks, and the other looks under each block and its 16 neighbours.
    """
    values = pictures.select("bright").distinct()
    blocks = [F.expr(f"shiftrightunsigned(bright, {16 * k}) & 65535") for k in range(4)]
    filed = values.select(F.col("bright").alias("a"), F.posexplode(F.array(*blocks)).alias("block", "bits"))
    sought = (values.select(F.col("bright").alias("b"), F.posexplode(F.array(*blocks)).alias("block", "_own"))
              .select("b", "block", F.explode(F.expr("transform(sequence(0, 16), j -> _own ^ if(j < 16, shiftleft(1L, j), 0L))")).alias("bits")))
    return (filed.join(sought, ["block", "bits"]).filter("a < b").filter(F.bit_count(F.expr("a ^ b")) <= NEAR_PLACES)
            .select("a", "b"))


def split_by_group(files: DataFrame, thumbnails: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Images with the group of near copies they belong to, its size, and one split for the group.

    Links carry on: copies of copies share a group.  It is named after its smallest path and
    takes that image's draw, so images without near copies keep the split of the catalog.
    An image without a picture of 8 by 8 places is alone.
    """
    images = image_filter(distinct_paths(files))
    seen = staged(images.join(bright_places(thumbnails), "file_path", "left"), "bright_places")
    pictures = seen.filter(F.col("bright").isNotNull())
    linked = connected_components(near_pairs(pictures)).select(F.col("id").alias("bright"), "component")
    # Equal pictures are one node of the graph, however many there are.
    nodes = (pictures.groupBy("bright").agg(F.min("file_path").alias("least"), F.count("*").alias("n"))
             .join(linked, "bright", "left").withColumn("component", F.coalesce("component", "bright")))
    groups = nodes.groupBy("component").agg(F.min("least").alias("group_id"), F.sum("n").alias("n_images"))
    named = nodes.join(groups, "component").select("bright", "group_id", "n_images")
    members = seen.join(named, "bright", "left").select(
        "file_path", F.coalesce("group_id", "file_path").alias("group_id"), F.coalesce("n_images", F.lit(1)).alias("n_images"))
    return (members.withColumn("relative_path", paths.relative_path(F.col("group_id"), root))
            .transform(dataset_split).drop("relative_path"))


def near_copy_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A train/validation/test split that keeps near copies of a picture on one side."""
    return split_by_group(read_table(spark, tables_dir, "image_files"), read_table(spark, tables_dir, "image_thumbnails"))


def colour_features() -> Column:
    """Colour shares of a picture; all 0 for one without pixels or with an unknown kind of pixels."""
    known = (F.size("pixels") > 0) & F.col("channels").isin(1, 3)
    return array_to_vector(F.when(known, colour_shares()).otherwise(F.array_repeat(F.lit(0.0), STEPS * STEPS)))


def label_doubts(thumbnails: DataFrame) -> DataFrame:
    """For each picture in a folder that names a disease: the disease it looks like most, and
    ``suspicion``, the chance that its own label is wrong.

    A picture is judged by a model that was trained on other pictures only.  The parts are drawn
    by pixels, so a copy under another path can't vouch for it either.  A label that no
    other part has is fully doubted.
    """
    folder = paths.parent_folder(F.col("file_path"))
    named = (thumbnails.filter(F.col("pixels").isNotNull() & folder.contains(labels.LABEL_SEPARATOR)).dropDuplicates(["file_path"])
             .select("file_path", labels.disease_type(folder).alias("disease_type"), colour_features().alias("features"),
                     F.pmod(F.xxhash64("pixels"), F.lit(PARTS)).alias("part")))
    pictures = staged(named, "picture_colours")
    doubts = pictures.limit(0).select("file_path", "disease_type", F.lit("").alias("suggested_disease"), F.lit(0.0).alias("suspicion"))
    for part in range(PARTS):
        judged, others = pictures.filter(F.col("part") == part), pictures.filter(F.col("part") != part)
        if not judged.isEmpty():
            doubts = doubts.unionByName(judged_by(others, judged))
    return doubts


def judged_by(others: DataFrame, pictures: DataFrame) -> DataFrame:
    """What a model of the ``others`` makes of the ``pictures``; without others, nothing is doubted."""
    if others.isEmpty():
        return pictures.select("file_path", "disease_type", F.col("disease_type").alias("suggested_disease"), F.lit(0.0).alias("suspicion"))
    model = train_disease_model(others)
    names = F.array(*map(F.lit, model.stages[0].labels))

    def place(values: Column, value: Column) -> Column:
        return F.array_position(values, value).cast("int") - 1

    chances = F.slice(vector_to_array("probability"), 1, len(model.stages[0].labels))  # the last is for unseen labels
    own = F.when(F.array_contains(names, F.col("disease_type")), F.get("chances", place(names, F.col("disease_type"))))
    return (model.transform(pictures).withColumn("chances", chances)
            .select("file_path", "disease_type", F.get(names, place(F.col("chances"), F.array_max("chances"))).alias("suggested_disease"),
                    F.greatest(1 - F.coalesce(own, F.lit(0.0)), F.lit(0.0)).alias("suspicion")))


def mislabelled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pictures with the disease they look like, and how doubtful their own label is, most doubtful first."""
    return label_doubts(read_table(spark, tables_dir, "image_thumbnails")).orderBy(F.desc("suspicion"), "file_path")
