"""Image catalog kept up to date from a stream of file listings.

Listings are filtered to images, de-duplicated on the path with streaming state
(a path already catalogued in an earlier batch is dropped), labelled and split
like the batch catalog, and appended through Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from agrolake.functions.keyed_draw import DEFAULT_SEED
from agrolake.operators import catalog as cat
from agrolake.streaming._tables import start


def catalog_rows(listing: DataFrame, root: str = cat.DEFAULT_ROOT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Streaming catalog rows: each image path once over the life of the stream."""
    images = cat.image_filter(listing.select("file_path")).dropDuplicates(["file_path"])
    return cat.image_catalog(images, root=root, seed=seed, dedupe=False)


def catalog_stream(listing: DataFrame, out_path: str, checkpoint: str, root: str = cat.DEFAULT_ROOT,
                   seed: int = DEFAULT_SEED, trigger: dict | None = None):
    """Start appending catalog rows to a parquet folder."""
    writer = catalog_rows(listing, root, seed).writeStream.format("parquet").option("path", out_path) \
        .outputMode("append")
    return start(writer, checkpoint, trigger)
