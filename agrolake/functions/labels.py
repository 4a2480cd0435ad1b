"""Plant and disease labels from an image folder name such as ``Potato___Early_blight``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between plant and condition in a folder name, and the label used
# when a folder has none.
LABEL_SEPARATOR = "___"
UNKNOWN_LABEL = "Unknown"


def plant_name(folder: Column, sep: str = LABEL_SEPARATOR) -> Column:
    """First ``sep`` piece with '_' as spaces; the folder unchanged when it has no ``sep``."""
    return F.when(folder.contains(sep),
                  F.replace(F.split_part(folder, F.lit(sep), F.lit(1)), F.lit("_"), F.lit(" "))
                  ).otherwise(folder)


def disease_type(folder: Column, sep: str = LABEL_SEPARATOR, unknown: str = UNKNOWN_LABEL) -> Column:
    """Second ``sep`` piece with '_' as spaces; ``unknown`` when the folder has no ``sep``."""
    return F.when(folder.contains(sep),
                  F.replace(F.split_part(folder, F.lit(sep), F.lit(2)), F.lit("_"), F.lit(" "))
                  ).otherwise(F.lit(unknown))
