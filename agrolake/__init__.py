"""agrolake: farm-data preparation on Apache Spark.

Two families of jobs, both written as DataFrame transformations:

* weather: hourly weather-API responses for any number of field sites become a
  typed table of air and soil readings (with a synthetic, repeatable soil pH
  placeholder), plus failure reports, reconciliations and quality checks;
* images: a listing of plant-leaf image files becomes a labelled catalog with a
  repeatable train/validation/test split, plus curation reports.

Both tables are handed off as CSV folders and can be read back with declared
types.  Subpackages:

* ``functions``  column expressions (paths, labels, hours, keyed draws)
* ``operators``  DataFrame -> DataFrame steps that compose with ``transform``
* ``sources``    readers and writers (parquet tables, CSV handoff, listing, HTTP)
* ``plans``      end-to-end jobs over the stored tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
