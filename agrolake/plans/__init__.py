"""End-to-end jobs over the stored tables.

Every job takes ``(spark, tables_dir)``: the folder holding the parquet tables
(``field_sites``, ``weather_responses``, ``sensor_readings``, ``image_files``).
Jobs that hand off files also take an output folder; by default they write to a
fresh folder under the cluster's shared folder (see ``agrolake.session``).
Where a job's result can be stated in SQL, a ``.sql`` file of the same name in
this folder states it over the same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The SQL statement that states the result of job ``name`` over the stored tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
