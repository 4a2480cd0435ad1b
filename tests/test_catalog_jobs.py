"""Image catalog jobs against the SQL statement of their results, on the stored
tables and on the small table with nulls, copies and repeated keys."""

import pytest

from agrolake.plans import catalog_jobs, load_sql

JOBS = ["non_image_files", "folder_labels", "catalog_label_counts", "split_balance",
        "filename_collisions", "case_clashes", "extension_mix", "suspect_images"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, same_rows, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(catalog_jobs, name)(spark, tables_dir)
    same_rows(df, load_sql(name), tables_dir)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_image_catalog_build_round_trip(spark, same_rows, request, which, scratch_dir):
    tables_dir = request.getfixturevalue(which)
    df = catalog_jobs.image_catalog_build(spark, tables_dir, out_dir=scratch_dir + "/catalog")
    same_rows(df, load_sql("image_catalog_build"), tables_dir)
