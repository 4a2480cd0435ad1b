"""Listing of flat, deep and lopsided trees built here."""

import os

from agrolake.sources import listing


def test_every_file_of_a_tree_is_listed(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(listing, "CHUNK", 7)
    root, sizes = scratch_dir + "/tree", {}
    names = [f"flat_{i}.jpg" for i in range(20)] + ["a/b/c/d/deep.png", ".hidden/_x.jpg", "_odd name, é/._y.jpg"] + [f"big/{i}" for i in range(50)]
    for n, name in enumerate(names):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as file:
            file.truncate(n)
        sizes[f"{root}/{name}"] = n
    os.makedirs(root + "/empty")
    assert {r.file_path: r.size_bytes for r in listing.list_files(spark, root + "/").collect()} == sizes
    assert {r.file_path for r in listing.list_files(spark, "file://" + root).collect()} == {"file://" + p for p in sizes}
    assert listing.list_files(spark, root + "/empty").count() == 0
