"""Near copies of pictures against a comparison of all pairs, and doubts about made-up labels."""

import random

from agrolake.plans import image_checks

THUMBNAILS = "file_path string, width int, height int, channels int, pixels array<int>"


def bright(pixels, channels):
    light = [sum(pixels[i:i + channels]) for i in range(0, len(pixels), channels)]
    return [64 * x > sum(light) for x in light]


def test_near_copies_share_a_split(spark):
    draw, thumbs = random.Random(3), []
    for i in range(60):  # made-up pictures, each with a chain of copies that drift away from it
        channels = draw.choice([1, 3])
        pixels = [draw.choice([20, 200]) for _ in range(64)]
        for k in range(i % 5 + 1):
            thumbs.append((f"/data/plant_images/Olive___Rust/{draw.random()}.jpg", 8, 8, channels, [p for p in pixels for _ in range(channels)]))
            for at in draw.sample(range(64), draw.randint(0, 9)):
                pixels[at] = 220 - pixels[at]
    odd = [("/x/a.PNG", 8, 8, 1, [0] * 63 + [None]), ("/x/b.png", 4, 4, 1, [9] * 16), ("/x/c.png", None, None, None, None), ("/x/d.png", 8, 8, 3, [5] * 64)]
    files = [t[0] for t in thumbs + odd] + ["/x/e.jpeg", "/x/notes.txt"]
    found = image_checks.split_by_group(spark.createDataFrame([(f,) for f in files * 2], "file_path string"),
                                        spark.createDataFrame(thumbs + odd + thumbs[:9], THUMBNAILS)).collect()
    group = {f: f for f in files[:-1]}
    seen = [(t[0], bright(t[4], t[3])) for t in thumbs]
    for a, x in seen:
        for b, y in seen:
            if sum(p != q for p, q in zip(x, y)) <= 7 and group[a] != group[b]:
                old, new = sorted([group[a], group[b]], reverse=True)
                group = {f: new if g == old else g for f, g in group.items()}
    assert {r.file_path: r.group_id for r in found} == group and len(found) == len(group)
    assert all(r.n_images == list(group.values()).count(r.group_id) for r in found)
    assert len({(r.group_id, r.dataset_split) for r in found}) == len(set(group.values())) < len(group)


def test_single_images_keep_the_split_of_the_catalog(spark, sf_dir):
    from agrolake.plans.catalog_jobs import image_catalog_build
    alone = image_checks.near_copy_split(spark, sf_dir).filter("n_images = 1").select("file_path", "dataset_split")
    assert alone.exceptAll(image_catalog_build(spark, sf_dir).select(*alone.columns)).isEmpty()


def test_pictures_in_the_wrong_folder_are_doubted_most(spark):
    # Made-up leaves: green with marks of one colour per disease.
    draw, thumbs, marks = random.Random(5), [], {"Rust": (180, 80, 30), "Mildew": (200, 200, 200), "": (40, 120, 40)}
    for i in range(240):
        disease = list(marks)[i % 3]
        pixels = [c for _ in range(64) for c in (marks[disease] if draw.random() < 0.3 else (40, 120 + draw.randint(0, 9), 40))]
        folder = "Mildew" if disease == "Rust" and i < 15 else disease
        thumbs.append((f"/r/Olive___{folder}/{i}.jpg", 8, 8, 3, pixels))
    odd = [("/r/Olive___Rust/none.jpg", None, None, None, None), ("/r/Olive/1.jpg", 8, 8, 3, thumbs[0][4]), ("/r/Fig___Blight/1.jpg", 8, 8, None, [])]
    rows = spark.createDataFrame(thumbs + odd + thumbs[:5], THUMBNAILS)
    found = image_checks.label_doubts(rows).orderBy("suspicion", ascending=False).collect()
    assert len(found) == 241 and all(0 <= r.suspicion <= 1 for r in found)
    wrong = {t[0] for i, t in enumerate(thumbs[:15]) if i % 3 == 0}
    assert wrong <= {r.file_path for r in found[:8]} and all(r.suggested_disease == "Rust" for r in found if r.file_path in wrong)
    assert image_checks.label_doubts(rows.limit(0)).count() == 0
    assert image_checks.label_doubts(rows.filter("file_path like '%/7.jpg'")).count() == 1
