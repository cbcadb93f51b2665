"""Image folders, whatever their files and their own place are called."""

from __future__ import annotations

import os

import pytest

from acuity.plans import images

NAMES = ["train/NORMAL/a b.jpeg", "train/NORMAL/50%25 x.jpeg", "test/PNEUMONIA/é.jpeg", "val/NORMAL/a[1]{b}#?=+.jpeg"]


@pytest.mark.parametrize("place", ["plain", "odd [a] %20 {b}"])
def test_folder_paths_are_kept(spark, scratch, place):
    root = f"{scratch}/{place}"
    files = {f"/data/chest_xray/{name}": bytes([i] * 576) for i, name in enumerate(NAMES)}
    unused = {"/data/chest_xray/train/NORMAL/short.jpeg": b"x", "/data/chest_xray/notes.txt": bytes(576)}
    for path, content in (files | unused).items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "wb") as file:
            file.write(content)
    report = f"{scratch}/skipped"
    got = {r.path: bytes(r.pixels) for r in images.load_image_folder(spark, root, report).collect()}
    assert got == files
    assert dict(spark.read.parquet(report).collect()) == dict(zip(unused, ["unreadable", "not an image folder"]))
