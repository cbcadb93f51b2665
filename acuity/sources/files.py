"""Labelled image folders: a file listing, path parsing and readability checks.

A folder tree ``<root>/<split>/<label>/<file>`` is read with Spark's
``binaryFile`` source (one row per file: path, modification time, length,
content). The same columns can come from a stored listing table; everything
below works on such a DataFrame and never lists files on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.functions import arrays as ax

SPLITS = ("train", "test", "val")
LABELS = ("PNEUMONIA", "NORMAL")
IMAGE_SIDE = 24
IMAGE_BYTES = IMAGE_SIDE * IMAGE_SIDE


def read_binary_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file below ``root``: path from there (``/...``), modification_time, length, content."""
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString().rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Characters that would make a pattern of the root's own name are taken as they are.
    files = reader.load(re.sub(r"([\[\]{}*?\\])", r"\\\1", root))
    return files.select(F.substring("path", len(full) + 1, 2**31 - 1).alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length", "content")


def last_part(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name; '' for none or a leading dot only."""
    return F.lower(F.regexp_extract(last_part(path), r"^\.*[^.]+.*\.([^.]*)$", 1))


def depth(path: Column) -> Column:
    """Number of non-empty '/'-separated parts."""
    return F.size(F.filter(F.split(path, "/"), lambda p: p != ""))


def list_files(files: DataFrame) -> DataFrame:
    """Listing without contents: path, length, modification_time, depth, ext."""
    return files.select("path", "length", "modification_time",
                        depth(F.col("path")).cast("int").alias("depth"),
                        extension(F.col("path")).alias("ext"))


def _pattern(root: str, splits: Sequence[str], labels: Sequence[str]) -> str:
    root = root.rstrip("/")
    return f"^{root}/({'|'.join(splits)})/({'|'.join(labels)})/([^/]+)$"


def parse_labeled(files: DataFrame, root: str = "/data/chest_xray",
                  splits: Sequence[str] = SPLITS, labels: Sequence[str] = LABELS,
                  image_bytes: int = IMAGE_BYTES) -> DataFrame:
    """Add split, label, label_id, readable and a skip reason from each path.

    Only paths of the form ``root/SPLIT/LABEL/FILE`` (case-sensitive) are in a
    label folder; a file there is readable when it has exactly ``image_bytes``.
    """
    pat = _pattern(root, splits, labels)
    in_folder = F.col("path").rlike(pat)
    split = F.when(in_folder, F.regexp_extract("path", pat, 1))
    label = F.when(in_folder, F.regexp_extract("path", pat, 2))
    readable = in_folder & (F.col("length") == image_bytes)
    reason = (F.when(~in_folder, F.lit("not an image folder"))
              .when(F.col("length") != image_bytes, F.lit("unreadable")))
    return files.withColumns({
        "split": split, "label": label,
        "label_id": ax.label_index(label, list(labels)),
        "readable": readable, "reason": reason,
    })


def labeled_images(files: DataFrame, root: str = "/data/chest_xray",
                   splits: Sequence[str] = SPLITS, labels: Sequence[str] = LABELS,
                   image_bytes: int = IMAGE_BYTES) -> DataFrame:
    """Readable labelled files with pixels as integers 0-255 (row-major)."""
    p = parse_labeled(files, root, splits, labels, image_bytes).filter("readable")
    return p.select("path", "split", "label", "label_id",
                    ax.bytes_to_ints(F.col("content"), image_bytes).alias("pixels"))


def skipped_files(files: DataFrame, root: str = "/data/chest_xray",
                  splits: Sequence[str] = SPLITS, labels: Sequence[str] = LABELS,
                  image_bytes: int = IMAGE_BYTES) -> DataFrame:
    """Files left out of the labelled set, with the reason."""
    p = parse_labeled(files.select("path", "length"), root, splits, labels, image_bytes)
    return p.filter(~F.col("readable")).select("path", "reason")
