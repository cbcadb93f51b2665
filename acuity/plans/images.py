"""Chest-scan image folder jobs: listing, labelled pixel rows, arrays, splits, a classifier.

The folder listing (path, modification_time, length, content) is a table;
:func:`acuity.sources.files.read_binary_folder` builds the same columns from
a real folder tree. Images are 24x24 grey bytes; pixel work uses array
functions, and the classifier is MLlib's multilayer perceptron.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.functions import arrays as ax
from acuity.operators import metrics as me
from acuity.operators import splits as sp
from acuity.operators.joins import within
from acuity.session import shared_path
from acuity.sources import files as fl
from acuity.sources.tables import read_table

SPLIT_SHARES = {"train": 16, "val": 4, "test": 5}  # 64, 16 and 20 percent


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_files")


def scan_labeled_files(spark: SparkSession, data_dir: str, report_path: str | None = None
                       ) -> DataFrame:
    """Readable labelled files as pixel rows; skipped files are written to a report table."""
    files = _files(spark, data_dir)
    target = report_path or shared_path(spark, "tables", "scan_skipped", unique=True)
    fl.skipped_files(files).write.mode("overwrite").parquet(target)
    return fl.labeled_images(files)


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive listing without contents."""
    return fl.list_files(_files(spark, data_dir))


def _readable(spark, data_dir) -> DataFrame:
    return fl.parse_labeled(_files(spark, data_dir)).filter("readable")


def image_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labelled images per split and label, zero counts kept."""
    cells = spark.createDataFrame([(s, lab) for s in fl.SPLITS for lab in fl.LABELS],
                                  "split string, label string")
    counts = within(_readable(spark, data_dir).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n")), cells, ["split", "label"])
    return (cells.join(F.broadcast(counts), ["split", "label"], "left")
            .select("split", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def scan_splits(spark: SparkSession, data_dir: str, root: str = "/data/chest_xray"
                ) -> DataFrame:
    """Files per split folder, label and status: 'readable' or the reason a file is skipped.

    A file outside the label folders keeps the split folder it lies in (NULL
    when it is in none) and a NULL label.
    """
    p = fl.parse_labeled(_files(spark, data_dir).select("path", "length"), root)
    top = F.regexp_extract("path", f"^{root.rstrip('/')}/({'|'.join(fl.SPLITS)})/", 1)
    split = F.coalesce(F.col("split"), F.when(top != "", top))
    status = F.coalesce(F.col("reason"), F.lit("readable"))
    return p.groupBy(split.alias("split"), "label", status.alias("status")).agg(
        F.count(F.lit(1)).alias("n"))


def first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest path of each label's readable images."""
    return _readable(spark, data_dir).groupBy("label").agg(
        F.min("path").alias("first_path"), F.max("path").alias("last_path"))


def array_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest pixel value per image after scaling to [0, 1]."""
    imgs = fl.labeled_images(_files(spark, data_dir))
    scaled = ax.scale(F.col("pixels"), 255.0)
    return imgs.select("path", ax.array_mean(scaled).alias("mean_scaled"),
                       F.array_max(scaled).alias("max_scaled"))


def array_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image's bytes as a 24x24 grid of rows."""
    imgs = fl.labeled_images(_files(spark, data_dir))
    return imgs.select("path", ax.reshape(F.col("pixels"), fl.IMAGE_SIDE).alias("grid"))


def array_augment(spark: SparkSession, data_dir: str, shift: int = 2) -> DataFrame:
    """Original, mirrored, right-shifted and down-shifted copies of each training image."""
    imgs = fl.labeled_images(_files(spark, data_dir)).filter(F.col("split") == "train")
    n = fl.IMAGE_SIDE
    grid = ax.reshape(F.col("pixels"), n)
    variants = F.array(
        F.struct(F.lit("orig").alias("variant"), grid.alias("g")),
        F.struct(F.lit("mirror").alias("variant"), ax.mirror(grid).alias("g")),
        F.struct(F.lit("shift_right").alias("variant"),
                 ax.shift_right(grid, shift, n).alias("g")),
        F.struct(F.lit("shift_down").alias("variant"), ax.shift_down(grid, shift, n).alias("g")),
    )
    return (imgs.select("path", "label_id", F.inline(variants))
            .select("path", "variant", "label_id", F.flatten("g").alias("pixels")))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder names directly holding files, their class number and file count."""
    files = _files(spark, data_dir)
    parts = F.split(F.col("path"), "/")
    folder = F.element_at(parts, -2)
    counts = files.groupBy(folder.alias("label")).agg(F.count(F.lit(1)).alias("n_files"))
    return counts.select("label", ax.label_index(F.col("label"), list(fl.LABELS))
                         .alias("label_id"), "n_files")


def concat_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labelled files pooled from all split folders, counted per source."""
    return _readable(spark, data_dir).groupBy(
        F.col("split").alias("source_split"), "label").agg(F.count(F.lit(1)).alias("n"))


def split_three(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """64/16/20 split of every file in a label folder, pooled over the split folders."""
    labelled = fl.parse_labeled(_files(spark, data_dir).select("path", "length")).filter(
        F.col("label").isNotNull()).select("path")
    return sp.split_by_subject(labelled, "path", SPLIT_SHARES, seed)


def augment_variants(pixels, side: int = fl.IMAGE_SIDE, shift: int = 2):
    """Array of (variant, pixels) structs: original, mirror, right and down shifts."""
    grid = ax.reshape(pixels, side)
    return F.array(
        F.struct(F.lit("orig").alias("variant"), F.flatten(grid).alias("pixels")),
        F.struct(F.lit("mirror").alias("variant"), F.flatten(ax.mirror(grid)).alias("pixels")),
        F.struct(F.lit("shift_right").alias("variant"),
                 F.flatten(ax.shift_right(grid, shift, side)).alias("pixels")),
        F.struct(F.lit("shift_down").alias("variant"),
                 F.flatten(ax.shift_down(grid, shift, side)).alias("pixels")),
    )


def score_images(spark: SparkSession, data_dir: str, seed: int = 42, hidden: int = 8,
                 max_iter: int = 200, augment: bool = True, work_path: str | None = None
                 ) -> DataFrame:
    """Train a perceptron on the pixels of the train split and score the other two.

    Training images are augmented with mirrored and shifted copies; each
    pixel is standardised with statistics of the training rows. Columns:
    path, part ('val' or 'test'), label_id (PNEUMONIA 0, NORMAL 1), score =
    probability of NORMAL.
    """
    imgs = fl.labeled_images(_files(spark, data_dir))
    rows = sp.split_by_subject(imgs, "path", SPLIT_SHARES, seed, name="part")
    train = rows.filter(F.col("part") == "train")
    if augment:
        train = train.select("path", "label_id", "part",
                             F.inline(augment_variants(F.col("pixels")))).drop("variant")
    others = rows.filter(F.col("part") != "train").select("path", "label_id", "part", "pixels")
    data = train.select("path", "label_id", "part", "pixels").unionByName(others).select(
        "path", F.col("label_id").cast("double").alias("label"), "part",
        array_to_vector(ax.scale(F.col("pixels"), 255.0)).alias("scaled"))
    # Written once so training iterations re-read features instead of re-decoding bytes.
    target = work_path or shared_path(spark, "tables", "image_features", unique=True)
    data.write.mode("overwrite").parquet(target)
    data = spark.read.parquet(target)
    pipeline = Pipeline(stages=[
        StandardScaler(inputCol="scaled", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(layers=[fl.IMAGE_BYTES, hidden, 2], maxIter=max_iter,
                                       seed=seed, blockSize=128),
    ])
    model = pipeline.fit(data.filter(F.col("part") == "train"))
    scored = model.transform(data.filter(F.col("part") != "train"))
    return scored.select("path", "part", F.col("label").cast("int").alias("label_id"),
                         vector_to_array(F.col("probability"))[1].alias("score"))


def image_classifier(spark: SparkSession, data_dir: str, seed: int = 42,
                     work_path: str | None = None) -> DataFrame:
    """Scores of the test images by the trained classifier, and its prediction at 0.5."""
    scored = score_images(spark, data_dir, seed, work_path=work_path)
    return scored.filter(F.col("part") == "test").select(
        "path", "label_id", "score", me.apply_threshold(F.col("score"), 0.5).alias("prediction"))


CLASS_ROWS = {"0": "Pneumonia (Class 0)", "1": "Normal (Class 1)"}


def judge_scores(scores: DataFrame, folder: str, precision: float = 0.8) -> DataFrame:
    """Report on ``test`` scores at the threshold that reaches ``precision`` on ``val`` scores.

    ``scores`` has part, label_id and score. The precision-recall curve of the
    validation images, the ROC curve and the confusion matrix of the test
    images are written below ``folder``. Without validation images the
    threshold is 0.5.
    """
    spark = scores.sparkSession
    val, test = (scores.filter(F.col("part") == part) for part in ("val", "test"))
    me.pr_curve(val, "label_id", "score").write.parquet(f"{folder}/pr_curve")
    me.roc_curve(test, "label_id", "score").write.parquet(f"{folder}/roc_curve")
    choice = me.pick_threshold(spark.read.parquet(f"{folder}/pr_curve"), precision).first()
    threshold = choice["threshold"] if choice else 0.5
    judged = test.withColumn("predicted", me.apply_threshold(F.col("score"), threshold))
    me.confusion_matrix(judged, "label_id", "predicted", [0, 1]).write.parquet(f"{folder}/confusion_matrix")
    area = me.auc(test, "label_id", "score").first()
    names = F.create_map(*[F.lit(x) for pair in CLASS_ROWS.items() for x in pair])
    return me.classification_report(judged, "label_id", "predicted", [0, 1]).withColumns({
        "row_name": F.coalesce(F.try_element_at(names, F.col("row_name")), F.col("row_name")),
        "threshold": F.lit(threshold).cast("double"),
        "auc": F.lit(area["auc"] if area else None).cast("double")})


def image_model_report(spark: SparkSession, data_dir: str, seed: int = 42,
                       report_path: str | None = None) -> DataFrame:
    """Judge the trained image classifier on its own scores of images it has not seen."""
    folder = report_path or shared_path(spark, "tables", "image_report", unique=True)
    score_images(spark, data_dir, seed).write.parquet(f"{folder}/scores")
    return judge_scores(spark.read.parquet(f"{folder}/scores"), folder)


def load_image_folder(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Labelled pixel rows of the image files below ``root``, with paths as seen from there.

    Files that cannot be used are written to a report table with the reason.
    Spark does not list files whose names begin with ``.`` or ``_``.
    """
    files = fl.read_binary_folder(spark, root)
    target = report_path or shared_path(spark, "tables", "folder_skipped", unique=True)
    fl.skipped_files(files).write.mode("overwrite").parquet(target)
    return fl.labeled_images(files)


# ------------------------------------------------------------ reference SQL

_LABELED = r"""
f AS (SELECT *, regexp_matches(path, '^/data/chest_xray/(train|test|val)/(PNEUMONIA|NORMAL)/[^/]+$')
        AS in_folder,
        regexp_extract(path, '^/data/chest_xray/(train|test|val)/(PNEUMONIA|NORMAL)/[^/]+$', 1)
        AS split,
        regexp_extract(path, '^/data/chest_xray/(train|test|val)/(PNEUMONIA|NORMAL)/[^/]+$', 2)
        AS label
      FROM scan_files),
r AS (SELECT * FROM f WHERE in_folder AND length = 576)"""

LIST_FILES_SQL = r"""
SELECT path, length, modification_time,
       CAST(len(list_filter(string_split(path, '/'), lambda x: x <> '')) AS INTEGER) AS depth,
       lower(regexp_extract(string_split(path, '/')[-1], '^\.*[^.]+.*\.([^.]*)$', 1)) AS ext
FROM scan_files
"""

IMAGE_CLASS_COUNTS_SQL = f"""
WITH {_LABELED},
c AS (SELECT s.split, l.label FROM (VALUES ('train'), ('test'), ('val')) s(split),
      (VALUES ('PNEUMONIA'), ('NORMAL')) l(label))
SELECT c.split, c.label, count(r.path) AS n FROM c LEFT JOIN r USING (split, label)
GROUP BY 1, 2
"""

SCAN_SPLITS_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract(path, '^/data/chest_xray/(train|test|val)/(PNEUMONIA|NORMAL)/[^/]+$', 2)
              AS lab,
         regexp_extract(path, '^/data/chest_xray/(train|test|val)/', 1) AS top
  FROM scan_files)
SELECT CASE WHEN top = '' THEN NULL ELSE top END AS split,
       CASE WHEN lab = '' THEN NULL ELSE lab END AS label,
       CASE WHEN lab = '' THEN 'not an image folder'
            WHEN length <> 576 THEN 'unreadable' ELSE 'readable' END AS status,
       count(*) AS n
FROM f GROUP BY ALL
"""

FIRST_LAST_SQL = f"""
WITH {_LABELED}
SELECT label, min(path) AS first_path, max(path) AS last_path FROM r GROUP BY label
"""

CONCAT_SPLITS_SQL = f"""
WITH {_LABELED}
SELECT split AS source_split, label, count(*) AS n FROM r GROUP BY 1, 2
"""

LABEL_INDEX_SQL = """
SELECT string_split(path, '/')[-2] AS label,
       CASE string_split(path, '/')[-2] WHEN 'PNEUMONIA' THEN 0 WHEN 'NORMAL' THEN 1 END
         AS label_id,
       count(*) AS n_files
FROM scan_files GROUP BY 1
"""

ARRAY_SCALE_SQL = f"""
WITH {_LABELED},
px AS (SELECT path, list_transform(range(576),
         lambda i: ('0x' || substr(hex(content), 2 * i + 1, 2))::INTEGER / 255.0) AS v FROM r)
SELECT path, list_avg(v) AS mean_scaled, list_max(v) AS max_scaled FROM px
"""
