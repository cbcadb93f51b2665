"""Heart-disease extracts: harmonising ETL and profile jobs.

Two extracts describe the same measures under different names. The ETL
recodes the survey's text label to 0/1, renames both to shared names,
unions them by name (repeated rows kept) and writes a CSV hand-off. The
profile jobs each answer one question about a table as one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.operators import profile as pr
from acuity.session import shared_path
from acuity.sources.csv import read_csv_table, write_csv_table
from acuity.sources.tables import read_table

# Shared names of the harmonised table, and where each extract keeps them.
DISEASE_COLUMNS = ("sex", "cholesterol", "fasting_blood_sugar", "max_heart_rate",
                   "exercise_angina", "chest_pain_type", "st_depression", "cvd")
SURVEY_RENAMES = {"fbs_over_120": "fasting_blood_sugar", "max_hr": "max_heart_rate",
                  "heart_disease": "cvd"}
RECORDS_RENAMES = {"oldpeak": "st_depression", "target": "cvd"}
FEATURES = ("sex", "cholesterol", "fasting_blood_sugar", "max_heart_rate", "exercise_angina",
            "chest_pain_type", "st_depression")
RECORD_FEATURES = ("sex", "cholesterol", "fasting_blood_sugar", "max_heart_rate",
                   "exercise_angina", "chest_pain_type", "oldpeak")
CATEGORICAL = ("sex", "fasting_blood_sugar", "exercise_angina", "chest_pain_type", "target")
CONTINGENCY_FACTORS = ("sex", "fasting_blood_sugar", "exercise_angina", "chest_pain_type")
PRESENCE = {"Presence": 1}

DISEASE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in DISEASE_COLUMNS[:6]]
    + [T.StructField("st_depression", T.DoubleType()), T.StructField("cvd", T.IntegerType())])


def harmonise(survey: DataFrame, records: DataFrame) -> DataFrame:
    """Union of both extracts under shared names with a 0/1 (or NULL) disease label."""
    s = (survey.withColumn("heart_disease", pr.recode(F.col("heart_disease"), PRESENCE, 0))
         .withColumnsRenamed(SURVEY_RENAMES))
    r = records.withColumnsRenamed(RECORDS_RENAMES)
    cols = [F.col(c).cast(f.dataType).alias(c) for c, f in
            zip(DISEASE_COLUMNS, DISEASE_SCHEMA.fields)]
    return s.select(*cols).unionByName(r.select(*cols))


def build_disease_table(spark: SparkSession, data_dir: str, path: str | None = None
                        ) -> DataFrame:
    """Harmonise both extracts, write a CSV folder with a header, read it back typed."""
    out = harmonise(read_table(spark, data_dir, "heart_survey"),
                    read_table(spark, data_dir, "heart_records"))
    target = path or shared_path(spark, "tables", "disease_table_csv", unique=True)
    write_csv_table(out, target)
    return read_csv_table(spark, target, DISEASE_SCHEMA)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw survey column names and their snake_case form."""
    df = read_table(spark, data_dir, "heart_survey", check=False)
    _, mapping = pr.normalize_names(df)
    return spark.createDataFrame(mapping, "position int, raw_name string, clean_name string")


def recode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows per raw disease text and its 0/1 code."""
    s = read_table(spark, data_dir, "heart_survey")
    return s.groupBy(F.col("heart_disease").alias("raw_label")).agg(
        F.count(F.lit(1)).alias("n")).select(
        "raw_label", pr.recode(F.col("raw_label"), PRESENCE, 0).cast("int").alias("code"), "n")


def as_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based level indexes of the categorical columns of the records extract."""
    return pr.category_levels(read_table(spark, data_dir, "heart_records"), CATEGORICAL)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of both extracts."""
    return pr.shape(read_table(spark, data_dir, "heart_survey"), "heart_survey").unionByName(
        pr.shape(read_table(spark, data_dir, "heart_records"), "heart_records"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of every column of the records extract."""
    r = read_table(spark, data_dir, "heart_records")
    return pr.describe(r, r.columns)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the survey extract."""
    return pr.null_counts(read_table(spark, data_dir, "heart_survey"))


def value_counts(spark: SparkSession, data_dir: str, column: str = "chest_pain_type"
                 ) -> DataFrame:
    """Frequency of each value of one records column, most frequent first."""
    return pr.value_counts(read_table(spark, data_dir, "heart_records"), column)


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per disease class of the records extract."""
    return pr.class_shares(read_table(spark, data_dir, "heart_records"), "target")


def split_by_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualitative or quantitative per survey column by distinct values."""
    return pr.split_by_cardinality(read_table(spark, data_dir, "heart_survey"))


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of records columns."""
    r = read_table(spark, data_dir, "heart_records")
    return pr.corr_matrix(r, r.columns)


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way counts of four factors against the disease label."""
    return pr.contingency(read_table(spark, data_dir, "heart_records"),
                          CONTINGENCY_FACTORS, "target")


def contingency_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level shares and label split within each level."""
    return pr.contingency_shares(read_table(spark, data_dir, "heart_records"),
                                 CONTINGENCY_FACTORS, "target")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of maximum heart rate per disease class."""
    return pr.box_stats(read_table(spark, data_dir, "heart_records"), "target",
                        "max_heart_rate")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with ST depression outside their class's whiskers."""
    return pr.box_outliers(read_table(spark, data_dir, "heart_records"), "target", "oldpeak")


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of maximum heart rate."""
    return pr.histogram(read_table(spark, data_dir, "heart_records"), "max_heart_rate", bins)


def kde_grid(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of maximum heart rate on an even grid."""
    return pr.kde_grid(read_table(spark, data_dir, "heart_records"), "max_heart_rate", points)


def pair_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """2-D binned counts for the numeric column pairs of the records extract."""
    return pr.pair_bins(read_table(spark, data_dir, "heart_records"),
                        ["cholesterol", "max_heart_rate", "oldpeak"], bins)


def compare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men against women on three measures; a cholesterol of 0 means missing."""
    r = read_table(spark, data_dir, "heart_records")
    measures = {
        "cholesterol": F.when(F.col("cholesterol") != 0, F.col("cholesterol")),
        "max_heart_rate": F.col("max_heart_rate"),
        "oldpeak": F.col("oldpeak"),
    }
    g = pr.compare_groups(r, "sex", 1, 0, measures)
    return g.select("measure", F.col("n_1").alias("n_male"), F.col("mean_1").alias("mean_male"),
                    F.col("std_1").alias("std_male"), F.col("n_2").alias("n_female"),
                    F.col("mean_2").alias("mean_female"), F.col("std_2").alias("std_female"),
                    "diff")


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First rows of the survey under age, max_hr, cholesterol, bp order."""
    s = read_table(spark, data_dir, "heart_survey")
    order = [F.col("age").asc_nulls_first(), F.col("max_hr").asc_nulls_first(),
             F.col("cholesterol").asc_nulls_first(), F.col("bp").asc_nulls_first()]
    return pr.head(s, n, order)


# ------------------------------------------------------------ reference SQL

BUILD_DISEASE_TABLE_SQL = """
SELECT sex, cholesterol, fbs_over_120 AS fasting_blood_sugar, max_hr AS max_heart_rate,
       exercise_angina, chest_pain_type, st_depression,
       CASE WHEN heart_disease IS NULL THEN NULL WHEN heart_disease = 'Presence' THEN 1 ELSE 0 END
         AS cvd
FROM heart_survey
UNION ALL
SELECT sex, cholesterol, fasting_blood_sugar, max_heart_rate, exercise_angina,
       chest_pain_type, oldpeak, target FROM heart_records
"""

RECODE_LABEL_SQL = """
SELECT heart_disease AS raw_label,
       CASE WHEN heart_disease IS NULL THEN NULL WHEN heart_disease = 'Presence' THEN 1 ELSE 0 END
         AS code,
       count(*) AS n
FROM heart_survey GROUP BY heart_disease
"""

AS_CATEGORY_SQL = """
WITH l AS (
  SELECT 'sex' AS column_name, sex AS level FROM heart_records
  UNION ALL SELECT 'fasting_blood_sugar', fasting_blood_sugar FROM heart_records
  UNION ALL SELECT 'exercise_angina', exercise_angina FROM heart_records
  UNION ALL SELECT 'chest_pain_type', chest_pain_type FROM heart_records
  UNION ALL SELECT 'target', target FROM heart_records),
c AS (SELECT column_name, level, count(*) AS n FROM l WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER)
         AS level_index, n
FROM c
"""

TABLE_SHAPE_SQL = """
SELECT 'heart_survey' AS table_name, count(*) AS n_rows, 14 AS n_cols FROM heart_survey
UNION ALL SELECT 'heart_records', count(*), 8 FROM heart_records
"""

_RECORD_COLS = ("sex", "cholesterol", "fasting_blood_sugar", "max_heart_rate",
                "exercise_angina", "chest_pain_type", "oldpeak", "target")

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM heart_records""" for c in _RECORD_COLS)

_SURVEY_COLS = ("age", "sex", "chest_pain_type", "bp", "cholesterol", "fbs_over_120",
                "ekg_results", "max_hr", "exercise_angina", "st_depression", "slope_of_st",
                "number_of_vessels_fluro", "thallium", "heart_disease")

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null FROM heart_survey"
    for c in _SURVEY_COLS)

VALUE_COUNTS_SQL = """
SELECT chest_pain_type AS value, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, chest_pain_type) AS INTEGER) AS rank
FROM heart_records WHERE chest_pain_type IS NOT NULL GROUP BY chest_pain_type
"""

CLASS_SHARES_SQL = """
SELECT target, count(*) AS n,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM heart_records GROUP BY target
"""

SPLIT_BY_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) <= 8
            THEN 'qualitative' ELSE 'quantitative' END AS kind
FROM heart_survey""" for c in _SURVEY_COLS)

CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}, {b}) AS corr FROM heart_records"
    for a in _RECORD_COLS for b in _RECORD_COLS)

_CONT = """
f AS (
  SELECT 'sex' AS factor, sex AS level, target FROM heart_records
  UNION ALL SELECT 'fasting_blood_sugar', fasting_blood_sugar, target FROM heart_records
  UNION ALL SELECT 'exercise_angina', exercise_angina, target FROM heart_records
  UNION ALL SELECT 'chest_pain_type', chest_pain_type, target FROM heart_records),
cells AS (SELECT DISTINCT f.factor, f.level, t.target FROM f,
          (SELECT DISTINCT target FROM heart_records WHERE target IS NOT NULL) t
          WHERE f.level IS NOT NULL),
cnt AS (SELECT factor, level, target, count(*) AS n FROM f GROUP BY 1, 2, 3),
c AS (SELECT cells.factor, cells.level, cells.target, coalesce(cnt.n, 0) AS n
      FROM cells LEFT JOIN cnt USING (factor, level, target))"""

CONTINGENCY_SQL = f"WITH {_CONT}\nSELECT factor, level, target, n FROM c"

CONTINGENCY_SHARES_SQL = f"""WITH {_CONT}
SELECT factor, level, target, n,
       sum(n) OVER (PARTITION BY factor, level) / sum(n) OVER (PARTITION BY factor)
         AS level_share,
       n / sum(n) OVER (PARTITION BY factor, level) AS cell_share
FROM c"""

BOX_STATS_SQL = """
WITH q AS (SELECT target, quantile_cont(max_heart_rate, 0.25) AS q1,
                  quantile_cont(max_heart_rate, 0.5) AS median,
                  quantile_cont(max_heart_rate, 0.75) AS q3
           FROM heart_records GROUP BY target),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.target, b.q1, b.median, b.q3,
       CAST(min(CASE WHEN r.max_heart_rate BETWEEN b.lo AND b.hi THEN r.max_heart_rate END)
            AS DOUBLE) AS whisker_low,
       CAST(max(CASE WHEN r.max_heart_rate BETWEEN b.lo AND b.hi THEN r.max_heart_rate END)
            AS DOUBLE) AS whisker_high,
       count(CASE WHEN r.max_heart_rate < b.lo OR r.max_heart_rate > b.hi THEN 1 END)
         AS n_outliers
FROM heart_records r JOIN b USING (target)
GROUP BY b.target, b.q1, b.median, b.q3
"""

BOX_OUTLIERS_SQL = """
WITH q AS (SELECT target, quantile_cont(oldpeak, 0.25) AS q1,
                  quantile_cont(oldpeak, 0.75) AS q3
           FROM heart_records GROUP BY target)
SELECT r.* FROM heart_records r JOIN q USING (target)
WHERE r.oldpeak < q.q1 - 1.5 * (q.q3 - q.q1) OR r.oldpeak > q.q3 + 1.5 * (q.q3 - q.q1)
"""

HISTOGRAM_SQL = """
WITH s AS (SELECT min(max_heart_rate)::DOUBLE AS lo, max(max_heart_rate)::DOUBLE AS hi
           FROM heart_records),
g AS (SELECT CAST(range AS INTEGER) AS bin, lo + range * ((hi - lo) / 20) AS bin_lo,
             lo + (range + 1) * ((hi - lo) / 20) AS bin_hi
      FROM range(20), s)
SELECT g.bin, g.bin_lo, g.bin_hi, count(r.max_heart_rate) AS n
FROM g LEFT JOIN heart_records r
  ON r.max_heart_rate >= g.bin_lo AND (r.max_heart_rate < g.bin_hi OR g.bin = 19)
GROUP BY g.bin, g.bin_lo, g.bin_hi
"""

KDE_GRID_SQL = """
WITH s AS (SELECT count(max_heart_rate) AS n, stddev_samp(max_heart_rate) AS sd,
                  min(max_heart_rate)::DOUBLE AS lo, max(max_heart_rate)::DOUBLE AS hi
           FROM heart_records),
h AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT CAST(range AS INTEGER) AS point, h.lo + range * (h.hi - h.lo) / 199 AS x
      FROM range(200), h)
SELECT g.point, g.x,
       sum(exp(-pow((g.x - r.max_heart_rate) / h.h, 2) / 2)) / (h.n * h.h * sqrt(2 * pi()))
         AS density
FROM g, h, heart_records r WHERE r.max_heart_rate IS NOT NULL
GROUP BY g.point, g.x, h.n, h.h
"""

PAIR_BINS_SQL = """
WITH s AS (SELECT min(cholesterol)::DOUBLE AS lc, max(cholesterol)::DOUBLE AS hc,
                  min(max_heart_rate)::DOUBLE AS lm, max(max_heart_rate)::DOUBLE AS hm,
                  min(oldpeak) AS lo, max(oldpeak) AS ho FROM heart_records),
b AS (SELECT CASE WHEN cholesterol IS NOT NULL THEN CAST(len(list_filter(range(1, 10), lambda i:
                 lc + i * ((hc - lc) / 10) <= cholesterol)) AS INTEGER) END AS c,
             CASE WHEN max_heart_rate IS NOT NULL THEN CAST(len(list_filter(range(1, 10), lambda i:
                 lm + i * ((hm - lm) / 10) <= max_heart_rate)) AS INTEGER) END AS m,
             CASE WHEN oldpeak IS NOT NULL THEN CAST(len(list_filter(range(1, 10), lambda i:
                 lo + i * ((ho - lo) / 10) <= oldpeak)) AS INTEGER) END AS o
      FROM heart_records, s)
SELECT 'cholesterol' AS col_a, 'max_heart_rate' AS col_b, c AS bin_a, m AS bin_b, count(*) AS n
FROM b WHERE c IS NOT NULL AND m IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'cholesterol', 'oldpeak', c, o, count(*) FROM b
WHERE c IS NOT NULL AND o IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'max_heart_rate', 'oldpeak', m, o, count(*) FROM b
WHERE m IS NOT NULL AND o IS NOT NULL GROUP BY 3, 4
"""

COMPARE_GROUPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure,
       count(CASE WHEN sex = 1 THEN {e} END) AS n_male,
       avg(CASE WHEN sex = 1 THEN {e} END) AS mean_male,
       stddev_samp(CASE WHEN sex = 1 THEN {e} END) AS std_male,
       count(CASE WHEN sex = 0 THEN {e} END) AS n_female,
       avg(CASE WHEN sex = 0 THEN {e} END) AS mean_female,
       stddev_samp(CASE WHEN sex = 0 THEN {e} END) AS std_female,
       avg(CASE WHEN sex = 1 THEN {e} END) - avg(CASE WHEN sex = 0 THEN {e} END) AS diff
FROM heart_records""" for m, e in (
        ("cholesterol", "CASE WHEN cholesterol <> 0 THEN cholesterol END"),
        ("max_heart_rate", "max_heart_rate"), ("oldpeak", "oldpeak")))
