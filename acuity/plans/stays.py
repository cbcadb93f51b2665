"""Jobs over hospital stays: selecting a study's patients, and outcomes after the anchor event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity import rules
from acuity.functions import clinical as fx
from acuity.operators.joins import join_dimension
from acuity.plans.score import acuity_scores
from acuity.session import checkpointed
from acuity.sources.clinical import load_clinical

SEPSIS_PATTERN = "(?i)sepsis|septic"
LAB_CODES = (rules.PLATELETS, rules.BILIRUBIN, rules.CREATININE)


def first_stay(*order: str) -> Column:
    """Aggregate: the row with the smallest ``order`` columns as a struct, NULLs last."""
    keys = [k for c in order for k in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    return F.min(F.struct(*keys))


def septic_cohort(spark: SparkSession, data_dir: str, pattern: str = SEPSIS_PATTERN) -> DataFrame:
    """Each person's first septic stay with earlier stays, age and the stay's worst measures.

    A stay is septic if its diagnosis matches ``pattern``. Measures come from
    all patient records of the person, between admission and discharge.
    """
    t = load_clinical(spark, data_dir, register=False,
                      names=("admissions", "patients", "signals", "gcs"))
    stays = t.admissions.distinct()
    septic = stays.filter(F.col("diagnosis").rlike(pattern)).groupBy("person_key").agg(
        first_stay("adm_dt", "disch_dt", "gender").alias("stay"))
    # Written once: four lookups start from it.
    cohort = checkpointed(septic.select("person_key", "stay.adm_dt", "stay.disch_dt", "stay.gender"))

    before = stays.select("person_key", F.col("adm_dt").alias("other_dt"))
    earlier = join_dimension(cohort, before, "person_key", F.col("other_dt") < F.col("adm_dt")).groupBy(
        "person_key").agg(F.count(F.lit(1)).alias("earlier_stays"))
    records = t.patients.select("person_key", "patient_id", "dob")
    births = records.groupBy("person_key").agg(F.min("dob").alias("dob"))

    spans = cohort.join(records, "person_key").select("person_key", "patient_id", "adm_dt", "disch_dt").distinct()
    in_stay = (F.col("time") >= F.col("adm_dt")) & (F.col("disch_dt").isNull() | (F.col("time") <= F.col("disch_dt")))
    code, value = F.col("parameter_id"), F.col("value")
    labs = t.signals.filter(code.isin(*LAB_CODES) & value.isNotNull()).select(
        "patient_id", "parameter_id", "time", "value")
    count, level = fx.to_int(value), fx.to_dec2(value)
    plausible = level <= rules.LAB_CAP
    lab_worst = join_dimension(spans, labs, "patient_id", in_stay).groupBy("person_key").agg(
        F.min(F.when((code == rules.PLATELETS) & (count <= rules.PLATELET_CAP), count)).alias("plt"),
        F.max(F.when((code == rules.BILIRUBIN) & plausible, level)).alias("bili"),
        F.max(F.when((code == rules.CREATININE) & plausible, level)).alias("cr"))
    gcs_worst = join_dimension(spans, t.gcs, "patient_id", in_stay).groupBy("person_key").agg(
        F.min("gcs").alias("gcs"))

    out = cohort
    for part in (earlier, births, lab_worst, gcs_worst):
        out = out.join(part, "person_key", "left")
    return out.select("person_key", "adm_dt", "disch_dt", "gender",
                      F.coalesce("earlier_stays", F.lit(0)).cast("long").alias("earlier_stays"),
                      fx.year_diff(F.col("dob"), F.col("adm_dt")).alias("age"), "plt", "bili", "cr", "gcs")


def acuity_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hospital stay went for each value of the organ-failure score after the anchor event.

    A study's stay is the latest one admitted by the anchor and not ended
    before it. Per score (NULL: nothing was measured): studies, studies with
    a known stay, days from admission and from the anchor to discharge (mean
    over ended stays), and the share of known stays that have not ended.
    """
    t = load_clinical(spark, data_dir, register=False, names=(
        "cohort", "patients", "admissions", "signals", "range_signals", "gcs"))
    scores = acuity_scores(t, [rules.WINDOW_0H]).select("study_id", "rosc", "total_score")
    anchors = t.cohort.filter("rosc IS NOT NULL").join(
        t.patients.select("patient_id", "person_key"), "patient_id").select("study_id", "person_key", "rosc")
    spans = t.admissions.select("person_key", "adm_dt", "disch_dt")
    around = (F.col("adm_dt") <= F.col("rosc")) & (F.col("disch_dt").isNull() | (F.col("disch_dt") >= F.col("rosc")))
    stays = join_dimension(anchors, spans, "person_key", around).groupBy("study_id").agg(
        F.max(F.struct("adm_dt", "disch_dt")).alias("stay"))

    def days(start: str) -> Column:
        seconds = F.timestamp_diff("SECOND", F.col(start), F.col("stay.disch_dt"))
        return F.avg(seconds / 86400)

    known = F.count("stay")
    return scores.join(stays, "study_id", "left").groupBy("total_score").agg(
        F.count(F.lit(1)).alias("studies"), known.alias("studies_with_stay"),
        days("stay.adm_dt").alias("mean_stay_days"), days("rosc").alias("mean_days_after_anchor"),
        F.try_divide(F.count(F.when(F.col("stay").isNotNull() & F.col("stay.disch_dt").isNull(), 1)), known)
        .alias("still_admitted"))


# ------------------------------------------------------------ reference SQL

SEPTIC_COHORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
c AS (SELECT person_key, adm_dt, disch_dt, gender FROM a WHERE diagnosis ILIKE '%sepsis%' OR diagnosis ILIKE '%septic%'
      QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY adm_dt NULLS LAST, disch_dt NULLS LAST,
                                 gender NULLS LAST) = 1),
s AS (SELECT c.person_key, parameter_id AS code, value FROM c JOIN patients USING (person_key)
      JOIN signals s USING (patient_id)
      WHERE value IS NOT NULL AND s.time >= adm_dt AND (disch_dt IS NULL OR s.time <= disch_dt)),
l AS (SELECT person_key, min(trunc(value)) FILTER (WHERE code = 7457 AND trunc(value) <= 5000) AS plt,
             max(round(value, 2)) FILTER (WHERE code = 5690 AND value <= 1000) AS bili,
             max(round(value, 2)) FILTER (WHERE code = 615 AND value <= 1000) AS cr
      FROM s GROUP BY 1),
g AS (SELECT c.person_key, min(gcs) AS gcs FROM c JOIN patients USING (person_key) JOIN gcs g USING (patient_id)
      WHERE g.time >= adm_dt AND (disch_dt IS NULL OR g.time <= disch_dt) GROUP BY 1)
SELECT person_key, adm_dt, disch_dt, gender,
       (SELECT count(*) FROM a WHERE a.person_key = c.person_key AND a.adm_dt < c.adm_dt) AS earlier_stays,
       year(adm_dt) - year((SELECT min(dob) FROM patients p WHERE p.person_key = c.person_key)) AS age,
       plt, bili, cr, gcs
FROM c LEFT JOIN l USING (person_key) LEFT JOIN g USING (person_key)
"""
