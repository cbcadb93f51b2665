"""The one-pass worst panel equals the ranked form: for every measure, the row
ranked first per study (``row_number() = 1``) left-joined to the cohort, run on DuckDB.

NULL values are left out before ranking (the panel skips them), and the lowest
saturation keeps its earliest time.
"""

from __future__ import annotations

import pytest

from acuity import rules
from acuity.operators import cohort as co
from acuity.sources.clinical import load_clinical
from tests.conftest import duck, rows_of

DEC2 = "CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2))"


def _first(name: str, source: str, out: str, where: str, order: str) -> str:
    return (f"{name} AS (SELECT study_id, {out} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY study_id ORDER BY {order}) AS rn FROM {source} WHERE {where}) "
            f"WHERE rn = 1)")


def ranked_sql() -> str:
    ctes = [
        "cw AS (SELECT study_id, patient_id, rosc FROM cohort WHERE rosc IS NOT NULL)",
        "ws AS (SELECT cw.study_id, s.* FROM cw JOIN signals s USING (patient_id) "
        "WHERE s.time <= cw.rosc + INTERVAL 12 HOUR AND s.value IS NOT NULL)",
        "gw AS (SELECT cw.study_id, g.* FROM cw JOIN gcs g USING (patient_id) "
        "WHERE g.time <= cw.rosc + INTERVAL 12 HOUR AND g.gcs IS NOT NULL)",
        "rw AS (SELECT cw.study_id, r.* FROM cw JOIN range_signals r USING (patient_id) "
        "WHERE r.start_time <= cw.rosc + INTERVAL 12 HOUR AND r.status <> 4 "
        "AND r.drip_unit_id IS NOT NULL AND r.original_rate IS NOT NULL)",
        _first("plt", "ws", "CAST(trunc(value) AS INTEGER) AS plt",
               f"parameter_id = {rules.PLATELETS} AND trunc(value) <= {rules.PLATELET_CAP}",
               "value"),
        _first("bili", "ws", f"{DEC2} AS bili",
               f"parameter_id = {rules.BILIRUBIN} AND {DEC2} <= {rules.LAB_CAP}", "value DESC"),
        _first("cr", "ws", f"{DEC2} AS cr",
               f"parameter_id = {rules.CREATININE} AND {DEC2} <= {rules.LAB_CAP}", "value DESC"),
        _first("o2", "ws", "CAST(trunc(value) AS INTEGER) AS o2sat, time AS o2sat_time",
               f"parameter_id = {rules.O2SAT}", "value, time"),
        _first("g", "gw", "gcs", "TRUE", "gcs"),
    ]
    for drug, code in rules.DRUGS.items():
        ctes.append(_first(drug, "rw", f"original_rate AS {drug}_rate",
                           f"parameter_id = {code}", "original_rate DESC"))
    joins = " ".join(f"LEFT JOIN {n} USING (study_id)"
                     for n in ["plt", "bili", "cr", "o2", "g", *rules.DRUGS])
    rates = ", ".join(f"{d}_rate" for d in rules.DRUGS)
    return (f"WITH {', '.join(ctes)} SELECT c.study_id, plt, bili, cr, gcs, o2sat, o2sat_time, "
            f"{rates} FROM cohort c {joins}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_panel_equals_ranked_first_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = load_clinical(spark, data_dir, register=False,
                      names=("cohort", "signals", "range_signals", "gcs"))
    cols = ["study_id", "plt", "bili", "cr", "gcs", "o2sat", "o2sat_time",
            *[f"{d}_rate" for d in rules.DRUGS]]
    panel = co.worst_panel(t.cohort, t.signals, t.gcs, t.range_signals).select(*cols)
    want = duck(data_dir).sql(ranked_sql()).fetchall()
    assert rows_of(panel.collect()) == rows_of(want)
