"""Rule tables of the organ-failure score: measurement codes, bands, windows.

These are data, not code: operators read them to build their expressions,
so a site with other codes or band edges passes its own tables.
"""

from __future__ import annotations

from dataclasses import dataclass

# Measurement codes of the narrow signals stream.
O2SAT = 277
PLATELETS = 7457
BILIRUBIN = 5690
CREATININE = 615
OXYGEN_FLOW = (3834, 7287, 7582)
OXYGEN_FRACTION = 3835
SYSTOLIC = (50, 179, 5309)
DIASTOLIC = (51, 180, 5310)

# Plausibility caps applied before a lab value may count as a worst value.
PLATELET_CAP = 5000
LAB_CAP = 1000

# Unit conversions: flow mL/min -> L/min, percent -> fraction, Pa -> mmHg.
FLOW_DIVISOR = 1000
FRACTION_DIVISOR = 100
PA_PER_MMHG = 133.3222

# Vasoactive drugs of the infusion table: output name -> drug code.
DRUGS = {
    "dopamine": 1662,
    "dobutamine": 1653,
    "epinephrine": 1289,
    "norepinephrine": 1906,
    "phenylephrine": 1749,
    "vasopressin": 2315,
}
SCORED_DRUGS = ("dopamine", "dobutamine", "epinephrine", "norepinephrine")
CANCELLED_STATUS = 4


@dataclass(frozen=True)
class Band:
    """One arm of a banding rule: ``value <op> edge`` gives ``score``."""

    op: str
    edge: float
    score: int


# Sub-score bands; the first arm that holds wins, NULL input gives NULL.
PLATELET_BANDS = (
    Band("<", 20, 4), Band("<", 50, 3), Band("<", 100, 2), Band("<", 150, 1), Band(">=", 150, 0),
)
BILIRUBIN_BANDS = (
    Band(">", 12.0, 4), Band(">=", 6.0, 3), Band(">=", 2.0, 2), Band(">=", 1.2, 1), Band("<", 1.2, 0),
)
# Default creatinine bands: a value below 1.2 still scores 1, so every measured value scores.
CREATININE_BANDS = (
    Band(">", 5.0, 4), Band(">=", 3.5, 3), Band(">=", 2.0, 2), Band(">=", 1.2, 1), Band("<", 1.2, 1),
)
# Textbook variant: below 1.2 scores 0.
CREATININE_BANDS_CLINICAL = CREATININE_BANDS[:-1] + (Band("<", 1.2, 0),)
GCS_BANDS = (
    Band("<", 6, 4), Band("<=", 9, 3), Band("<=", 12, 2), Band("<=", 14, 1), Band(">", 14, 0),
)
RESPIRATORY_BANDS = (
    Band("<", 151, 4), Band("<=", 235, 3), Band("<=", 315, 2), Band("<=", 399, 1), Band(">", 399, 0),
)

# Cardiovascular thresholds (rates in the infusion table's unit, MAP in mmHg).
DOPAMINE_HIGH = 15
DOPAMINE_MID = 5
CATECHOLAMINE_EDGE = 0.1
MAP_EDGE = 70


@dataclass(frozen=True)
class Window:
    """Hours after the anchor: ``(lo, hi]``; ``lo=None`` means no lower bound."""

    name: str
    lo: float | None
    hi: float


WINDOW_0H = Window("0h", None, 12)
WINDOW_24H = Window("24h", 12, 36)
WINDOW_48H = Window("48h", 36, 60)
DEFAULT_WINDOWS = (WINDOW_0H, WINDOW_24H, WINDOW_48H)
