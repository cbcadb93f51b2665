"""Validators for typed location requests (menu choice, city, state, zip, yes/no)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MENU_CITY = "1"
MENU_ZIP = "2"


def letters_only(c: Column) -> Column:
    """Non-empty and only letters of any script after removing blank characters."""
    return F.coalesce(F.regexp_replace(c, r"\s", "").rlike(r"^\p{L}+\z"), F.lit(False))


def two_letters(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^\p{L}{2}\z"), F.lit(False))


def five_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^[0-9]{5}\z"), F.lit(False))


def yes_no(c: Column) -> Column:
    return F.coalesce(F.upper(F.trim(c)).isin("Y", "N"), F.lit(False))


def place_name(c: Column) -> Column:
    """A place name for comparing: lower case, without outer blanks."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+\z", ""))


def request_checks(kind: Column, city: Column, state: Column, zip_: Column, again: Column
                   ) -> dict[str, Column]:
    """Rule name -> passes, in the order reasons are reported."""
    k_ok = F.coalesce(kind.isin(MENU_CITY, MENU_ZIP), F.lit(False))
    is_city = F.coalesce(kind == MENU_CITY, F.lit(False))
    is_zip = F.coalesce(kind == MENU_ZIP, F.lit(False))
    return {
        "kind": k_ok,
        "city": ~is_city | letters_only(city),
        "state": ~is_city | two_letters(state),
        "zip": ~is_zip | five_digits(zip_),
        "again": yes_no(again),
    }


def first_failure(checks: dict[str, Column]) -> Column:
    out = None
    for name, ok in checks.items():
        out = F.when(~ok, F.lit(name)) if out is None else out.when(~ok, F.lit(name))
    return out


def location(kind: Column, city: Column, state: Column, zip_: Column) -> Column:
    """The query string of a valid request: 'city,STATE,US' or 'zip,US'."""
    return (F.when(kind == MENU_CITY, F.concat(city, F.lit(","), F.upper(state), F.lit(",US")))
            .when(kind == MENU_ZIP, F.concat(zip_, F.lit(",US"))))


def mean_and_spread(mean: Column, std: Column) -> Column:
    """A cross-validated score as text, such as ``0.87 (+/- 0.02)``."""
    return F.format_string("%.2f (+/- %.2f)", mean, std)
