"""The eleven physico-chemical analytes, their canonical units and name/unit normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .binding import let

# The eleven analytes in canonical order (the order of feature columns everywhere).
ANALYTES: list[str] = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]

# Accepted units per analyte family, written after lower-casing, removing spaces and
# reading l as dm3, with the factor that converts them to the canonical unit.
GRAM_PER_DM3_ANALYTES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
                         "chlorides", "sulphates"]
GRAM_PER_DM3_UNITS = {"g/dm3": 1.0, "mg/dm3": 0.001}
SULFUR_DIOXIDE_ANALYTES = ["free_sulfur_dioxide", "total_sulfur_dioxide"]
SULFUR_DIOXIDE_UNITS = {"mg/dm3": 1.0, "g/dm3": 1000.0}
DENSITY_UNITS = {"g/cm3": 1.0, "g/ml": 1.0}
ALCOHOL_UNITS = {"%vol": 1.0}


def normalize_analyte(c: Column) -> Column:
    """Trim, lower-case and turn each run of spaces or hyphens into one underscore."""
    return F.regexp_replace(F.lower(F.trim(c)), r"[ \-]+", "_")


def canonical_analyte(c: Column) -> Column:
    """The canonical analyte name, or null when the normalized name is not one of the eleven."""
    return F.when(c.isin(ANALYTES), c).otherwise(let(normalize_analyte(c), lambda n: F.when(n.isin(ANALYTES), n)))


def normalize_unit(c: Column) -> Column:
    """Lower-case, drop spaces and read a trailing litre (l) as dm3."""
    u = F.regexp_replace(F.lower(c), r"\s+", "")
    return F.regexp_replace(u, r"/l$", "/dm3")


def _factor_map(units: dict[str, float]) -> Column:
    return F.create_map(*[x for k, v in units.items() for x in (F.lit(k), F.lit(v))])


def unit_factor(analyte: Column, unit: Column) -> Column:
    """Factor to the canonical unit for a canonical ``analyte``; null when the unit is not accepted.

    ph carries no unit: a null unit is accepted with factor 1 and any unit is rejected.
    """
    return let(normalize_unit(unit), lambda u: (
        F.when(analyte.isin(GRAM_PER_DM3_ANALYTES), _factor_map(GRAM_PER_DM3_UNITS)[u])
        .when(analyte.isin(SULFUR_DIOXIDE_ANALYTES), _factor_map(SULFUR_DIOXIDE_UNITS)[u])
        .when(analyte == "density", _factor_map(DENSITY_UNITS)[u])
        .when(analyte == "alcohol", _factor_map(ALCOHOL_UNITS)[u])
        .when((analyte == "ph") & unit.isNull(), F.lit(1.0))
    ))


def is_finite(c: Column) -> Column:
    """True for non-null numbers that are neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
