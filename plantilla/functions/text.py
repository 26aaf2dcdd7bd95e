"""Normalization and matching of manually entered codes with inconsistent case and spacing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: Column | str) -> Column:
    """Trim and lowercase a string, preserving accents and Unicode normalization form."""
    return F.lower(F.trim(column))


def is_holiday(absence_type: Column | str) -> Column:
    """Check whether an absence is planned leave, which does not count as absenteeism."""
    return normalize_text(absence_type) == "vacaciones"


def is_completed(enrolment_status: Column | str) -> Column:
    """Check whether an enrolment status indicates a completed course."""
    return normalize_text(enrolment_status) == "completada"
