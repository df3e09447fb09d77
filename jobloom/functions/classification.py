"""Infer experience level and work setup, which postings do not state explicitly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, nullif, regexp_extract, when

from jobloom.functions.json_values import is_non_string, is_string
from jobloom.functions.text import SPACE, title_case
from jobloom.vocabulary import (
    HYBRID,
    LEVELS,
    ON_SITE,
    REMOTE,
    SENIORITY_LEVELS,
    UNSPECIFIED_LEVEL,
)

# Inclusive upper bounds, in months of experience, for the entry, mid and senior levels.
LEVEL_MAX_MONTHS = (12, 36, 72)


def parse_experience_months(value: Column) -> Column:
    """Parse months from a JSON number, boolean (0 or 1) or integer string. Return null for anything else."""
    integer_text = regexp_extract(
        value.cast("string"), rf"\A{SPACE}*([+-]?\d+){SPACE}*\z", 1
    )
    return when(is_string(value), integer_text.try_cast("double")).otherwise(
        value.try_cast("double")
    )


def experience_level(months: Column) -> Column:
    """Map months of experience to a seniority level, ignoring fractional months."""
    level = when(months.isNull(), UNSPECIFIED_LEVEL)
    for name, max_months in zip(SENIORITY_LEVELS, LEVEL_MAX_MONTHS):
        level = level.when(months < max_months + 1, name)
    return level.otherwise(SENIORITY_LEVELS[-1])


def level_ordinal(level: Column, levels: Sequence[str] = LEVELS) -> Column:
    """Return the 1-based position of ``level`` in ``levels``, or null if it is not found."""
    return nullif(array_position(lit(list(levels)), level), lit(0)).cast("int")


def work_setup(location_type: Column, description: Column) -> Column:
    """Map a JSON ``jobLocationType`` to a work setup. Remote jobs whose description mentions "hybrid" are hybrid."""
    location_type_str = location_type.cast("string")
    return (
        when(is_non_string(location_type), lit(None))
        .when(
            location_type_str == "TELECOMMUTE",
            when(description.rlike("(?i)hybrid"), HYBRID).otherwise(REMOTE),
        )
        .when(location_type_str.isNull() | (location_type_str == "ONSITE"), ON_SITE)
        .otherwise(title_case(location_type_str))
    )
