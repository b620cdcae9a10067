"""Column expressions over the feed's label codes.

All tests here are case-sensitive and untrimmed unless the name says
otherwise, because the analyses compare the feed's codes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body styles analysis 5 leaves out; the last has two spaces after OTHER.
EXCLUDED_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
# Ethnicities analysis 5 leaves out.
EXCLUDED_ETHNICITIES = ("NA", "UNKNOWN")
# Licence types that count as a licensed driver, with the final dot.
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Damage scale values that never count as heavy damage.
EXCLUDED_DAMAGE = ("NA", "NO DAMAGE")
# Heavy damage is any scale value above this one in plain string order.
DAMAGE_FLOOR = "DAMAGED 4"
# Insurance types containing this text are liability policies.
LIABILITY_POLICY = "LIABILITY INSURANCE POLICY"
# Values the data-quality report counts as sentinels after trim and upper-case.
SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED")

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def is_true(condition: Column) -> Column:
    """A predicate with NULL read as false, as a filter reads it."""
    return F.coalesce(condition, F.lit(False))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_integer_like(value: Column) -> Column:
    """True when the text is an optional sign and digits, ignoring surrounding
    white space, with a value that fits a 32-bit integer. NULL gives NULL."""
    digits = F.regexp_extract(value, _INTEGER_TEXT, 1)
    return F.when(value.isNotNull(), _cast_digits(digits, "int").isNotNull())


def _cast_digits(digits: Column, kind: str) -> Column:
    """Cast text the regex already matched; '' (no match) gives NULL.

    A failing cast is far slower than a regex test, and most labels are not
    numbers, so only matched text reaches the cast.
    """
    return F.when(digits != "", digits.try_cast(kind))


def is_valid_plate_state(state: Column) -> Column:
    """Not NULL and not integer-like junk such as '98'."""
    return state.isNotNull() & ~is_integer_like(state)


def is_two_wheeler(body_style: Column, unit_desc: Column) -> Column:
    """A motorcycle-type body style or a pedal cyclist."""
    return is_true(body_style.contains("MOTORCYCLE")) | is_true(unit_desc == "PEDALCYCLIST")


def is_licensed(licence_type: Column) -> Column:
    return licence_type.isin(*LICENSED_TYPES)


def mentions_speed(charge: Column) -> Column:
    return charge.contains("SPEED")


def has_alcohol_factor(factor_1: Column, factor_2: Column) -> Column:
    """Either contributing factor mentions ALCOHOL (NULL reads as no)."""
    return is_true(factor_1.contains("ALCOHOL")) | is_true(factor_2.contains("ALCOHOL"))


def is_heavy_damage_text(scale: Column) -> Column:
    """Above 'DAMAGED 4' as text and not a no-damage sentinel (NULL: no)."""
    return is_true((scale > F.lit(DAMAGE_FLOOR)) & ~scale.isin(*EXCLUDED_DAMAGE))


def says_no_damage(note: Column) -> Column:
    """A property note of exactly NONE or starting with NO DAMAGE."""
    return is_true((note == "NONE") | note.startswith("NO DAMAGE"))


def is_liability_insured(insurance: Column) -> Column:
    return is_true(insurance.contains(LIABILITY_POLICY))


def damage_level(scale: Column) -> Column:
    """The integer right after a leading 'DAMAGED ', else NULL.

    'DAMAGED 7 HIGHEST' is 7 and 'DAMAGED 10' is 10.
    """
    return _cast_digits(F.regexp_extract(scale, r"^DAMAGED ([0-9]+)", 1), "int")


def has_damage_level_above(scale_1: Column, scale_2: Column, level: int) -> Column:
    """Either damage scale parses to a level above ``level`` (NULL: no)."""
    return is_true(damage_level(scale_1) > level) | is_true(damage_level(scale_2) > level)


def squash_upper(text: Column) -> Column:
    """Trim, collapse white-space runs to one space and upper-case."""
    return F.upper(strip_space(F.regexp_replace(text, r"\s+", " ")))


def zip5(raw_zip: Column) -> Column:
    """Five ASCII digits, or the first five of a ZIP+4; anything else NULL."""
    trimmed = strip_space(raw_zip)
    return F.when(trimmed.rlike(r"^[0-9]{5}(-[0-9]{4})?$"), F.substring(trimmed, 1, 5))
