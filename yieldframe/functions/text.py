"""Parse and standardise raw string columns. Invalid values become null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldframe.domain import COUNTRY_ALIASES, CROP_ALIASES
from yieldframe.functions.numeric import finite_or_null

WHITESPACE = " \t\r\n"

# Stricter than a cast, which also accepts "NaN", "12d" and hexadecimal.
_NUMBER_PATTERN = r"\A[ \t\r\n]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"


def trim(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse an integer, truncating toward zero ("2019.0" becomes 2019). Return null on INT overflow."""
    return number(text).try_cast("int")


def truth_value(text: Column) -> Column:
    """Parse "true" or "false" as a boolean, ignoring case."""
    normalised = F.lower(trim(text))
    return F.when(normalised == "true", True).when(normalised == "false", False)


def standard_country(text: Column) -> Column:
    """Trim a country name and resolve its aliases (case-sensitive). Return null if blank."""
    return _apply_aliases(trim(text), COUNTRY_ALIASES)


def standard_crop(text: Column) -> Column:
    """Trim and lowercase a crop name and resolve its aliases. Return null if blank."""
    return _apply_aliases(F.lower(trim(text)), CROP_ALIASES)


def name_key(text: Column) -> Column:
    """Normalise a header or element name for comparison: "Yield (t/ha)" becomes ``yield_t_ha``."""
    expanded = F.replace(trim(text), F.lit("%"), F.lit("pct"))
    return F.lower(
        F.replace(F.translate(expanded, "/- ()", "___"), F.lit("__"), F.lit("_"))
    )


def column_key(name: str) -> str:
    """Normalise a DataFrame column name using the same rules as ``name_key``."""
    expanded = name.strip(WHITESPACE).replace("%", "pct")
    return (
        expanded.translate(str.maketrans("/- ", "___", "()")).replace("__", "_").lower()
    )


def _apply_aliases(name: Column, aliases: Mapping[str, str]) -> Column:
    case_expr = F.when(name == "", None)
    for alias, canonical_name in aliases.items():
        case_expr = case_expr.when(name == alias, canonical_name)
    return case_expr.otherwise(name)
