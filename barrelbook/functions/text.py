"""Column functions for normalising manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    when,
)

# The characters with the Unicode White_Space property. Spark's plain trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TITLE_CASE_PATTERN = r"\A(?:\P{L}++|\p{Lu}\p{Ll}*+(?!\p{L}))*+\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case: ``o'kel/ABC`` becomes ``O'Kel/Abc``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    Most names are already in title case and skip the conversion.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    )


def header_name(text: Column | str) -> Column:
    """Convert a header cell to a column name: ``" Field Name"`` becomes ``field_name``."""
    return translate(lower(strip(text)), " ", "_")
