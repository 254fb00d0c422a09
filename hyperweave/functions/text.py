"""Text clean-up expressions for names, years and XML payloads."""

from __future__ import annotations

import html.entities

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode whitespace as Python's str.strip() sees it: the separator categories
# (Z*) plus the ASCII controls \t \n \v \f \r, the information separators
# \x1c-\x1f and NEXT LINE \x85.
WHITESPACE_CLASS = r"[\p{Z}\t\n\x0B\f\r\x1c-\x1f\x85]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(_col(col), f"^{ws}+|{ws}+$", "")


def clean_members(col: Column | str) -> Column:
    """Strip every name of a list and drop null or then-empty entries.

    Order, case, inner spacing and repeats are kept; a null list stays null.
    """
    stripped = F.transform(_col(col), lambda x: strip_ws(x))
    return F.filter(stripped, lambda x: x.isNotNull() & (x != F.lit("")))


def parse_year(col: Column | str) -> Column:
    """The year as an int when the stripped text is an integer, else null."""
    s = strip_ws(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def utc_month(col: Column | str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(_col(col)) / 86_400).cast("int")), "month")


def abbreviate_name(col: Column | str) -> Column:
    """Every token but the last becomes its first character and a dot.

    ``Ann Lee`` gives ``A. Lee``, ``Wei Wang 0001`` gives ``W. W. 0001``; a
    one-token name is unchanged and an empty name stays empty.
    """
    s = strip_ws(col)
    tokens = F.split(s, WHITESPACE_CLASS + "+")
    n = F.size(tokens)
    initials = F.transform(
        F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))),
        lambda t: F.concat(F.substring(t, 1, 1), F.lit(".")),
    )
    joined = F.array_join(F.concat(initials, F.slice(tokens, n, 1)), " ")
    return F.when(s == F.lit(""), F.lit("")).otherwise(joined)


@pandas_udf(StringType())
def casefold(names: pd.Series) -> pd.Series:
    """Full Unicode case folding (``ß`` and ``SS`` fold alike), Arrow-batched."""
    return names.str.casefold()


# Named character references that XML itself does not define, as code points.
# Taken from the HTML 4 entity set in Python's standard library rather than
# written out here.
_NAMED_REFERENCES = html.entities.name2codepoint


def decode_named_entities(col: Column | str) -> Column:
    """Rewrite HTML named references (``&ouml;``) as numeric ones (``&#246;``).

    An XML parser rejects undeclared entities, which would silently null the
    fields of a record; numeric references are always legal. The rewrite is a
    split on ``&`` and a map lookup per fragment, so it stays inside the JVM.
    Unknown names are left untouched, for the parser to report.
    """
    names = list(_NAMED_REFERENCES)
    table = F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]),
        F.array(*[F.lit(str(_NAMED_REFERENCES[n])) for n in names]),
    )
    parts = F.split(_col(col), "&")

    def fix(part: Column, i: Column) -> Column:
        name = F.regexp_extract(part, r"^([A-Za-z][A-Za-z0-9]*);", 1)
        code = F.try_element_at(table, name)
        rest = F.substring(part, F.length(name) + 2, F.length(part))
        replaced = F.concat(F.lit("&#"), code, F.lit(";"), rest)
        return (
            F.when(i == 0, part)
            .when(code.isNotNull(), replaced)
            .otherwise(F.concat(F.lit("&"), part))
        )

    return F.when(
        _col(col).contains("&"), F.array_join(F.transform(parts, fix), "")
    ).otherwise(_col(col))
