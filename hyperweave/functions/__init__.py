"""Column expressions shared by the operators (all JVM-side built-ins except casefold)."""

from hyperweave.functions.ids import content_id, incidence_id
from hyperweave.functions.text import (
    abbreviate_name,
    casefold,
    clean_members,
    decode_named_entities,
    parse_year,
    strip_ws,
)

__all__ = [
    "abbreviate_name",
    "casefold",
    "clean_members",
    "content_id",
    "decode_named_entities",
    "incidence_id",
    "parse_year",
    "strip_ws",
]
