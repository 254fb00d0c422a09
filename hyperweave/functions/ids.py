"""Stable content-hash surrogate keys.

Ids are a short prefix followed by the lowercase hex MD5 of the UTF-8 bytes of
a natural key, so the same name or key gets the same id in every job and on
every machine, with no id table to share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERTEX_PREFIX = "a_"
HYPEREDGE_PREFIX = "p_"
INCIDENCE_PREFIX = "e_"


def content_id(prefix: str, col: Column | str) -> Column:
    """``prefix`` + md5 hex of ``col``; null in, null out."""
    return F.concat(F.lit(prefix), F.md5(F.col(col) if isinstance(col, str) else col))


def incidence_id(vertex_id: Column | str, hyperedge_id: Column | str) -> Column:
    """Id of a vertex-hyperedge link: md5 of ``vertex_id|hyperedge_id``.

    ``concat`` (not ``concat_ws``) makes a null endpoint give a null id instead
    of a hash of a partial string.
    """
    v = F.col(vertex_id) if isinstance(vertex_id, str) else vertex_id
    h = F.col(hyperedge_id) if isinstance(hyperedge_id, str) else hyperedge_id
    return content_id(INCIDENCE_PREFIX, F.concat(v, F.lit("|"), h))
