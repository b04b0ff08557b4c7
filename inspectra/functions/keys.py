"""Surrogate keys and row hashes computed from column values, never by lookup.

``surrogate_key`` is the stable integer identity of a natural key: each part is
cast to text, upper-cased and trimmed, NULL becomes the text «null», the parts
are joined with '||', and the first 64 bits of the MD5 digest are read as an
unsigned big-endian integer.  It is a pure function of the key, so facts can
compute dimension keys without joining the dimension.

``row_hash`` / ``row_fingerprint`` detect changes: they hash the exact values
(no trimming or case folding) with length prefixes and a NULL marker so that
('a', NULL) and (NULL, 'a') differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL key part before hashing.
NULL_KEY_TEXT = "«null»"
KEY_SEPARATOR = "||"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _md5_upper64_sql(text: str) -> str:
    return f"CAST(conv(substring(md5({text}), 1, 16), 16, 10) AS DECIMAL(38,0))"


def _md5_upper64(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(38,0)")


def normalised_key_text(*cols) -> Column:
    parts = [
        F.coalesce(F.trim(F.upper(_as_col(c).cast("string"))), F.lit(NULL_KEY_TEXT))
        for c in cols
    ]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def surrogate_key(*cols) -> Column:
    """Unsigned 64-bit MD5 key of the normalised natural key, as decimal(38,0)."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    if all(isinstance(c, str) for c in cols):
        # One SQL expression instead of a tree of Column calls: same function, far fewer JVM round trips.
        parts = ", ".join(f"coalesce(trim(upper(CAST({_quoted(c)} AS STRING))), '{NULL_KEY_TEXT}')" for c in cols)
        return F.expr(_md5_upper64_sql(f"concat_ws('{KEY_SEPARATOR}', {parts})"))
    return _md5_upper64(normalised_key_text(*cols))


def _encoded_fields_sql(cols) -> str:
    parts = []
    for c in cols:
        v = f"CAST({_quoted(c)} AS STRING)"
        parts.append(f"coalesce(concat(CAST(length({v}) AS STRING), ':', {v}), '~')")
    return f"concat_ws(',', {', '.join(parts)})"


def _encoded_fields(cols) -> Column:
    if all(isinstance(c, str) for c in cols):
        return F.expr(_encoded_fields_sql(cols))
    parts = []
    for c in cols:
        s = _as_col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~")))
    return F.concat_ws(",", *parts)


def row_hash(*cols) -> Column:
    """64-bit change-detection hash of exact values, as decimal(38,0)."""
    if all(isinstance(c, str) for c in cols):
        return F.expr(_md5_upper64_sql(_encoded_fields_sql(cols)))
    return _md5_upper64(_encoded_fields(cols))


def row_fingerprint(*cols) -> Column:
    """128-bit hex fingerprint of a whole row, for keyless comparisons."""
    return F.md5(_encoded_fields(cols))
