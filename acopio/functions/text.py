"""Text expressions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Escape and backtick-quote an arbitrary column name for use in ``select`` and SQL."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def path_key(text: Column | str) -> Column:
    """Sanitize a file name: replace all but Unicode letters, numbers, ``_`` and ``-`` with ``_``."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}_\-]", "_")


def latin1_line(text: Column) -> Column:
    """Replace line breaks and non-Latin-1 characters with ``?``."""
    # Fast path: nearly every line is already valid, and this check costs a tenth of the replacement.
    is_clean = text.rlike(r"\A[\x0E-\xFF]*\z")
    return F.when(is_clean, text).otherwise(
        F.regexp_replace(text, r"[\r\n]|[^\x00-\xFF]", "?")
    )


def fold_spelling(text: Column | str) -> Column:
    """Normalize text to NFD, strip accents, lowercase, and collapse and trim spaces."""
    decomposed = F.arrow_udf(_normalize_nfd, "string")(text)
    lowercased = F.lower(F.regexp_replace(decomposed, r"\p{M}", ""))
    return F.trim(F.regexp_replace(lowercased, " {2,}", " "))


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFD normalization, for which Spark has no built-in function."""
    return pc.utf8_normalize(texts, "NFD")
