"""Text expressions: keyword matching and name cleaning.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters replaced by '_' in cleaned names, then characters deleted.
REPLACED_CHARS = " ,;="
DELETED_CHARS = "{}()\n\t"


def _quote(keyword: str) -> str:
    """Quote a keyword so a Java regex treats it as literal text."""
    return "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def contains_any(col: Column | str, keywords: Iterable[str], ignore_case: bool) -> Column:
    """True when the text contains any keyword as a literal substring.

    Null text gives null, which a filter treats as false; wrap the result in
    ``coalesce(..., false)`` where a value is shown. With ``ignore_case`` the
    comparison uses Unicode simple case folding (Java ``(?iu)``); otherwise it
    is exact, and the plain substring tests reach the Parquet scan as pushed
    filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    keywords = list(keywords)
    if not keywords:
        return F.lit(False)
    if ignore_case:
        pattern = "(?iu)" + "|".join(_quote(k) for k in keywords)
        cond = c.rlike(pattern)
    else:
        cond = c.contains(keywords[0])
        for k in keywords[1:]:
            cond = cond | c.contains(k)
    return cond


def clean_name(col: Column | str) -> Column:
    """Replace space, comma, semicolon and '=' by '_'; delete braces,
    parentheses, newline and tab. Other characters are kept, so case and
    accents survive. Cleaning is idempotent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, REPLACED_CHARS + DELETED_CHARS, "_" * len(REPLACED_CHARS))


def product_id(col: Column | str) -> Column:
    """Product identifier of a standard model name: upper case, then cleaned."""
    c = F.col(col) if isinstance(col, str) else col
    return clean_name(F.upper(c))


def normal_form(col: Column | str) -> Column:
    """Upper case with every character that is not a Unicode letter or digit removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.upper(c), r"[^\p{L}\p{N}]", "")


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN into SQL NULL so aggregates skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
