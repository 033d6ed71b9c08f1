"""Station names.

Names are exact text: case, spaces and Unicode form all count. Only NULL and
the empty string mean "no name"; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tripflow.functions.times import trimmed

# Unicode normaliser of the ICU library that Spark ships for collations; its
# static compose(text, false) returns the NFC form.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def present_name(c: str | Column) -> Column:
    """The name, or NULL when it is NULL or empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != "", col)


def folded_name(c: str | Column) -> Column:
    """The spelling a reader takes for the same name: NFC form, trimmed, lower-cased.

    NFC comes from ICU through the built-in ``reflect`` function, so the
    folding stays in the JVM.
    """
    col = F.col(c) if isinstance(c, str) else c
    nfc = F.when(col.isNotNull(), F.reflect(F.lit(ICU_NORMALIZER), F.lit("compose"), col, F.lit(False)))
    return F.lower(trimmed(nfc))
