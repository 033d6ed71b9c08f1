"""Operations that keep or drop documents leave columns that they don't know alone."""

from __future__ import annotations

import pytest

from tripflow.llm.decontaminate import without_benchmark_text
from tripflow.llm.exactdedup import without_copies
from tripflow.llm.langid import in_known_language
from tripflow.llm.mixing import mixed_documents
from tripflow.llm.simhash import without_near_copies

# Names that the operations use themselves, and one with a dot.
EXTRA = ["hash", "size", "taken", "mix", "language", "passages", "fingerprint", "node", "component_id", "found.items"]


def without_items(documents):
    return without_benchmark_text(documents, documents.sparkSession.createDataFrame(
        [(1, "none of these words")], "item_id int, text string"))


@pytest.mark.parametrize("keep", [without_copies, without_near_copies, in_known_language, without_items, mixed_documents])
def test_columns_and_null_ids_stay(spark, keep):
    rows = [(i, text, "xx", "s", *range(len(EXTRA))) for i, text in [
        (1, "one text of many words, sixteen or so, which is enough for a block of the mix to hold"),
        (None, "another document that has no id at all but still has its sixteen words and so it must stay here")]]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{name}` int" for name in EXTRA)
    documents = spark.createDataFrame(rows, schema)
    kept = keep(documents)
    assert kept.columns[:len(documents.columns)] == documents.columns
    assert {r[0] for r in kept.collect()} == {1, None}
    assert all(r[4:4 + len(EXTRA)] == tuple(range(len(EXTRA))) for r in kept.collect())
