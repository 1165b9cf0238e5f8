"""Extra columns whose names the operators use themselves. The texts are made up."""

from __future__ import annotations

import pytest

from clicklens.llm.exact_copies import drop_copies
from clicklens.llm.near_copies import drop_near_copies

EXTRA = ["_bit", "_at", "_word", "_bits", "_row", "_possible", "_id", "_other", "row", "keep_row", "c0", "digest"]


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_extra_columns_stay_as_they_were(spark, drop):
    texts = ["one two three four five six", "one two three four five six", "seven eight nine ten eleven twelve", None]
    docs = spark.createDataFrame([(*(f"{c}{k}" for c in EXTRA), k, t) for k, t in enumerate(texts)],
                                 ", ".join(f"{c} string" for c in EXTRA) + ", doc_id long, text string")
    found = drop(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=lambda r: r[-2]) == [
        tuple(r) for r in docs.collect() if r.doc_id != 1]
