"""The corpus pipeline from documents to tokens, and copies that fill tasks."""

import re
from tidewater.llm import exact
from tidewater.sources.tables import read_table


def test_copies_that_fill_several_tasks(spark):
    """Most rows share one made-up text, so its run goes on over task borders."""
    rows = [(i, "the  same\ttext" if i % 2 else "the same text") for i in range(3, 900)] + [(i, f"text {i // 2}") for i in range(900, 1000)]
    docs = spark.createDataFrame([*rows, (None, "the same text")], "doc_id long, text string").repartition(5)
    marked = {r["id"]: r for r in exact.mark_exact_copies(docs).collect()}
    assert len(marked) == 998 and {(r["keep_id"], r["group_size"]) for i, r in marked.items() if i is None or i < 900} == {(3, 898)}
    assert all((marked[i]["keep_id"], marked[i]["group_size"], marked[i]["kept"]) == (i - i % 2, 2, i % 2 == 0) for i in range(900, 1000))
    assert sorted(r["doc_id"] for r in exact.drop_exact_copies(docs).collect()) == [3, *range(900, 1000, 2)]
