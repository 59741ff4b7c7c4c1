"""Near-duplicate removal where doc_ids repeat or are missing."""

from clickpath.llm import near_text


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, a), (5, a), (5, a), (None, b), (None, b), (7, a), (7, c), (None, a)]
    kept = near_text.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=lambda r: r["text"]) == [(5, a), (None, b), (7, c)]
