"""Pages that are in the table more than once."""

from clickpath.llm import warc
from clickpath.sources.tables import new_run_dir


def test_a_repeated_page_revisits_itself(spark):
    rows = [(1, "u", "same"), (1, "u", "same"), (1, "u", "same"), (1, "u", "other"), (2, "v", "same"), (None, "w", "same"), (None, "w", "same")]
    folder = new_run_dir(spark, "test-repeats")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in warc.read_warc(spark, folder).collect())
    assert got == [("1", "response", None)] * 2 + [("1", "revisit", 1)] * 2 + [("2", "revisit", 1)] + [("None", "response", None)] * 2
