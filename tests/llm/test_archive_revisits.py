"""Archives of pages whose page_id repeats."""

from clickpath.llm import warc


def test_every_payload_is_written_once(spark, tmp_path):
    rows = [(1, "u", "<p>a</p>"), (2, "u", "<p>a</p>"), (2, "u", "<p>b</p>")]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "pages"))
    got = {(r["page_id"], r["refers_to"], r["html"]) for r in warc.read_warc(spark, str(tmp_path / "pages")).collect()}
    assert got == {(1, None, "<p>a</p>"), (2, 1, None), (2, None, "<p>b</p>")}
