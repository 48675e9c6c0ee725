from codeweft.llm.__main__ import main
from tests.llm.support import documents, table
from tests.support import to_sorted_rows


def test_runs_query_and_writes_output(spark, tmp_path, out):
    pages_df = table(
        spark, "page_id long, url string", [(1, "http://ads.example.net/")]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    main(["url_verdicts", f"--tables={tmp_path}", f"--output={out}"])
    assert to_sorted_rows(spark.read.parquet(f"{out}/url_verdicts"), "verdict") == [
        ("block",)
    ]


def test_writes_fingerprint_for_every_document(spark, tmp_path, out):
    documents(spark, ["abc", "abc", None, ""]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_fingerprints", f"--tables={tmp_path}", f"--output={out}"])
    fingerprints = dict(
        to_sorted_rows(spark.read.parquet(f"{out}/document_fingerprints"))
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == fingerprints[3]
