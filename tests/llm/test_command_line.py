"""Tests for the corpus job CLI."""

from tallyroll.llm.__main__ import main
from tallyroll.llm.token_files import read_token_files
from tests.support.compare import rows


def test_job_writes_token_files_and_result_table(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyroll.llm.__main__.build_session", lambda name: spark)
    documents(["a b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(["token_shards", str(tmp_path), str(tmp_path / "out")])
    result_df = spark.read.parquet(str(tmp_path / "out/result"))
    for df in (result_df, read_token_files(spark, str(tmp_path / "out/files"))):
        assert rows(df, "doc_id", "start", "n_tokens") == [(0, 0, 3), (1, 3, 2)]
