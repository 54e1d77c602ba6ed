"""Test that exported files stay small enough to be read in parallel."""

from tallyroll.sources.exports import export
from tests.support.compare import rows


def test_large_partition_is_split_into_ordered_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyroll.sources.exports.BLOCK_ROWS", 2)
    exported_df = export(spark.range(0, 5, 1, 1), str(tmp_path), "csv")
    lines_per_file = [
        file.read_text().split() for file in sorted(tmp_path.glob("*.csv"))
    ]
    assert lines_per_file == [["id", "0", "1"], ["id", "2", "3"], ["id", "4"]]
    assert rows(exported_df) == rows(spark.range(5))
