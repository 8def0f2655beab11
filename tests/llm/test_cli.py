"""Tests for running corpus jobs from the CLI."""

from weirline import cli
from weirline.llm.jobs import JOBS


def test_writes_output_under_job_name(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    argv = ["document_fingerprints", "--input", sample_dir, "--output", str(tmp_path)]
    assert cli.main(argv, only=JOBS) == 0
    output_df = spark.read.parquet(
        str(tmp_path / "document_fingerprints" / "version=0")
    )
    assert (
        output_df.columns == ["doc_id", "fingerprint", "tree"] and output_df.count() > 0
    )
