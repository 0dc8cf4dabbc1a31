import pytest

from airside.llm import __main__ as command
from tests.llm.samples import read_table_rows


def test_runs_job_by_name(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(["page_verdicts", sample_dir, "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == len(read_table_rows(sample_dir, "pages", "page_id"))


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        command.main(["nothing", "anywhere"])
    assert "document_shards" in capsys.readouterr().err
