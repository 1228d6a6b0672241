import pytest

from batchlens.llm.__main__ import main


def test_query_writes_output_and_refuses_to_overwrite(
    spark, small_data, small_corpus, tmp_path
):
    args = ["secrets", small_data, str(tmp_path / "secrets")]
    main(args)
    assert spark.read.parquet(args[-1]).count() == len(small_corpus)
    with pytest.raises(FileExistsError):
        main(args)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "repeated-passages" in capsys.readouterr().out
