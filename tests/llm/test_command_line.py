"""Tests for the CLI that runs a single corpus plan."""

import pytest

from marketlens.llm.__main__ import main
from tests.llm.corpus import make_documents_df


def test_surrogates_command_requires_key_file_and_writes_output(
    spark, tmp_path, capsys
):
    # The email address and key are dummy test values.
    make_documents_df(spark, ["write to jo@example.org"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (tmp_path / "key").write_text("made-up key\n")
    args = [
        "personal_data_surrogates",
        "--data",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit):
        main(args)
    assert "needs --key-file" in capsys.readouterr().err

    main([*args, "--key-file", f"{tmp_path}/key"])
    (row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert row.n_replaced == 1 and "jo@example.org" not in row.text
