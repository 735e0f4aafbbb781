"""The command line runs a job end to end."""

from tremorlake.__main__ import main


def test_relocate_from_the_command_line(spark, odd, tmp_path, capsys):
    assert main(["relocate", "--tables", odd, "--out", str(tmp_path / "run"), "--method", "1"]) == 0
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "run" / "locations")).where("method <> 1").count() == 0
