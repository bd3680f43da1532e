"""Test that the CLI exposes every job and parses options by type."""

import json

from firnline import cli
from firnline.sources.tables import read_output


def test_every_job_requires_only_data_dir():
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        options = vars(parser.parse_args([name, "data"]))
        assert options == {
            "job": job,
            "data_dir": "data",
            "save": None,
            **(job.__kwdefaults__ or {}),
        }


def test_prints_or_saves_result(spark, sample_tables, tmp_path, capsys):
    cli.main(
        ["top_emitters_vs_focus", sample_tables, "--n-leaders", "1", "--label", "HOME"]
    )
    assert "HOME" in capsys.readouterr().out
    cli.main(
        ["rolling_mean", sample_tables, "--lengths", "2", "12", "--save", str(tmp_path)]
    )
    assert read_output(spark, str(tmp_path)).columns[-2:] == ["mean_2", "mean_12"]
