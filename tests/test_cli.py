"""Tests for running jobs from the command line."""

import argparse
import json
from dataclasses import dataclass
from pathlib import Path

from retentia.cli import discover_jobs, main
from retentia.options import add_commands, get_job_kwargs
from retentia.sources.model_store import ModelRegistry
from tests.comparing import assert_rows_equal


def test_train_then_score_with_published_model(spark, small, tmp_path, capsys):
    train_args = [
        "--clusters",
        "3",
        "--init",
        "Cao",
        "--max-iterations",
        "2",
        "--output-dir",
        str(tmp_path),
    ]
    assert (
        main(["train_segments", "--data", small, "--as-of", "2025-06-01", *train_args])
        == 0
    )
    assert ModelRegistry(spark, tmp_path / "models").settings()["max_iterations"] == 2
    assert "cluster_id" in capsys.readouterr().out

    assert (
        main(
            [
                "cluster_distribution",
                "--data",
                small,
                "--model-dir",
                f"{tmp_path}/models",
                "--save",
                f"{tmp_path}/sizes",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sizes").select("cluster_id"), zip(range(3))
    )


def test_parses_table_locations_and_rules_from_json(spark, small, tmp_path):
    (tmp_path / "tables.json").write_text(
        json.dumps({"customer_extract": {"path": f"{small}/personas.parquet"}})
    )
    rules = json.dumps({"cluster_id": {"numeric": True, "maximum": 7}})
    assert (
        main(
            [
                "dq_issues",
                "--tables",
                f"{tmp_path}/tables.json",
                "--rules",
                rules,
                "--save",
                f"{tmp_path}/issues",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/issues"),
        [("cluster_id", "above_max", "warning", 2)],
    )


def test_failure_prints_error_and_returns_nonzero(spark, tmp_path, capsys):
    assert main(["ticket_counts", "--data", str(tmp_path)]) == 1
    assert "retentia: Table tickets is missing" in capsys.readouterr().err


def test_option_types_follow_parameter_annotations():
    @dataclass(frozen=True)
    class Settings:
        sizes: tuple[int, ...] = (1,)
        rate: float = 0.5

    def job(
        spark, *, target: str, limit: int | None = None, settings: Settings = Settings()
    ):
        """Do nothing."""

    parser = argparse.ArgumentParser()
    add_commands(parser, {"job": job}, argparse.ArgumentParser(add_help=False))
    job_kwargs = get_job_kwargs(
        parser.parse_args(["job", "--target", "7", "--limit", "8", "--sizes", "2", "3"])
    )
    assert job_kwargs == {"target": "7", "limit": 8, "settings": Settings([2, 3], 0.5)}


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
