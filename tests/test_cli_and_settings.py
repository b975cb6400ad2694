"""Tests for the CLI, settings validation and the shared checkpoint directory."""

import json
from types import SimpleNamespace

import pytest

from starlex.cli import main
from starlex.runtime import new_temp_path, get_shared_dir
from starlex.settings import Settings
from starlex.sources.tables import table_path
from tests.support import read_rows


def test_cli_runs_end_to_end_from_raw_reviews_to_scores(
    spark, odd_folder, tmp_path, capsys
):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"word2vec": {"size": 8, "passes": 1}, "network": {"epochs": 2}})
    )
    input_args = (
        f"--reviews {table_path(odd_folder, 'raw_reviews')} --word-lists {odd_folder}"
    )
    for command in (
        f"clean {input_args} --output {tmp_path}/splits",
        f"learn-vectors --splits {tmp_path}/splits --output {tmp_path}/words",
        f"train --splits {tmp_path}/splits --word-model {tmp_path}/words --output {tmp_path}/rating",
        f"score {input_args} --model {tmp_path}/rating/model --output {tmp_path}/scores",
    ):
        main([*command.split(), "--settings", str(settings_path)])
    assert "test_mse" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/rating/history").count() == 2
    review_ids = {row["review_id"] for row in read_rows(odd_folder, "raw_reviews")}
    assert spark.read.parquet(f"{tmp_path}/scores").filter(
        "prediction >= 0"
    ).count() == len(review_ids)


@pytest.mark.parametrize(
    ("sections", "problem"),
    [
        ({"word2vec": {"widow": 4}}, "unknown settings: word2vec.widow"),
        ({"network": {"dropout": 1}}, "dropout"),
        ({"network": {"epochs": 0}}, "epochs must be positive"),
        ({"split": {"weights": [1, 1]}}, "three numbers"),
    ],
)
def test_invalid_settings_raise_descriptive_error(sections, problem):
    with pytest.raises(ValueError, match=problem):
        Settings.from_dict(sections)


def test_temp_paths_are_under_session_checkpoint_dir(spark):
    assert new_temp_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
