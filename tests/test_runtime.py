import time
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from cytolake import runtime
from cytolake.config import (
    PreprocessConfig,
    QcConfig,
    StudyConfig,
    config_from_dict,
    read_config,
)
from cytolake.operators import partial_sums
from cytolake.session import apply_defaults
from cytolake.sources.files import HadoopFileSystem
from cytolake.sources.tables import StudyTables
from cytolake.streaming.runner import arrivals

ANNOTATION_CONFIG = {"model_dir": "models", "models": "blood"}


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_folder_uses_config_with_no_local_fallback_on_a_cluster():
    assert (
        runtime.get_checkpoint_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///ck"})
        )
        == "hdfs:///ck"
    )
    assert runtime.get_checkpoint_folder(make_stub_session("local[2]", {})).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_folder(make_stub_session("yarn", {}))


def test_scope_cleans_up_only_its_own_intermediates(spark):
    outer_df = runtime.materialize(spark.range(3))
    inner_dfs = []

    def build():
        inner_dfs.extend(
            runtime.run_concurrently(spark, lambda: runtime.materialize(outer_df))
        )
        return inner_dfs[0]

    assert (
        runtime.materialize_with_cleanup(spark, build).count() == outer_df.count() == 3
    )
    assert not HadoopFileSystem(spark).exists(inner_dfs[0].inputFiles()[0])


def test_lookup_is_broadcast_only_below_the_size_limit(spark, monkeypatch, capsys):
    runtime.lookup(spark.range(10)).explain("extended")
    assert "broadcast" in capsys.readouterr().out
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1)
    runtime.lookup(spark.range(10)).explain("extended")
    assert "broadcast" not in capsys.readouterr().out


def test_bounded_collect_fails_instead_of_truncating(spark):
    assert runtime.collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(runtime.TooManyRowsError, match="More than 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_partial_sums_are_combined_by_tree_aggregation(spark, monkeypatch):
    for name, value in {
        "FAN_IN": 2,
        "STRIPE_SIZE": 4,
        "MAX_FETCHED_NUMBERS": 1,
    }.items():
        monkeypatch.setattr(partial_sums, name, value)

    def count_last_digits(batches):
        return sum(
            np.bincount(np.asarray(batch["id"]) % 10, minlength=10) for batch in batches
        ).astype(float)

    total = partial_sums.sum_over_partitions(
        spark.range(95, numPartitions=5), count_last_digits, 10
    )
    assert total.tolist() == [10] * 5 + [9] * 5


def test_session_defaults_do_not_override_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert apply_defaults(session).conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_reading_does_not_modify_session_config(spark, odd_study):
    session = spark.newSession()
    original_conf = session.conf.getAll
    StudyTables(session, odd_study)["cells"].count()
    arrivals(session, odd_study, "cells")
    assert session.conf.getAll == original_conf


def test_config_file_overrides_only_specified_keys(spark, tmp_path):
    (tmp_path / "study.yaml").write_text(
        "inputs: [a.counts, {path: b/matrix.mtx.gz, number: 7}]\n"
        "annotation: {model_dir: models, models: blood}\n"
        "preprocessing: {qc: {mode: manual, max_hb: null}}\n"
    )
    config = read_config(spark, str(tmp_path / "study.yaml"))
    assert [(spec.source_file, spec.number) for spec in config.inputs] == [
        ("a", 1),
        ("b", 7),
    ]
    assert config.annotation.models == ("blood",)
    assert config.preprocessing == PreprocessConfig(
        qc=QcConfig(mode="manual", max_hb=None)
    )


def test_example_config_matches_defaults(spark):
    example = read_config(
        spark, str(Path(__file__).parents[1] / "examples" / "study.yaml")
    )
    assert example == StudyConfig(example.inputs, example.annotation)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"inputs": ["export.zip"]}, "Unsupported input format '.zip'"),
        ({"inputs": []}, "list of inputs is empty"),
        ({"inputs": ["a.counts", "a.counts"]}, "of its own"),
        ({"annotation": {"model_dir": "models", "models": []}}, "No cell-type models"),
        ({"annotation": {"models": "blood"}}, "Missing settings.*model_dir"),
        (
            {"preprocessing": {"doublets": {"method": "guess"}}},
            "Unknown doublet method",
        ),
        ({"preprocessing": {"qc": {"mode": "lenient"}}}, "Unknown QC mode"),
        ({"preprocessing": {"qc": {"min_gene": 1}}}, "Unknown settings.*min_gene"),
    ],
)
def test_invalid_config_is_rejected(change, message):
    with pytest.raises(ValueError, match=message):
        config_from_dict(
            StudyConfig,
            {"inputs": ["a.counts"], "annotation": ANNOTATION_CONFIG, **change},
        )


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }


def test_shuffle_files_are_cleaned_up_after_materialization(spark):
    existing_files = list_shuffle_files(spark)
    with runtime.scratch_scope(spark):
        with runtime.scratch_scope(spark):
            pass
        materialized_df = runtime.materialize(spark.range(1000).repartition(3, "id"))
        deadline = time.monotonic() + 5
        while (
            list_shuffle_files(spark) - existing_files and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        assert not list_shuffle_files(spark) - existing_files
        assert sorted(materialized_df.collect()) == list(zip(range(1000)))
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP, None) is None
