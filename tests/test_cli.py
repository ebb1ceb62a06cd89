import pytest
from pyspark.errors import AnalysisException

from samplekin import cli
from tests.support import collect_sorted_rows


@pytest.fixture
def run(workspace, awkward_dir, capsys):
    def run_job(name, *options):
        cli.main([name, "--data", awkward_dir, "--workspace", workspace.root, *options])
        return capsys.readouterr().out

    return run_job


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--workspace" in capsys.readouterr().out


def test_end_to_end_from_reports_to_related_samples(run, workspace):
    run("build-feature-store", "--written-at", "5", "--no-adopt")
    assert "saved model version 1" in run(
        "train", "--epochs", "2", "--batch-size", "10"
    )
    assert len(workspace.models.load().history) == 2
    assert "serving model version 1" in run("publish")
    sha256 = collect_sorted_rows(workspace.served_index(workspace.release()))[0][0]
    assert sha256 in run("related", "--sha256", sha256, "--k", "5")
    with pytest.raises(LookupError, match="no cells"):
        run("related", "--sha256", sha256, "--approximate")
    run("build-cells")
    assert run("related", "--sha256", sha256, "--approximate") == run(
        "related", "--sha256", sha256
    )


def test_streaming_job_writes_backlog_to_configured_output(run, tmp_path):
    run("training-feed", "--output", f"features={tmp_path}/elsewhere")
    assert list(tmp_path.glob("elsewhere/*/_SUCCESS"))


def test_exported_features_read_back_without_duplicates(
    run, spark, workspace, tmp_path
):
    for _ in range(2):
        workspace.features.upsert(workspace.tables.read("service_features"))
    expected = collect_sorted_rows(workspace.current_features())
    assert len(expected) == len({row[0] for row in expected})
    run(
        "export-features",
        "--destination",
        f"{tmp_path}/out",
        "--to-format",
        "orc",
        "--to-option",
        "compression=zlib",
    )
    run("export-features", "--destination", "exported", "--to-format", "table")
    assert (
        collect_sorted_rows(spark.read.orc(f"{tmp_path}/out"))
        == collect_sorted_rows(spark.table("exported"))
        == expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("export-features", "--destination", f"{tmp_path}/out", "--long")
