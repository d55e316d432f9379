"""Tests for project file parsing and the CLI."""

from datetime import timedelta

import pytest

from quayside.cli import main
from quayside.errors import ConfigError
from quayside.jobs.projects import BOOKINGS_PROJECT_DIR
from quayside.project_file import read_project
from quayside.sources.datasets import read_table
from tests.compare import assert_rows, collect_sorted_rows

PROJECT_TOML = """
inputs = ["src_visits"]

[variables]
label = "paid"

[seeds.statuses]
column_types = "status string NOT NULL, label string"

[model_defaults]
materialized = "table"

[models.days]
materialized = "batched"
batches = { column = "ts", start = 2024-01-01, end = 2024-03-01, size = { days = 31 } }

[tests.known_label]
kind = "accepted_values"
table = "chosen"
column = "label"
arguments = { values = ["paid"] }
"""


@pytest.fixture
def project(tmp_path):
    """Return a function that writes project files and returns the project directory."""

    def write_project(settings: str, files: dict[str, str] | None = None):
        for name, text in {"project.toml": settings, **(files or {})}.items():
            path = tmp_path / "my project" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
        return tmp_path / "my project"

    return write_project


@pytest.fixture
def quayside(warehouse, sample_dir, capsys):
    """Return a function that runs a CLI command on a project and returns (exit code, output)."""

    def run_cli(project_dir, *command: str) -> tuple[int, str]:
        path_args = [
            "--project",
            str(project_dir),
            "--data",
            sample_dir,
            "--warehouse",
            warehouse.root,
        ]
        return main([*path_args, *command]), "".join(capsys.readouterr())

    return run_cli


def test_empty_project_has_no_resources(project):
    config = read_project(project(""))
    assert not any([config.mirrors, config.models, config.seeds, config.tests])


def test_mirror_defaults_apply_only_to_unset_options(project):
    settings = """
        mirror_defaults = { resync = true, flush_interval = { seconds = 5 }, feed = "changes" }
        mirrors.small = { resync = false, mappings = [{ source = "a", destination = "b" }] }
        mirrors.large = { feed = "more", mappings = [] }
    """
    config = read_project(project(settings))
    small, large = config.mirrors
    assert (small.resync, large.resync, large.flush_interval) == (
        False,
        True,
        timedelta(seconds=5),
    )
    assert small.mappings[0].source_table == "public.a"
    assert config.feeds == {"small": "changes", "large": "more"}


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ("[modles]", "modles"),
        ("[models.absent]", "no statement"),
        ("models.m.colour = 1", "colour"),
        ("models.m.unique_key = 'id'", "unique_key"),
        ("mirrors.app.mappings = [{ source = 'a' }]", "destination"),
        ("destinations.t.id = 'Int65'", "Int65"),
        (
            "mirrors.app = { mappings = [], publication = 'absent' }",
            "publication absent",
        ),
        ("sources.app.t.stored_as = 'x'", "columns"),
        ("not toml", "cannot read"),
    ],
)
def test_invalid_project_file_raises_descriptive_error(project, settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        read_project(project(settings, {"models/m.sql": "SELECT 1"}))


def test_cli_runs_seeds_models_and_tests(project, quayside, warehouse):
    files = {
        "seeds/statuses/all.csv": "status,label\ndone,paid\nmissed,lost\n",
        "models/chosen.sql": "SELECT * FROM statuses WHERE label = :label;\n",
        "tests/nothing_lost.sql": "SELECT * FROM chosen WHERE label <> :label",
        "models/days.sql": "SELECT date_id(:batch_start) AS first_day",
    }
    project_dir = project(PROJECT_TOML, files)
    assert quayside(project_dir, "build")[0] == 0
    assert_rows(warehouse.read("days").select("first_day"), [(20240101,), (20240201,)])
    exit_code, output = quayside(
        project_dir, "run", "--exclude", "days", "--var", "label=lost"
    )
    assert exit_code == 0 and "chosen: success" in output and "days" not in output
    exit_code, output = quayside(project_dir, "test", "--store-failures")
    assert exit_code == 1 and "did not pass: known_label, nothing_lost" in output
    assert_rows(warehouse.read("failures_known_label"), [("missed", "lost")])
    assert "missed" in quayside(project_dir, "query", "SELECT * FROM chosen")[1]
    assert '"label" = "String"' in quayside(project_dir, "describe", "chosen")[1]
    assert_rows(warehouse.read("chosen"), [("done", "paid")])
    assert quayside(project_dir, "query", "SELECT * FROM nowhere")[0] == 1


def test_cli_mirror_lifecycle(spark, quayside, warehouse, tmp_path):
    assert "app: missing" in quayside(BOOKINGS_PROJECT_DIR, "status")[1]
    for command in (["refresh"], ["replicate"]):
        assert quayside(BOOKINGS_PROJECT_DIR, *command)[0] == 0
    replicated_rows = collect_sorted_rows(
        warehouse.read("accounts_current").drop("_synced_at")
    )
    for command in (["compact", "--full"], ["resync", "app"]):
        assert quayside(BOOKINGS_PROJECT_DIR, *command)[0] == 0
        assert_rows(
            warehouse.read("accounts_current").drop("_synced_at"), replicated_rows
        )
    assert "app: installed" in quayside(BOOKINGS_PROJECT_DIR, "status")[1]
    assert quayside(BOOKINGS_PROJECT_DIR, "freshness")[0] == 1
    export_args = ["--export", str(tmp_path / "export"), "--format", "json"]
    assert (
        quayside(
            BOOKINGS_PROJECT_DIR,
            "query",
            "SELECT * FROM accounts_current",
            *export_args
        )[0]
        == 0
    )
    exported_df = spark.read.json(str(tmp_path / "export"))
    assert exported_df.count() == len(replicated_rows)
    assert "password" not in exported_df.columns
    assert quayside(BOOKINGS_PROJECT_DIR, "uninstall", "other")[0] == 1
    assert quayside(BOOKINGS_PROJECT_DIR, "uninstall", "app")[0] == 0
    assert warehouse.names() == ["audit_runs", "replica_profiles"]


def test_drift_is_repaired_only_when_requested(spark, quayside, warehouse, sample_dir):
    assert quayside(BOOKINGS_PROJECT_DIR, "replicate")[0] == 0
    replicated_ids = collect_sorted_rows(
        warehouse.read("accounts_current").select("id")
    )
    exit_code, output = quayside(BOOKINGS_PROJECT_DIR, "drift", "app")
    assert exit_code == 0 and "surplus" in output
    assert_rows(warehouse.read("accounts_current").select("id"), replicated_ids)
    assert (
        quayside(BOOKINGS_PROJECT_DIR, "drift", "app", "--repair-at", str(10**15))[0]
        == 0
    )
    source_ids = collect_sorted_rows(
        read_table(spark, sample_dir, "src_accounts").select("id")
    )
    assert (
        collect_sorted_rows(warehouse.read("accounts_current").select("id"))
        == source_ids
        != replicated_ids
    )


def test_synthetic_data_builds_models_but_cannot_overwrite_installed_mirror(
    quayside, warehouse
):
    for command in (["refresh"], ["synthesize", "--rows", "50"], ["run"], ["test"]):
        assert quayside(BOOKINGS_PROJECT_DIR, *command)[0] == 0
    assert warehouse.read("dim_accounts").count() == 50
    assert "already installed" in quayside(BOOKINGS_PROJECT_DIR, "synthesize")[1]
