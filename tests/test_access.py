"""Test the login rule options and the CLI that exposes them."""

import pytest

from tests import awkward_rows
from tillgate import cli

# Attempt IDs in the edge-case data, named after the case each one covers.
FACE_AT_55 = 4
FACE_AT_549 = 5
NO_VOICE = 11
VOICE_AT_55 = 14
VOICE_AT_549 = 15


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return awkward_rows.write_tables(tmp_path_factory.mktemp("awkward"))


def test_cli_returns_nonzero_exit_code_on_validation_failure(spark, awkward, capsys):
    assert cli.main(["validate_merge", "--input", awkward, "--strict"]) == 1
    assert "valid_profile_id" in capsys.readouterr().err


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()

    assert all(name in help_text for name in cli.discover_jobs())
