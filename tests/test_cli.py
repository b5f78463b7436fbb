"""Tests for CLI arguments, output and exit codes."""

import json

import pytest

from lotline.cli import main
from lotline.jobs import JOBS
from lotline.streaming.shipments import read_shipment_states
from tests.comparing import values
from tests.samples import write_stream_input, make_order_line_rows, shipment


def test_every_job_supports_help(capsys):
    for argv in (["--help"], *([job.__name__, "--help"] for job in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main(argv)
    assert "default: 90" in capsys.readouterr().out


def test_streaming_command_processes_available_input_and_exits(spark, tmp_path):
    write_stream_input(tmp_path / "inbox", "first", shipment("O1"))
    assert (
        main(["follow_shipments", str(tmp_path / "inbox"), str(tmp_path / "output")])
        == 0
    )
    assert values(read_shipment_states(spark, str(tmp_path / "output")), "status") == [
        "delivered"
    ]
