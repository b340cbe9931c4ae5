"""The tree report's command line, and rejected records of the integer matrix."""

from __future__ import annotations

import logging
import os

from tallyfold.__main__ import main
from tallyfold.plans import clinical


def test_command_line_prints_every_node(spark, data_dir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    main([root, "--depth", "1"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == clinical.clinical_tree_report(spark, root, 1).count() and lines[0].startswith("root: ")


def test_rejected_records_are_counted(spark, data_dir, caplog):
    root = os.path.join(data_dir, "sf0.001")
    with caplog.at_level(logging.WARNING):
        kept = clinical.clinical_integer_matrix(spark, root).count()
    assert caplog.records[-1].args[0] == clinical.records(spark, root).count() - kept
