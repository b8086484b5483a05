"""Tests that event baselines are computed without shuffling individual hourly rows."""

import re

from peakwatch.operators import events
from peakwatch.plans.capacity import event_capacity_plan


def test_baselines_reuse_site_partitioning(spark, awkward_dir, monkeypatch, capsys):
    monkeypatch.setattr(events, "materialize", lambda df: df.explain("formatted") or df)
    event_capacity_plan(spark, awkward_dir)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        re.search(r"\by#", columns) for columns in shuffle_inputs
    )
