"""Tests that history repair does not shuffle the hourly series."""

import re

from peakwatch.operators.history import repair_history
from tests.support import at, make_input_df, make_series_df


def test_repair_does_not_shuffle_series_when_broadcast_is_disabled(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    incidents = make_input_df(
        spark, "incidents", [(1, "outage", 200, 201, at(200), 1.0, "a", 1.0)]
    )
    repaired_df = repair_history(
        make_series_df(spark, a=range(300), b=range(300)), incidents
    )
    repaired_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        re.search(r"\by#", columns) for columns in shuffle_inputs
    )
    rows = repaired_df.filter("traffic_gbps = 200").collect()
    assert {row.pop: row.repaired_gbps for row in rows} == {"a": 32, "b": 200}
