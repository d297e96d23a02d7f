"""How the readings of a large table are shared out among tasks."""

from __future__ import annotations

import pytest

from countflow.operators import reconcile

READINGS = [(k % 7, f"Site {k % 7}", f"2020-01-{k // 240 + 1:02d}T{k // 10 % 24:02d}:00:00", k, 0, "a.csv") for k in range(6000)]


@pytest.mark.parametrize("step", [reconcile.reconcile_directions, reconcile.dealt_by_group])
def test_a_task_holds_a_bounded_part_of_the_readings(spark, monkeypatch, step):
    monkeypatch.setattr(reconcile, "READINGS_PER_TASK", 100)
    raw = spark.createDataFrame(READINGS, "site_id long, site_name string, record_time string, count_incoming long, count_outgoing long, source_file string")
    sizes = step(raw).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 60 and max(sizes) < 400
