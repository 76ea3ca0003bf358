"""Tests for backtesting historical service openings."""

import pytest

from plotscout.functions.sql import BOX
from plotscout.operators.layer import Layer
from plotscout.plans import backtest
from plotscout.plans.backtest import opening_backtest
from tests.checks import assert_same_rows
from tests.plain_model import Features


@pytest.mark.job(run=opening_backtest)
def test_scores_openings_against_point_in_time_competitors(result, world):
    changes = world.changes("service_changes")
    run = world.run
    expected = []
    for opening in Features(change for change in changes if change.op == "open"):
        prior_changes = [
            change for change in changes if change.changed_at < opening.changed_at
        ]
        competitors = Features(
            s for s in world.updated("services", prior_changes) if s.gid != opening.gid
        )
        zones_served = [
            bool(competitors.buffering(z.shape, 500))
            for z in run.permitted.within(opening.shape)
        ]
        outcome = "zone_has_service" if all(zones_served) else "open_zone"
        dist = min(competitors.nearest(opening.shape, 5000)[0], 5000)
        pop = run.pop(opening.shape)
        evaluation = (
            outcome if zones_served else "use_not_permitted",
            dist,
            pop,
            run.score(dist, pop),
        )
        expected.append((opening.change_id, opening.gid, *evaluation))
    assert len({row[2] for row in expected}) == 3
    assert_same_rows(result, expected)


def test_period_bucketing_limits_join_fanout_for_frequently_updated_service(spark):
    history_df = spark.range(12_000).selectExpr(
        "1L AS gid",
        "id * id * 1000 AS at",
        "at AS since",
        "(id + 1) * (id + 1) * 1000 AS until",
        *(f"0D AS {name}" for name in BOX),
    )
    layers = Layer.of(history_df.select("at", *BOX)), Layer.of(history_df.drop("at"))
    openings_df, versions_df = (
        layer.rows for layer in backtest._bucket_by_period(*layers)
    )
    joined_df = openings_df.join(versions_df, ["scale", "period"])
    assert joined_df.where("since < at AND at <= until").count() == 11_999
    assert joined_df.count() < 12_000 * 66
