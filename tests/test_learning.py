"""Tests for the machine learning jobs."""

import math
import unicodedata

import numpy as np
import pytest

from plotscout.plans import learning
from plotscout.sources.namespace import Namespace
from tests import tables
from tests.checks import assert_same_rows


@pytest.mark.job(run=learning.fit_score_weights)
def test_fitted_weights_equal_least_squares(result, world):
    services, samples = world.layer("services"), []
    for shop in services:
        distances = (
            math.dist(shop.shape.centre, other.shape.centre)
            for other in services
            if other is not shop
        )
        sample = (
            1,
            min([5000, *distances]),
            world.run.pop(shop.shape),
            shop.monthly_sales,
        )
        if None not in sample and math.isfinite(shop.monthly_sales):
            samples.append(sample)
    features = np.array(samples)[:, :3]
    sales = np.array(samples)[:, 3]
    weights, (sse,), *_ = np.linalg.lstsq(features, sales)
    assert result == [
        pytest.approx((len(sales), *weights, 1 - sse / len(sales) / sales.var()))
    ]


def test_weights_are_null_when_the_fit_is_not_unique(spark, tmp_path):
    xs = range(0, 40_000, 10_000)
    source = tables.write_tables(
        tmp_path,
        services=[
            {"gid": x, "monthly_sales": x, "geometry": tables.point(x, 0)} for x in xs
        ],
        blocks=[
            {"gid": x, "total_pers": x, "geometry": tables.box(x, 0, x + 9, 9)}
            for x in xs
        ],
    )
    assert learning.fit_score_weights(spark, source).collect() == [
        (4, None, None, None, None)
    ]


@pytest.mark.job(run=learning.impute_block_population)
def test_imputation_fills_population_for_every_valid_block(result, world):
    assert_same_rows(
        [row[:2] for row in result],
        [(b.gid, b.total_pers) for b in world.layer("blocks")],
    )
    for _, actual, predicted, filled in result:
        assert 0 <= predicted < math.inf
        assert filled == (math.floor(predicted + 0.5) if actual is None else actual)


def test_held_out_population_predictions_beat_median_baseline(
    spark, data_dir, tmp_path
):
    rows = learning.impute_block_population(
        spark, str(data_dir / "sf0.01"), str(tmp_path)
    ).collect()
    actual, predicted = np.array(
        [row[1:3] for row in rows if row.total_pers is not None]
    ).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.5 * np.abs(actual - np.median(actual)).mean()
    )

    imputed_df = (
        Namespace(spark, tmp_path)
        .read("blocks")
        .where("is_estimated")
        .select("gid", "total_pers")
    )
    assert_same_rows(
        imputed_df.collect(),
        [(r.gid, r.filled_pers) for r in rows if r.total_pers is None],
    )


def test_imputation_distinguishes_rare_land_uses(spark, tmp_path):
    land_uses = [f"common {n % 14}" for n in range(280)] + ["tower", "shed"] * 12
    boxes = [tables.box(100 * n, 0, 100 * n + 50, 50) for n in range(len(land_uses))]
    rows = [
        {
            "land_use": land_use,
            "total_pers": 900 if land_use == "tower" else 5,
            "geometry": box,
        }
        for land_use, box in zip(land_uses, boxes)
    ]
    rows = tables.add_row_numbers(rows)
    source = tables.write_tables(tmp_path, parcels=rows, blocks=rows)
    for row in learning.impute_block_population(spark, source).collect():
        assert row.predicted == pytest.approx(row.total_pers, abs=5)


@pytest.mark.job(run=learning.permitted_use_classifier)
def test_every_text_is_classified(result, world):
    zones = [zone for zone in world.table("zones") if zone.uperm]
    assert_same_rows(
        [r[:3] for r in result],
        [(z.gid, "comercio" in z.uperm.lower(), z.allows_shops) for z in zones],
    )
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in result
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.88), ("sf0.1", 0.96)])
def test_classifier_meets_held_out_accuracy_threshold(spark, data_dir, scale, accuracy):
    labelled_df = learning.permitted_use_classifier(spark, str(data_dir / scale)).where(
        "allows_shops IN (0, 1)"
    )
    assert (
        labelled_df.selectExpr("avg(int(predicted = allows_shops))").first()[0]
        >= accuracy
    )


def test_classifier_ignores_case_spacing_and_unicode_form(spark):
    texts = [
        "Se prohíbe comercio, vivienda",
        unicodedata.normalize("NFD", " SE  PROHÍBE COMERCIO ,  VIVIENDA"),
    ]
    ngrams_df = learning.with_char_ngrams(
        spark.createDataFrame([(text,) for text in texts], "uperm string"), "uperm"
    )
    base_ngrams, variant_ngrams = (row.grams for row in ngrams_df.collect())
    assert base_ngrams == variant_ngrams and {"!comerc", "vivien"} <= set(base_ngrams)


@pytest.mark.job(run=learning.site_segments)
def test_segments_are_converged_k_means_clusters(result, world):
    sites = [site for site in world.run.sites if site.pop is not None]
    assert_same_rows(
        [row[:3] for row in result], [(s.gid, s.dist, s.pop) for s in sites]
    )
    points, labels = np.array(sorted(result))[:, 1:3], np.array(
        [row.segment for row in sorted(result)]
    )
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels - 1) >= 0.99
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.4 * (points**2).sum()
