"""Tests for the SQL workspace."""

import pytest
from pyspark.errors import AnalysisException

from plotscout.operators.selection import Selection
from plotscout.plans.workspace import (
    Workspace,
    query_workspace,
    score_workspace,
    sql_site_workspace,
)
from plotscout.rules import SitingRules
from tests import tables
from tests.checks import assert_same_rows, inject_task_failure
from tests.plain_model import sort_by_score, group_by

SCHEMA_NAMES = {"schema": "town_layers", "results_schema": "town_results"}
SCORES_QUERY = "SELECT gid, puntuacion_final FROM town_results.resultado_predios"


@pytest.mark.job(run=sql_site_workspace)
def test_default_query_aggregates_by_town_and_land_use(result, world):
    def get_group_key(parcel):
        return parcel.town_id, parcel.land_use and parcel.land_use.strip(" ").lower()

    sites_by_key = group_by(world.run.sites, get_group_key)
    expected = []
    for key, parcels in group_by(world.table("parcels"), get_group_key).items():
        ranked_sites = [
            (s.gid, s.score, s.appraisal) for s in sort_by_score(sites_by_key[key])
        ] + [(None,) * 3]
        expected.append((*key, len(parcels), len(sites_by_key[key]), *ranked_sites[0]))
    assert_same_rows(result, expected)


def test_binds_placeholders_and_preserves_other_braces(spark, tmp_path):
    workspace = Workspace.at(spark, str(tmp_path / "out"), "a", "b")
    template = (
        "{schema}.{tabla_farmacias} `{schema_resultados}` '[0-9]{2,3}x{4}' '{{schema}}'"
    )
    assert workspace.bind(template) == "a.servicios `b` '[0-9]{2,3}x{4}' '{schema}'"
    with pytest.raises(ValueError, match="Unbound placeholder tabla_calles"):
        sql_site_workspace(
            spark, "nowhere", str(tmp_path / "out"), "TABLE {tabla_calles}"
        )
    assert not (tmp_path / "out").exists()


def test_tables_resolve_by_name_are_fully_overwritten_and_survive_failures(
    spark, source, town, tmp_path, monkeypatch
):
    workspace_dir = str(tmp_path)
    count_query = "SELECT count(*) FROM {schema}.{tabla_predios}"
    Workspace.at(spark, workspace_dir, **SCHEMA_NAMES).load(source)
    null_geometry_df = spark.table("town_layers.predios").where("geometry IS NULL")
    assert null_geometry_df.count() and {*tables.CONFLICTING_COLUMNS} < {
        *null_geometry_df.columns
    }
    assert sql_site_workspace(
        spark, town, workspace_dir, count_query, **SCHEMA_NAMES
    ).collect() == [(11,)]
    assert sorted(spark.sql(SCORES_QUERY).collect()) == tables.SAMPLE_TOWN_SCORES

    no_match_rules = SitingRules(keyword="nowhere")
    original_result = Selection.result
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="made to fail"
    ):
        patcher.setattr(
            Selection,
            "result",
            lambda selection: inject_task_failure(original_result(selection)),
        )
        score_workspace(spark, workspace_dir, **SCHEMA_NAMES)
    assert sorted(spark.sql(SCORES_QUERY).collect()) == tables.SAMPLE_TOWN_SCORES
    for output_dir in (workspace_dir, None):
        with pytest.raises(AnalysisException):
            sql_site_workspace(
                spark,
                town,
                output_dir,
                "SELECT no_such_column",
                rules=no_match_rules,
                **SCHEMA_NAMES,
            )
        assert sorted(spark.sql(SCORES_QUERY).collect()) == tables.SAMPLE_TOWN_SCORES

    spark.sql("DROP TABLE town_layers.predios")  # Simulate a new session
    script = f"BEGIN CREATE TEMPORARY VIEW lots (n) AS {count_query}; SELECT n + 1 FROM lots; END"
    assert query_workspace(spark, workspace_dir, script, **SCHEMA_NAMES).collect() == [
        (12,)
    ]
    Workspace.at(spark, workspace_dir, **SCHEMA_NAMES).score_and_ask(
        count_query, no_match_rules
    )
    assert spark.sql(SCORES_QUERY).isEmpty()
