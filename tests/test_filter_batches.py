"""The filter takes many series at once."""

from stridewise.plans.gait import GaitData
from tests import gait_fixture as fx


def test_series_are_not_sent_one_by_one(spark, tmp_path, capsys):
    fx.write_tables(spark, str(tmp_path), *fx.build_tables())
    GaitData(spark, str(tmp_path)).filtered.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "FlatMapGroups" not in plan
