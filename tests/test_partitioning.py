"""Large feeds stay partitioned by match, so the rows of one task don't grow with the feed."""

import re

import pytest

from matchframe.plans import facts, models
from matchframe.session import settings
from matchframe.sources.schemas import BALL_BY_BALL_SCHEMA, DISMISSALS_SCHEMA, MATCH_SUMMARY_SCHEMA


@pytest.mark.parametrize("report, of_other_rows", [
    (lambda balls, matches, dismissals: facts.ball_facts(balls, matches, dismissals), 1),  # the dismissals' own
    (lambda balls, matches, _: models.innings_states(balls, matches), 0)])
def test_balls_are_shuffled_by_match_only(spark, capsys, report, of_other_rows):
    tables = [spark.createDataFrame([], schema)
              for schema in (BALL_BY_BALL_SCHEMA, MATCH_SUMMARY_SCHEMA, DISMISSALS_SCHEMA)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as for tables too large to send
        report(*tables).explain()
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert shuffles and sum("innings_id" in keys for keys in shuffles) == of_other_rows
