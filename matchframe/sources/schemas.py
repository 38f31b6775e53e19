"""Declared schemas of the three raw feeds and the maps used to type and rename them."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DataType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


_TYPES: dict[str, DataType] = {
    "int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "float": FloatType(),
    "string": StringType(), "boolean": BooleanType(),
}

# One row per match, as delivered.
MATCH_SUMMARY_SCHEMA = _schema(
    "id bigint, season int, name string, short_name string, description string, league string,"
    " stage string, home_team string, away_team string, toss_won string, decision string,"
    " first_inning_score string, second_inning_score string, winner string, result string,"
    " start_date string, end_date string, venue_name string, home_captain string,"
    " away_captain string, pom string, points string, home_overs double, home_runs int,"
    " home_wickets int, home_boundaries int, away_overs double, away_runs int, away_wickets int,"
    " away_boundaries int, umpire1 string, umpire2 string, tv_umpire string, referee string,"
    " reserve_umpire string, highlights string, home_key_bowler string, away_key_bowler string")

# One row per ball, as delivered: season, flags, overs and wicket fields still text.
BALL_BY_BALL_SCHEMA = _schema(
    "comment_id int, season string, match_id bigint, match_name string, home_team string,"
    " away_team string, batting_team string, innings_id int, over int, ball int, runs int,"
    " isBoundary string, isWide string, isNoball string, batsman1_id bigint,"
    " batsman1_name string, batsman1_runs int, batsman1_balls int, bowler1_id bigint,"
    " bowler1_name string, bowler1_overs string, bowler1_maidens int, bowler1_runs int,"
    " bowler1_wkts int, batsman2_id bigint, batsman2_name string, batsman2_runs int,"
    " batsman2_balls int, bowler2_id bigint, bowler2_name string, bowler2_overs string,"
    " bowler2_maidens int, bowler2_runs int, bowler2_wkts int, wicket_id string,"
    " wkt_batsman_name string, wkt_batsman_runs string, wkt_batsman_balls string,"
    " isRetiredHurt string, commentary string")

# One row per bowler per innings.
BOWLING_SCORECARD_SCHEMA = _schema(
    "season int, match_id bigint, match_name string, innings_id int, bowling_team string,"
    " bowler_id bigint, name string, full_name string, overs double, maidens int, conceded int,"
    " wickets int, economy double, dots int, fours_conceded int, sixes_conceded int, wides int,"
    " noballs int")

# One row per wicket: how it fell.
DISMISSALS_SCHEMA = _schema(
    "match_id bigint, innings_id int, comment_id int, batter_id bigint, kind string,"
    " fielder_id bigint")

# The thirty typed columns of the ball feed and the type each one gets.
DELIVERY_TYPES: dict[str, str] = {
    "comment_id": "int", "season": "int", "match_id": "bigint", "innings_id": "int",
    "over": "int", "ball": "int", "runs": "int", "isBoundary": "boolean", "isWide": "boolean",
    "isNoball": "boolean", "batsman1_id": "bigint", "batsman1_runs": "int",
    "batsman1_balls": "int", "bowler1_id": "bigint", "bowler1_overs": "float",
    "bowler1_maidens": "int", "bowler1_runs": "int", "bowler1_wkts": "int",
    "batsman2_id": "bigint", "batsman2_runs": "int", "batsman2_balls": "int",
    "bowler2_id": "bigint", "bowler2_overs": "float", "bowler2_maidens": "int",
    "bowler2_runs": "int", "bowler2_wkts": "int", "wicket_id": "double",
    "wkt_batsman_runs": "float", "wkt_batsman_balls": "float", "isRetiredHurt": "boolean",
}

# Renames applied to the cleaned match table (old name -> new name).
MATCH_RENAMES: dict[str, str] = {
    "name": "match_name",
    "short_name": "match_short_name",
    "decision": "toss_decision",
    "home_overs": "home_team_overs",
    "home_runs": "home_team_runs",
    "home_wickets": "home_team_wickets_lost",
    "home_boundaries": "home_team_boundaries",
    "away_overs": "away_team_overs",
    "away_runs": "away_team_runs",
    "away_wickets": "away_team_wickets_lost",
    "away_boundaries": "away_team_boundaries",
    "pom": "player_of_match",
}

# Key of one ball in the feed; rows equal in it are copies of one ball.
BALL_KEY = ["match_id", "innings_id", "comment_id"]
INNINGS_KEY = ["match_id", "innings_id"]
# Key of one scorecard row; rows equal in it are copies.
SCORECARD_KEY = ["match_id", "innings_id", "bowler_id"]
