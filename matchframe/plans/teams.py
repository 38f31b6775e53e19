"""Team and league reports from the match table.

Most reports start from :func:`team_rows`, which splits each match into one row per side
without a shuffle. Orderings inside a team's history use prefix sums over yearly chunks
(see :func:`_running_counts`), so no single task ever holds a whole team's history.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.cricket import first_innings_runs, overs_to_balls
from matchframe.functions.parsing import utc_date, utc_timestamp
from matchframe.operators.ranking import rank_desc
from matchframe.operators.summaries import win_rate
from matchframe.sources import tables

BAT_FIRST = "BAT FIRST"
BOWL_FIRST = "BOWL FIRST"
PLAYOFF_PLACES = 4
FORM_WINDOW = 5


def team_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side with a known team: result and runs and balls for
    and against. ``won`` is NULL when the match has no winner."""
    sides = []
    for own, other in (("home", "away"), ("away", "home")):
        sides.append(F.struct(
            F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
            F.lit(own == "home").alias("is_home"),
            F.col(f"{own}_runs").alias("runs_for"),
            overs_to_balls(f"{own}_overs").alias("balls_for"),
            F.col(f"{other}_runs").alias("runs_against"),
            overs_to_balls(f"{other}_overs").alias("balls_against")))
    rows = matches.select(F.col("id").alias("match_id"), "season", "league", "stage",
                          utc_timestamp("start_date").alias("start_date"), "winner",
                          F.inline(F.array(*sides)))
    rows = rows.where(F.col("team").isNotNull())
    won = F.when(F.col("winner").isNotNull(), F.col("team") == F.col("winner"))
    return rows.select("match_id", "season", "league", "stage", "start_date", "team",
                       "opponent", "is_home", won.alias("won"), "runs_for", "balls_for",
                       "runs_against", "balls_against")


def _rate(runs: Column, balls: Column) -> Column:
    """Runs per six balls; NULL when no ball was bowled."""
    return F.when(balls != 0, F.lit(6.0) * runs / balls)


def _league_totals(league: DataFrame, *keys: str) -> DataFrame:
    """Results, runs and balls summed per ``keys`` and team."""
    complete = (F.col("runs_for").isNotNull() & F.col("balls_for").isNotNull()
                & F.col("runs_against").isNotNull() & F.col("balls_against").isNotNull())
    return league.groupBy(*keys, "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("won")).alias("won"),
        F.count_if(~F.col("won")).alias("lost"),
        F.count_if(F.col("won").isNull()).alias("no_result"),
        F.sum(F.when(complete, F.col("runs_for"))).alias("__rf"),
        F.sum(F.when(complete, F.col("balls_for"))).alias("__bf"),
        F.sum(F.when(complete, F.col("runs_against"))).alias("__ra"),
        F.sum(F.when(complete, F.col("balls_against"))).alias("__ba"))


def _placed(totals: DataFrame, *keys: str) -> DataFrame:
    """Points, run rates and position of every team within its table; ``keys`` name the table."""
    table = totals.withColumns({
        "points": F.lit(2) * F.col("won") + F.col("no_result"),
        "run_rate_for": _rate(F.col("__rf"), F.col("__bf")),
        "run_rate_against": _rate(F.col("__ra"), F.col("__ba"))})
    table = table.withColumn("net_run_rate", F.col("run_rate_for") - F.col("run_rate_against"))
    # A league season holds at most ten teams, so this window is small by construction.
    order = Window.partitionBy(*keys).orderBy(
        F.col("points").desc(), F.col("net_run_rate").desc_nulls_last(), F.col("team").asc())
    return table.select(*keys, "team", "played", "won", "lost", "no_result",
                        "points", "run_rate_for", "run_rate_against", "net_run_rate",
                        F.row_number().over(order).cast("int").alias("position"))


def standings(rows: DataFrame) -> DataFrame:
    """League table per league, season and team from the league-stage team rows."""
    season = ["league", "season"]
    return _placed(_league_totals(rows.where(F.col("stage") == "league"), *season), *season)


def daily_tables(rows: DataFrame) -> DataFrame:
    """The whole league table after every match day of a league season.

    A team's totals up to one of its match days hold until its next one, so they are repeated for
    the season's match days in between. A season has some dozens of match days.
    """
    day = ["league", "season", "match_date"]
    daily = _league_totals(rows.where(F.col("stage") == "league")
                           .withColumn("match_date", utc_date("start_date"))
                           .where(F.col("match_date").isNotNull()), *day)
    season = Window.partitionBy("league", "season")
    team = Window.partitionBy("league", "season", "team").orderBy("match_date")
    so_far = team.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [c for c in daily.columns if c not in (*day, "team")]
    following = F.lead("match_date").over(team)
    held = daily.select("league", "season", "team", F.col("match_date").alias("since"),
                        following.alias("until"),
                        F.collect_set("match_date").over(season).alias("days"),
                        *[F.sum(c).over(so_far).alias(c) for c in sums])
    days = F.filter("days", lambda d: (d >= F.col("since"))
                    & (F.col("until").isNull() | (d < F.col("until"))))
    return _placed(held.withColumn("match_date", F.explode(days)), *day)


def table_progression(rows: DataFrame) -> DataFrame:
    """Points and position of every team after every match day of a league season."""
    return daily_tables(rows).select("league", "season", "match_date", "team", "played", "won", "points",
                                     "position")


def season_run_rates(rows: DataFrame) -> DataFrame:
    """Runs, balls and run rate of each team and season (all stages)."""
    both = F.col("runs_for").isNotNull() & F.col("balls_for").isNotNull()
    return (rows.where(both).groupBy("team", "season")
            .agg(F.sum("runs_for").alias("runs"), F.sum("balls_for").alias("balls"))
            .where(F.col("balls") != 0)
            .withColumn("rate", _rate(F.col("runs"), F.col("balls"))))


def run_rate_consistency(rows: DataFrame) -> DataFrame:
    """Mean, minimum and sample deviation of each team's season run rates (all stages)."""
    return season_run_rates(rows).groupBy("team").agg(F.avg("rate").alias("mean_run_rate"),
                                       F.min("rate").alias("min_run_rate"),
                                       F.stddev_samp("rate").alias("std_run_rate"),
                                       F.count(F.lit(1)).alias("seasons"))


def match_wins(matches: DataFrame) -> DataFrame:
    """Matches won per team over all seasons."""
    return (matches.where(F.col("winner").isNotNull()).groupBy(F.col("winner").alias("team"))
            .agg(F.count(F.lit(1)).alias("wins")))


def toss_outcomes(matches: DataFrame) -> DataFrame:
    """Matches, wins and win rate per toss winner and its decision."""
    rows = matches.where(F.col("toss_won").isNotNull() & F.col("decision").isNotNull())
    agg = rows.groupBy("toss_won", "decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("toss_won")).alias("wins"),
        F.count("winner").alias("decided"))
    return agg.withColumn("win_rate", win_rate(F.col("wins"), F.col("decided")))


def home_advantage(rows: DataFrame) -> DataFrame:
    """Home and away win rates per team and their gap (all stages)."""
    won = F.col("won").cast("double")
    agg = rows.groupBy("team").agg(
        F.count_if(F.col("is_home")).alias("home_matches"),
        F.count_if(~F.col("is_home")).alias("away_matches"),
        F.avg(F.when(F.col("is_home"), won)).alias("home_win_rate"),
        F.avg(F.when(~F.col("is_home"), won)).alias("away_win_rate"))
    return agg.withColumn("gap", F.col("home_win_rate") - F.col("away_win_rate"))


def _running_counts(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """For every team row, the sums of ``measures`` over the team's strictly earlier rows in
    (start_date, match_id) order, plus ``__index`` (number of earlier rows).

    Rows are chunked by team and UTC year of the start. Running sums inside a chunk use a
    window over that chunk only; the chunk totals are prefix-summed in a window over one
    row per team and year, then added back with an equi-join.
    """
    measures = {"__index": F.lit(1), **measures}
    chunk = F.coalesce(F.year(utc_date("start_date")), F.lit(-1))
    keyed = rows.withColumn("__chunk", chunk)
    inside = (Window.partitionBy("team", "__chunk").orderBy("start_date", "match_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    within = keyed.withColumns({f"{name}_in": F.coalesce(F.sum(expr).over(inside), F.lit(0))
                                for name, expr in measures.items()})
    totals = keyed.groupBy("team", "__chunk").agg(
        *[F.sum(expr).alias(f"{name}_chunk") for name, expr in measures.items()])
    before = Window.partitionBy("team").orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("team", "__chunk", *[
        F.coalesce(F.sum(f"{name}_chunk").over(before), F.lit(0)).alias(f"{name}_off")
        for name in measures])
    joined = within.join(offsets, ["team", "__chunk"])
    return joined.withColumns({name: (F.col(f"{name}_in") + F.col(f"{name}_off")).cast("bigint")
                               for name in measures})


def prior_win_probability(rows: DataFrame) -> DataFrame:
    """Before each team row: earlier wins, earlier decided matches and the smoothed win
    probability (wins + 1) / (decided + 2)."""
    counted = _running_counts(rows, {
        "prior_wins": F.when(F.col("won"), 1).otherwise(0),
        "prior_decided": F.when(F.col("won").isNotNull(), 1).otherwise(0)})
    return counted.select("match_id", "team", "prior_wins", "prior_decided",
                          ((F.col("prior_wins") + 1) / (F.col("prior_decided") + 2))
                          .alias("win_probability"))


def recent_form(rows: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Wins and no-results among each team row's previous ``window`` rows.

    Each row gets its index in the team's history from :func:`_running_counts`, is sent to
    the ``window`` rows that follow it, and is counted there: an equi-join on (team, index)
    with ``window`` copies per row, whatever the size of one team's history.
    """
    indexed = _running_counts(rows, {}).select("match_id", "team", "__index", "won")
    sent = indexed.select(
        "team", "won",
        F.explode(F.sequence(F.col("__index") + 1, F.col("__index") + window)).alias("__to"))
    counts = sent.groupBy("team", F.col("__to").alias("__index")).agg(
        F.count(F.lit(1)).alias("previous_matches"),
        F.count_if(F.col("won")).alias("previous_wins"),
        F.count_if(F.col("won").isNull()).alias("previous_no_result"))
    out = indexed.join(counts, ["team", "__index"], "left")
    return out.select("match_id", "team",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                        for c in ("previous_matches", "previous_wins", "previous_no_result")])


def season_win_rates(rows: DataFrame) -> DataFrame:
    """Win rate per league, season and team (all stages) with its rank in the season."""
    agg = rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.count("won").alias("decided"),
        F.count_if(F.col("won")).alias("wins"))
    agg = agg.withColumn("win_rate", win_rate(F.col("wins"), F.col("decided")))
    return rank_desc(agg, ["league", "season"], "win_rate").select(
        "league", "season", "team", "matches", "decided", "wins", "win_rate", "rank")


def batting_bowling_strength(table: DataFrame) -> DataFrame:
    """League-stage run rates scored and conceded, ranked within each league season."""
    ranked = rank_desc(table, ["league", "season"], "run_rate_for", "batting_rank")
    ranked = rank_desc(ranked, ["league", "season"], "run_rate_against", "bowling_rank",
                       ascending=True)
    return ranked.select("league", "season", "team", "run_rate_for", "run_rate_against",
                         "batting_rank", "bowling_rank")


def playoff_runs(table: DataFrame, places: int = PLAYOFF_PLACES) -> DataFrame:
    """Seasons, top finishes and the longest run of consecutive top-``places`` seasons per
    league and team (gaps and islands over at most one row per season)."""
    top = table.where(F.col("position") <= places)
    order = Window.partitionBy("league", "team").orderBy("season")
    islands = (top.withColumn("__island", F.col("season") - F.row_number().over(order))
               .groupBy("league", "team", "__island").agg(F.count(F.lit(1)).alias("__len"))
               .groupBy("league", "team").agg(F.max("__len").alias("__longest")))
    counts = table.groupBy("league", "team").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.count_if(F.col("position") <= places).alias("top_finishes"))
    out = counts.join(islands, ["league", "team"], "left")
    return out.select("league", "team", "seasons", "top_finishes",
                      F.coalesce(F.col("__longest"), F.lit(0)).cast("int").alias("longest_run"))


def title_rates(table: DataFrame, matches: DataFrame) -> DataFrame:
    """Per league position, the share of league seasons (with a decided final) in which the
    team at that position won the final."""
    finals = (matches.where((F.col("stage") == "final") & F.col("winner").isNotNull())
              .select("league", "season", F.col("winner").alias("__champion")).distinct())
    seasons = finals.select("league", "season").distinct()
    counted = table.join(seasons, ["league", "season"])
    flagged = counted.join(finals, (counted["league"] == finals["league"])
                           & (counted["season"] == finals["season"])
                           & (counted["team"] == finals["__champion"]), "left")
    agg = flagged.groupBy("position").agg(
        F.count_distinct(counted["league"], counted["season"]).alias("seasons"),
        F.count("__champion").alias("titles"))
    return agg.withColumn("title_rate", F.col("titles") / F.col("seasons"))


def win_percentage(table: DataFrame) -> DataFrame:
    """All-time share of decided league-stage matches won, in percent."""
    agg = table.groupBy("team").agg(F.sum("won").cast("bigint").alias("won"),
                                    F.sum("lost").cast("bigint").alias("lost"))
    decided = F.col("won") + F.col("lost")
    return agg.withColumn("win_percentage",
                          F.when(decided > 0, F.lit(100.0) * F.col("won") / decided))


def _side_won(decision: str) -> Column:
    """Whether the side won that batted first (BAT FIRST) or second (BOWL FIRST).

    It is the toss winner if it chose so, else the other team, whose code may be missing.
    """
    return (F.col("winner") == F.col("toss_won")) == (F.col("decision") == decision)


def venue_profile(matches: DataFrame) -> DataFrame:
    """Matches, mean first-innings runs and the batting-first win rate per ground."""
    rows = matches.where(F.col("venue_name").isNotNull()).withColumn(
        "venue", F.trim("venue_name"))
    decided = F.col("winner").isNotNull() & F.col("decision").isNotNull()
    bat_first_won = F.coalesce(_side_won(BAT_FIRST), F.lit(False))
    return rows.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(first_innings_runs("first_inning_score")).alias("mean_first_innings_runs"),
        F.avg(F.when(decided, bat_first_won.cast("double"))).alias("bat_first_win_rate"))


def chase_outcomes(matches: DataFrame, band: int = 20) -> DataFrame:
    """Chases and their success rate per band of ``band`` runs of target."""
    rows = matches.where(F.col("first_inning_score").isNotNull()
                         & F.col("second_inning_score").isNotNull()
                         & F.col("winner").isNotNull() & F.col("decision").isNotNull())
    target = first_innings_runs("first_inning_score") + 1
    rows = rows.withColumn("band_start", (F.floor(target / band) * band).cast("int"))
    success = F.coalesce(_side_won(BOWL_FIRST), F.lit(False))
    agg = rows.where(F.col("band_start").isNotNull()).groupBy("band_start").agg(
        F.count(F.lit(1)).alias("chases"), F.count_if(success).alias("successful"))
    return agg.withColumn("success_rate", F.col("successful") / F.col("chases"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Meetings, wins of each side and no-results per unordered pair of teams."""
    rows = matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    rows = rows.withColumns({"team_a": F.least("home_team", "away_team"),
                             "team_b": F.greatest("home_team", "away_team")})
    return rows.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("team_a_wins"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("team_b_wins"),
        F.count_if(F.col("winner").isNull()).alias("no_result"))


def captain_records(matches: DataFrame) -> DataFrame:
    """Matches, decided matches, wins and win rate per captain and team."""
    rows = matches.select("winner", F.inline(F.array(
        F.struct(F.col("home_captain").alias("captain"), F.col("home_team").alias("team")),
        F.struct(F.col("away_captain").alias("captain"), F.col("away_team").alias("team")))))
    rows = rows.where(F.col("captain").isNotNull() & F.col("team").isNotNull())
    agg = rows.groupBy("captain", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.count("winner").alias("decided"),
        F.count_if(F.col("team") == F.col("winner")).alias("wins"))
    return agg.withColumn("win_rate", win_rate(F.col("wins"), F.col("decided")))


def toss_choice(matches: DataFrame, reach: int = 1) -> DataFrame:
    """Whether batting first helps the toss winner, told from similar matches only.

    A match's edge is how many more of its last matches the toss winner had won than the other side.
    Each match whose toss winner batted is compared with those of the same league and ground whose toss
    winner bowled and whose edge differs by at most `reach`; it weighs the same however many those are.

    Matches are counted per ground and edge before they meet, so no pair of matches is ever formed.
    """
    form = recent_form(team_rows(matches)).select("match_id", "team", "previous_wins")
    home, away = F.col("home_team"), F.col("away_team")
    decided = matches.where(home.isNotNull() & away.isNotNull() & F.col("winner").isNotNull()
                            & F.col("decision").isNotNull() & F.col("toss_won").isin(home, away))
    sides = decided.select(
        F.col("id").alias("match_id"), "league", F.trim("venue_name").alias("ground"), "decision",
        (F.col("winner") == F.col("toss_won")).alias("won"), "toss_won",
        F.explode(F.array(home, away)).alias("team"))
    toss = F.when(F.col("team") == F.col("toss_won"), 1).otherwise(-1)
    counts = (sides.join(form, ["match_id", "team"])
              .groupBy("match_id", "league", "ground", "decision", "won")
              .agg(F.sum(toss * F.col("previous_wins")).alias("edge"))
              .groupBy("league", "ground", "decision", "edge")
              .agg(F.count("*").alias("n"), F.count_if("won").alias("wins")))
    batted = counts.where(F.col("decision") == BAT_FIRST).drop("decision")
    near = (counts.where(F.col("decision") == BOWL_FIRST)
            .withColumn("edge", F.explode(F.sequence(F.col("edge") - reach, F.col("edge") + reach)))
            .groupBy("league", "ground", "edge")
            .agg((F.sum("wins") / F.sum("n")).alias("partner_rate")))
    totals = batted.join(near, ["league", "ground", "edge"]).groupBy("league").agg(
        F.sum("n").alias("matches"), (F.sum("wins") / F.sum("n")).alias("bat_first_win_rate"),
        (F.sum(F.col("n") * F.col("partner_rate")) / F.sum("n")).alias("bowl_first_win_rate"))
    return totals.withColumn("effect", F.col("bat_first_win_rate") - F.col("bowl_first_win_rate"))


def cheapest_split(values: list[float], price: float) -> list[int]:
    """First places of the stretches whose spread around their means, plus `price` each, is least.

    Of equally cheap splits the one with fewer stretches wins, then the one with the earliest breaks.
    """
    sums, squares = [0.0], [0.0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, len(values) + 1):
        options = []
        for start in range(end):
            cost, count, starts = best[start]
            total = sums[end] - sums[start]
            spread = squares[end] - squares[start] - total * total / (end - start)
            # Rounded, so that equal splits summed in another order stay equal.
            options.append((round(cost + max(spread, 0.0) + price, 9), count + 1, [*starts, start]))
        best.append(min(options))
    return best[-1][2]


def scoring_eras(rows: DataFrame, price: float = 0.2) -> DataFrame:
    """Each team's history as eras of steady run rates, cut where that pays the `price` of an era.

    A task holds one team's season rates, one number per year.
    """
    rates = season_run_rates(rows).select("team", "season", "rate")

    def split(seasons: pd.DataFrame) -> pd.DataFrame:
        seasons = seasons.sort_values("season", ignore_index=True)
        era = pd.Series(0, seasons.index)
        era[cheapest_split(seasons["rate"].tolist(), price)] = 1
        eras = seasons.assign(era=era.cumsum()).groupby(["team", "era"], as_index=False).agg(
            first_season=("season", "min"), last_season=("season", "max"), seasons=("season", "size"),
            mean_run_rate=("rate", "mean"))
        return eras.assign(change=eras["mean_run_rate"].diff())

    return rates.groupBy("team").applyInPandas(
        split, "team string, era int, first_season int, last_season int, seasons long, "
               "mean_run_rate double, change double").replace(float("nan"), None, ["change"])


# Jobs over a data set folder.

def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_rows(tables.matches(spark, base_dir))


def _table(spark: SparkSession, base_dir: str) -> DataFrame:
    return standings(_rows(spark, base_dir))


def team_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rows(spark, base_dir)


def league_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir)


def team_run_rate_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_rate_consistency(_rows(spark, base_dir))


def most_match_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_wins(tables.matches(spark, base_dir))


def toss_decision_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return toss_outcomes(tables.matches(spark, base_dir))


def home_advantage_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return home_advantage(_rows(spark, base_dir))


def prior_win_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return prior_win_probability(_rows(spark, base_dir))


def team_recent_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_form(_rows(spark, base_dir))


def season_team_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_win_rates(_rows(spark, base_dir))


def team_batting_bowling_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    return batting_bowling_strength(_table(spark, base_dir))


def playoff_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return playoff_runs(_table(spark, base_dir))


def title_rate_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_rates(_table(spark, base_dir), tables.matches(spark, base_dir))


def team_win_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    return win_percentage(_table(spark, base_dir))


def venue_scoring_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return venue_profile(tables.matches(spark, base_dir))


def chase_outcomes_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return chase_outcomes(tables.matches(spark, base_dir))


def head_to_head_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return head_to_head(tables.matches(spark, base_dir))


def captain_records_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return captain_records(tables.matches(spark, base_dir))


def league_table_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_progression(team_rows(tables.matches(spark, base_dir)))


def toss_choice_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return toss_choice(tables.matches(spark, base_dir))


def team_scoring_eras(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring_eras(_rows(spark, base_dir))
