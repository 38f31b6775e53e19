"""How the live jobs keep what they have seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchframe.sources.schemas import BALL_BY_BALL_SCHEMA
from matchframe.streaming import live


def _balls(spark, numbers: list[int]):
    """Made-up balls of two innings with one batter and bowler each; every third is a four, every
    fifth a wide and every seventh a wicket."""
    rows = [{"match_id": 1, "innings_id": innings, "comment_id": n, "runs": 4 if n % 3 == 0 else 1,
             "isBoundary": str(n % 3 == 0), "isWide": str(n % 5 == 0), "isNoball": "False",
             "wicket_id": "7.0" if n % 7 == 0 else None, "batsman1_id": 10 + innings,
             "batsman1_runs": n, "batsman1_balls": n, "bowler1_id": 20 + innings}
            for innings in (1, 2) for n in numbers]
    rows = [tuple(row.get(name) for name in BALL_BY_BALL_SCHEMA.names) for row in rows]
    return spark.createDataFrame(rows, BALL_BY_BALL_SCHEMA)


@pytest.mark.parametrize("aggregate, expected", [
    (live.innings_scores, (60, 4, 24, 4.0)),
    (live.batting_cards, (30, 30, 10, 0)),
    (live.bowler_figures, (24, 4.0, 60, 4, 0, 6, 0)),
])
def test_copies_count_once_with_one_state_row_per_innings(spark, tmp_path, aggregate, expected):
    landing, shown = f"{tmp_path}/landing", {}

    def show(batch, _):
        shown.update({row[:2]: row for row in map(tuple, batch.collect())})

    for numbers in (range(1, 21), range(11, 31), range(1, 6)):  # the second and third repeat balls
        _balls(spark, list(numbers)).unionAll(_balls(spark, [numbers[0]])).coalesce(1).write.mode(
            "append").parquet(landing)
        stream = aggregate(live.read_ball_stream(spark, landing))
        with live.settings(spark, live.STATE_CONF):
            query = (stream.writeStream.outputMode("update").foreachBatch(show)
                     .option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start())
        query.awaitTermination()
        states = [p["stateOperators"] for p in query.recentProgress if p["numInputRows"]]
        assert [[s["numRowsUpdated"] for s in operators] for operators in states] == [[2]]
    assert len(shown) == 2
    assert {row[-len(expected):] for row in shown.values()} == {expected}


def _numbered(spark, keys: list[tuple]):
    """Made-up balls that have a key and nothing else."""
    rows = spark.createDataFrame(keys, "match_id long, innings_id int, comment_id int")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in BALL_BY_BALL_SCHEMA])


def test_unique_feed_keeps_no_state_of_balls_and_repeats_nothing_after_a_stop(spark, tmp_path):
    landing, table = f"{tmp_path}/landing of balls", f"{tmp_path}/table"
    parts = [[(m, 1, n) for m in (1, 2, None) for n in range(20)],
             [(m, 1, n) for m in (2, 3, None) for n in range(10, 30)] * 2,
             [(1, 1, 5), (None, 1, 5), (9, None, 1), (9, None, 1)]]
    for part in parts:
        _numbered(spark, part).coalesce(1).write.mode("append").parquet(landing)
        query = live.start_unique_feed(live.read_ball_stream(spark, landing), table, f"{tmp_path}/progress", True)
        query.awaitTermination()
        assert sum(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) <= len(parts)
    # A new checkpoint delivers everything again, as a micro-batch does that was stopped before its end.
    live.start_unique_feed(live.read_ball_stream(spark, landing, 9), table, f"{tmp_path}/again", True).awaitTermination()
    stored = spark.read.schema(BALL_BY_BALL_SCHEMA).parquet(table).select("match_id", "innings_id", "comment_id")
    assert sorted(map(str, map(tuple, stored.collect()))) == sorted({str(key) for part in parts for key in part})
