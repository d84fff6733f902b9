"""Tests for CSV snapshot round trips and the handling of deliberately malformed records."""

from __future__ import annotations

import itertools

from hoopline.jobs.publishing import export_snapshot, write_season_report
from hoopline.schemas import GAMES, PLAYS, PREDICTIONS, SNAPSHOT_LINES
from hoopline.sources import snapshot
from tests.support import (
    june_timestamp,
    collect_by_key,
    make_play,
    collect_dicts,
    table,
)

CSV_SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "#", "a"]
EDGE_CASE_STRINGS = [
    "".join(chars)
    for size in range(4)
    for chars in itertools.product(CSV_SPECIAL_CHARS, repeat=size)
]
EDGE_CASE_STRINGS += [
    None,
    "null",
    "\t🏀 é",
    "\0",
    'a,\0"',
    "\N{BYTE ORDER MARK}",
    "\N{LINE SEPARATOR}",
]
EDGE_CASE_STRINGS += ["long " * 50_000]


def make_snapshot_lines_df(spark, spec, *csv_lines):
    rows = [
        {"line_id": n, "file_name": spec.name, "csv_text": text}
        for n, text in enumerate(csv_lines)
    ]
    return table(spark, SNAPSHOT_LINES, rows)


def test_export_round_trips_values_and_overwrites_previous_snapshot(spark, tmp_path):
    output_dir = str(tmp_path)
    empty_df = table(spark, PREDICTIONS, [])
    old_games = [{"game_id": "old"}]
    old_plays = [make_play("old", 1, 0, 0)]
    export_snapshot(
        table(spark, GAMES, old_games),
        table(spark, PLAYS, old_plays),
        empty_df,
        output_dir,
    )

    games_df = table(
        spark,
        GAMES,
        [{"game_id": "#007", "name": 'A\n"B"', "game_date": june_timestamp(1, 2, 3)}],
    )
    plays = [
        make_play("game_id", n, -1, None, text=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    prediction = {
        "model_path": "m",
        "home_win_probability": 1 / 3e9,
        "scored_at": june_timestamp(1),
    }
    predictions_df = table(
        spark, PREDICTIONS, [{"game_id": "game_id", "play_id": "p1", **prediction}]
    )
    exported = export_snapshot(
        games_df, table(spark, PLAYS, plays), predictions_df, output_dir
    )

    assert collect_dicts(exported.games) == collect_dicts(games_df)
    actual = collect_by_key(exported.plays, "sequence_number")
    assert [row["text"] for _, row in sorted(actual.items())] == [
        text or None for text in EDGE_CASE_STRINGS
    ]
    assert (actual[1]["home_win_probability"], actual[2]["home_win_probability"]) == (
        1 / 3e9,
        None,
    )
    assert (actual[1]["home_score"], actual[1]["away_score"]) == (-1, None)


def test_archive_lines_parse_identically_from_df_and_csv_files(spark, tmp_path):
    archive_df = make_snapshot_lines_df(
        spark,
        snapshot.PLAY_RECORDS,
        ",".join(snapshot.PLAY_RECORDS.columns),
        '007,1.0,n/a, 5:07 ,NaN,98.0,"1,024",1.5,1e-06,"","a ""b"",\nc\\"',
        "7,2",
        ",3,4,,,,,,,back\\slash, padded ,surplus",
    )
    parsed = collect_by_key(
        snapshot.parse_archive_lines(archive_df, snapshot.PLAY_RECORDS), "line_id"
    )
    assert {line_id: list(row.values())[1:] for line_id, row in parsed.items()} == {
        1: ["007", 1, None, " 5:07 ", None, 98, None, None, 1e-6, None, 'a "b",\nc\\'],
        2: ["7", 2, *[None] * 9],
        3: [None, 3, 4, *[None] * 6, "back\\slash", " padded "],
    }
    restored_df = snapshot.restore_archive_csv(
        archive_df, str(tmp_path), snapshot.PLAY_RECORDS
    )
    assert collect_by_key(restored_df, "line_id") == parsed


def test_season_report_counts_duplicates_and_sorts_null_sequence_numbers_last(
    spark, tmp_path
):
    game_line = "1,2023-11-03 00:30:00+00:00,B @ A,FINAL,A,B"
    game_lines_df = make_snapshot_lines_df(
        spark, snapshot.GAME_RECORDS, game_line, game_line, ",junk,,,C,"
    )
    play_lines_df = make_snapshot_lines_df(
        spark,
        snapshot.PLAY_RECORDS,
        "1,--,4,,,90,99,-9,0.25",
        "1,2,4,,,50,40,10,0.75",
        ",1,4,,,1,0,1,0.5",
    )
    report = write_season_report(
        snapshot.parse_archive_lines(game_lines_df, snapshot.GAME_RECORDS),
        snapshot.parse_archive_lines(play_lines_df, snapshot.PLAY_RECORDS),
        str(tmp_path),
    )
    standings_df = (
        report["standings"]
        .orderBy("position")
        .select("team", "games", "wins", "avg_margin")
    )
    assert list(map(tuple, standings_df.collect())) == [
        ("B", 2, 2, 9.0),
        ("A", 2, 0, -9.0),
        ("C", 1, 0, None),
    ]
    assert collect_dicts(report["kpis"]) == [
        {"games": 3, "scored_plays": 3, "avg_swing": 0.5}
    ]
    season_board_df = report["season_board"].orderBy("position")
    assert [(row.game_id, row.lead_changes) for row in season_board_df.collect()] == [
        ("1", 1),
        ("1", 1),
        (None, None),
    ]
