"""Factories for table rows and feed payloads. All names, games and responses are synthetic."""

import html
import json
from datetime import datetime, timedelta
from itertools import count

WEEK_START = datetime(2024, 3, 24, 20)
WEEK_END = WEEK_START + timedelta(days=7, seconds=-1)

# Start of the Central European DST gap, chosen to expose any dependence on the session time zone.
T0 = datetime(2024, 3, 31, 2)

_ids = count(1)


def at(minutes=0, seconds=0):
    return T0 + timedelta(minutes=minutes, seconds=seconds)


def epoch(ts):
    return (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)


def division(id="d", **overrides):
    return {
        "id": id,
        "level": "opal",
        "description": "Opal League",
        "players": None,
        "is_active": True,
        "start_time": WEEK_START,
        "end_time": WEEK_END,
    } | overrides


def make_standing(ts, trophy, username="ann", **overrides):
    row = {
        "id": next(_ids),
        "ts": ts,
        "division": "d",
        "username": username,
        "trophy": trophy,
    }
    return row | {"ranking": 1} | overrides


def make_game(end_time=T0, result="win", white="ann", black="bob", **overrides):
    black_result = {"win": "resigned", "agreed": "agreed", None: None}.get(
        result, "win"
    )
    return {
        "id": f"game-{next(_ids):07d}",
        "username": white,
        "division": "d",
        "white_username": white,
        "white_rating": 1500,
        "white_result": result,
        "black_username": black,
        "black_rating": 1400,
        "black_result": black_result,
        "url": "https://www.ladder.example/game/live/1",
        "time_control": "180",
        "time_class": "blitz",
        "rules": "chess",
        "end_time": end_time,
        "opening": None,
        "opening_code": "A00",
    } | overrides


def make_league_response(division_id="d", **overrides):
    defaults = {
        "name": f"q{division_id}",
        "league": {"code": "jade", "name": "Jade League"},
        "endTime": epoch(WEEK_END),
        "year": 2024,
        "week": 13,
        "inProgress": True,
    }
    return json.dumps({"division": defaults | overrides})


def run(run_id, body, **overrides):
    row = {
        "run_id": run_id,
        "fetched_at": T0,
        "username": "ann",
        "run_mode": None,
        "body": body,
    }
    return row | overrides


def make_standings_json(*entries):
    standings = [
        {"username": username, "stats": {"trophyCount": trophy, "ranking": ranking}}
        for username, trophy, ranking in entries
    ]
    return json.dumps({"divisionData": {"standings": standings}})


def make_standings_html(*entries):
    return f'<div id="leagues-division" data-json="{html.escape(make_standings_json(*entries))}"></div>'


def make_page(page_id, run_id, page_html, division_id="d", **overrides):
    url = f"https://www.ladder.example/leagues/jade/{division_id}"
    row = {
        "page_id": page_id,
        "run_id": run_id,
        "fetched_at": T0,
        "url": url,
        "html": page_html,
    }
    return row | overrides


def make_entry(uuid, ended_at=T0, **overrides):
    return {
        "uuid": uuid,
        "url": "https://www.ladder.example/game/live/1",
        "time_control": "180",
        "time_class": "blitz",
        "rules": "chess",
        "pgn": '[ECO "A00"]\n\n1. e4 e5 1-0\n',
        "end_time": epoch(ended_at),
        "white": {"username": "ann", "rating": 1500, "result": "win"},
        "black": {"username": "bob", "rating": 1400, "result": "resigned"},
    } | overrides


def make_archive(archive_id, run_id, *entries, player="ann", **overrides):
    return {
        "archive_id": archive_id,
        "run_id": run_id,
        "fetched_at": T0,
        "url": f"https://api.ladder.example/pub/player/{player}/games/2024/03",
        "body": json.dumps({"games": entries}),
    } | overrides
