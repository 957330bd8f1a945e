"""Edge-case rows for the sample tables: ties, nulls, boundary values and malformed responses.

All data is synthetic, and the responses are intentionally malformed.
"""

from datetime import timedelta
from random import Random

from tests.rows import (
    WEEK_END,
    WEEK_START,
    make_archive,
    at,
    division,
    make_entry,
    make_game,
    make_league_response,
    make_page,
    run,
    make_standing,
    make_standings_html,
)

NAMES = [
    "ann",
    "Ann",
    "bob",
    "Straße",
    "STRASSE",
    "",
    ' a,"b" ',
    "two\r\nlines",
    "AmberHeron7",
]
INT32_BOUNDS = [-(2**31), 2**31 - 1]
SECOND = timedelta(seconds=1)
WEEK = timedelta(days=7)


def make_edge_case_rows(seed=1):
    """Return edge-case rows keyed by table name."""
    rng = Random(seed)
    return {
        "divisions": _make_divisions(),
        "division_stats": _inject_nulls(rng, _make_standings(rng)),
        "games": _inject_nulls(rng, _make_games(rng)),
        "openings": [],
        "opening_lines": _make_opening_lines(),
        "import_runs": _runs() * 2,
        "standings_pages": _make_pages() * 2,
        "game_archives": _make_archives() * 2,
    }


def _inject_nulls(rng, rows):
    def nullify_random_fields(row):
        return {
            k: None if k != "id" and rng.random() < 0.04 else v for k, v in row.items()
        }

    return [nullify_random_fields(row) for row in rows]


def _make_divisions():
    return [
        division("d", players=["ANN", None, "ann", "STRASSE", "straße"]),
        division("e", players=[], level=None, description=None),
        division("", start_time=WEEK_START + WEEK, end_time=WEEK_END + 3 * WEEK),
        division("off", is_active=False, start_time=WEEK_END, end_time=WEEK_START),
        division("undecided", is_active=None, start_time=None, end_time=None),
        division("unpolled", players=["loner"], end_time=at(30)),
    ]


def _make_standings(rng):
    rows = []
    minutes = [
        *range(0, 130, 5),
        7,
        62,
        *range(1440, 1470, 5),
        *range(2880, 2900, 5),
        2913,
    ]
    for division_id in ("d", "e", "", "off", "undecided", "unknown"):
        players = NAMES if division_id in ("d", "") else NAMES[:3]
        trophies = dict.fromkeys(players, 10)
        for minute in rng.choices(minutes, k=50 if division_id == "d" else 14):
            ts = at(minute, rng.choice([0, 0, 0.25, 30, 59.999999]))
            for player in rng.sample(players, len(players) - 1):
                trophies[player] += rng.choice([0, 0, 0, 0, 3, 7, -2])
                trophy = (
                    rng.choice(INT32_BOUNDS)
                    if rng.random() < 0.01
                    else trophies[player]
                )
                ranking = rng.choice([1, 1, 2, 3, 20, 21, 150, 0, -4, 2**31 - 1])
                rows.append(
                    make_standing(
                        ts, trophy, player, division=division_id, ranking=ranking
                    )
                )
    rng.shuffle(rows)
    return [row | {"id": index - 50} for index, row in enumerate(rows)]


def _make_games(rng):
    rows = [make_game(id="stored"), make_game(at(30), white="loner", division=None)]
    for _ in range(300):
        white, black = rng.choices(NAMES, weights=[8] + [1] * (len(NAMES) - 1), k=2)
        rows.append(
            make_game(
                at(10 * rng.randrange(30), rng.choice([0, 0, 0, 0.5])),
                rng.choice(["win", "win", "win", "timeout", "agreed"]),
                white,
                black,
                username=rng.choice([white, white, black, white.upper()]),
                division=rng.choice(["d", "d", "d", "", "off", None]),
                white_rating=rng.choice([1399, 1400, 1450, *INT32_BOUNDS]),
                black_result=rng.choice(["win", "timeout", "agreed"]),
                time_class=rng.choice(["blitz", "rapid", "Blitz", ""]),
                rules=rng.choice(["chess", "chess", "chess960", "chess "]),
                opening_code=rng.choice(["A00", "A01", "B20", "C45", "D10", "a00", ""]),
            )
        )
    return rows


def _make_opening_lines():
    lines = [
        "A00,Again",
        'Z01,"x, ""y"""',
        'Z02,""',
        ",",
        " Z03 , é ",
        "Z04",
        "Z05,a,b",
        "",
        "#Z6,x",
    ]
    return [
        {"line_no": 9000 + n, "line_text": f"{line}\r"} for n, line in enumerate(lines)
    ]


def _runs():
    return [
        run(1, make_league_response("d"), username="Strasse"),
        run(2, make_league_response("d", week=12), fetched_at=at(-5), run_mode="games"),
        run(3, make_league_response("off"), run_mode="standings"),
        run(4, make_league_response("e", inProgress=False)),
        run(5, make_league_response("new"), run_mode="unheard of"),
        run(6, make_league_response("d", year="2024")),
        run(7, make_league_response("d", inProgress=1)),
        run(8, make_league_response("d") + " trailing"),
        run(9, "[]"),
        run(10, None),
        run(11, make_league_response(name="")),
    ]


def _make_pages():
    return [
        make_page(1, 1, make_standings_html(("ann", 1, None))),
        make_page(
            2,
            1,
            make_standings_html(
                ("ann", 20, 1), ("ann", "21", "02"), (" <&amp;'\"> ", -3, 3)
            ),
        ),
        make_page(3, 1, make_standings_html(("ann", 20, 1)), fetched_at=at(5)),
        make_page(4, 2, make_standings_html(("bob", 10, 1)), fetched_at=at(15)),
        make_page(5, 3, make_standings_html(), "off", fetched_at=at(5, 1)),
        make_page(6, 99, make_standings_html(("cy", 5, 1)), "new"),
        make_page(
            7, 5, make_standings_html(("cy", 2**31, 1)), "new", fetched_at=at(0, -1)
        ),
        make_page(8, 5, make_standings_html(("cy", 5, 1))[:70], "new"),
        make_page(9, 11, None),
    ]


def _make_archives():
    tagged_pgn = (
        '[ECO ""]\r\n[ECO "B20"] [Site "x"]\r\n[ECOUrl "https://elsewhere.example/openings/No"]\n'
        '[ECOUrl "https://www.ladder.example/openings/A-B-2.c3"]\n[bad tag "x"]\n\r\n'
        "1. e4 {a\nnote} 1... c5{x}2. c3 *\n"
    )
    loser = {"username": "ann", "rating": "0900", "result": "timeout"}
    return [
        make_archive(
            1,
            1,
            make_entry("twice"),
            make_entry("twice", rules="chess960"),
            make_entry("stored", white=loser),
        ),
        make_archive(
            2,
            2,
            make_entry("twice", url=None),
            make_entry("lost", at(95), white=loser),
            player="ANN",
        ),
        make_archive(
            3,
            1,
            make_entry("first", WEEK_START),
            make_entry("early", WEEK_START - SECOND),
        ),
        make_archive(
            4,
            1,
            make_entry("last", WEEK_END, pgn=tagged_pgn),
            make_entry("late", WEEK_END + SECOND, pgn=7),
        ),
        make_archive(
            5,
            1,
            make_entry(5),
            None,
            [],
            make_entry("sideless", black="bob"),
            make_entry("x", end_time="1"),
        ),
        make_archive(6, 3, make_entry("ruled out", pgn="\n1. d4"), player="bob"),
        make_archive(7, 99, make_entry("runless", pgn="1. d4"), player="cy"),
        make_archive(8, 1, body='{"games": [{"uuid": ', fetched_at=at(1)),
        make_archive(9, 1, body='{"message": "not found"}', fetched_at=at(1)),
        make_archive(10, 1, body="17"),
        make_archive(11, 1, body=None),
        make_archive(
            12, 5, make_entry("nobody's"), url="https://api.ladder.example/other"
        ),
    ]
