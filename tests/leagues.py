"""Two synthetic league datasets for tests. All names and data quality issues are fictional."""

import random
from datetime import datetime, timedelta

from rosterlake.sources.schemas import SCHEMAS, SOURCE_COUNTERS


def at(month, day, hour=18):
    return datetime(2026, month, day, hour)


def make_records(table, *rows):
    """Convert tuples in the table's column order to dicts. Trailing columns may be omitted."""
    return [dict(zip(SCHEMAS[table].names, row)) for row in rows]


def make_change(change_id, op, row):
    return {"change_id": change_id, "op": op, "changed_at": at(6, 1), **row}


def sample_league():
    """Return a league with 18 stat rows, each of which exercises one transformation rule."""
    zero_stats = (0, 0, 0, 0, 0, 0, 0.0)
    return {
        "tournament": make_records(
            "tournament",
            (1, "North Cup", "NA"),
            (2, "Euro Cup", "EMEA"),
            (3, "Seoul Cup", "korea"),
            (4, "Tokyo Cup", "japan"),
        ),
        "tournament_phase": make_records(
            "tournament_phase",
            (10, 1, "regular_season", "Regular Season", at(3, 1)),
            (11, 1, "bracket", "Playoffs", at(4, 1)),
            (12, 1, "groups", "Groups", at(3, 1)),
            (20, 2, "regular_season", "Qualifier", None),
            (30, 3, "regular_season", "Regular Season", at(3, 10, 9)),
            (40, 4, "other", "Showmatch", at(3, 1)),
            (41, 4, "regular_season", "Regular Season", at(3, 1)),
        ),
        "tournament_match": make_records(
            "tournament_match",
            (100, 10, 1, 2, 1, at(3, 1)),
            (101, 10, 1, 2, 2, at(3, 8)),
            (102, 11, 1, 2, None, at(4, 9)),
            (103, 12, 1, 2, 1, at(3, 2)),
            (104, 20, 1, 2, 1, at(3, 2)),
            (105, 30, 1, 2, 2, at(3, 10, 9)),
            (106, 40, 1, 2, 1, at(3, 2)),
            (107, 41, 1, 2, 1, at(3, 2)),
        ),
        "match_map": make_records(
            "match_map",
            (1000, 100, 1, 1, 2, 1, True),
            (1001, 100, 2, None, 3, None, True),
            (1010, 101, 1, 2, 1, 2, True),
            (1020, 102, 1, None, None, None, False),
            (1030, 103, 1, 1, 2, 1, True),
            (1040, 104, 2, 1, 2, 2, True),
            (1050, 105, 1, 3, 1, 2, None),
            (1060, 106, 1, 1, 2, 1, True),
            (1070, 107, 1, 1, 2, 1, True),
        ),
        "player_map_stats": make_records(
            "player_map_stats",
            # Team 1, team 2, and a map with one ban and no winner.
            (1, 1000, 1, 1, "TANK", 20, 5, 4, 8200, 900, 12000, 6.5, at(3, 1)),
            (2, 1000, 2, 2, "SUPPORT", 8, 15, 6, 3100, 9400, 300, 2.0, at(3, 1)),
            (3, 1001, 1, 1, "TANK", 2, 0, 5, 999, 0, 100, -5.0, at(3, 1)),
            # A team that is not in the match, and a null team id.
            (4, 1000, 3, 3, "DAMAGE", 3, 0, 0, 600, 400, 0, 1.5, at(3, 1)),
            (5, 1001, 3, None, "DAMAGE", 3, 0, 0, 1000, 0, 0, 1.5, at(3, 1)),
            # Week boundary: exactly 7 days into the stage (match date), and 1 hour less (row date).
            (6, 1010, 1, 1, "TANK", 9, 1, 2, 4000, 0, 5000, 3.0, None),
            (7, 1010, 2, 2, "SUPPORT", 6, 9, 1, 2000, 6000, 0, 5.0, at(3, 8, 17)),
            # An incomplete bracket map, a group stage, and a stage with a null start date.
            (8, 1020, 1, 1, "TANK", 3, 0, 1, 2000, 0, 900, 1.0, at(4, 9)),
            (9, 1030, 1, 1, "TANK", *zero_stats),
            (10, 1040, 1, 1, "TANK", 12, 2, 3, 5000, 0, 700, 3.5, None),
            # Rows dated 12 hours and 8 days before the stage starts, respectively.
            (11, 1050, 1, 1, "TANK", 6, 1, 7, 3000, 0, 800, -3.5, at(3, 9, 21)),
            (12, 1050, 2, 2, "SUPPORT", 9, 8, 2, 1500, 7000, 0, 5.0, at(3, 2, 9)),
            # A row failing three filters, an out-of-scope region, an unknown map, a null person id.
            (13, 1060, None, 1, "TANK", *zero_stats),
            (14, 1070, 1, 1, "TANK", *zero_stats),
            (15, 9999, 1, 1, "TANK", *zero_stats),
            (16, 1000, None, 1, "DAMAGE", *zero_stats),
            # A coach with a stale cached score, and a row with null measures.
            (17, 1010, 4, 1, "DAMAGE", 3, 0, 0, 0, 0, 0, 9.0, None),
            (18, 1001, 2, 2, "SUPPORT"),
        ),
        "person": make_records(
            "person",
            (1, "Ash", "player"),
            (2, "Birch", "player"),
            (3, "Cedar", "player"),
            (4, "Dogwood", "coach"),
            (5, "Elm", None),
        ),
        "team": make_records("team", (1, "Red"), (2, "Blue"), (3, "Green")),
        "game_map": make_records(
            "game_map", (1, "Harbor", "control"), (2, "Canyon", "escort")
        ),
        "game_hero": make_records(
            "game_hero",
            (1, "Wall", "TANK"),
            (2, "Arrow", "DAMAGE"),
            (3, "Salve", "SUPPORT"),
        ),
    }


def dirty_league(seed=0):
    """Generate a random league with nulls, orphaned foreign keys, ties and duplicates.

    Primary keys are valid, but may be negative or exceed double precision. Foreign keys are skewed
    toward one hot key per table, and dates span the training cutoff and a DST transition.
    """
    rng = random.Random(seed)

    def random_ids(n):
        return [rng.choice([-9000, 0, 1 << 33, 1 << 61]) + 3 * i + 1 for i in range(n)]

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def choose_or_null(*values):
        return maybe_null(rng.choice(values))

    def random_fk(rows):
        return maybe_null(
            rng.choices([rows[0]["id"], rng.choice(rows)["id"], -1], [30, 67, 3])[0]
        )

    def random_timestamp(earliest, latest):
        return maybe_null(
            datetime(2025, 9, 20, 6)
            + timedelta(hours=12 * rng.randint(earliest, latest))
        )

    def random_name():
        return choose_or_null(
            "Fern", "fern", " Fern ", "", "Zoé", "소나무", "two\nlines", "O'Oak"
        )

    def make_table(table_name, n, make_row):
        return make_records(table_name, *((key, *make_row()) for key in random_ids(n)))

    regions = ["NA", "EMEA", "korea", "global", "japan", "NA", "Na", None]
    tournaments = [
        {"id": key, "region": region, "tier": rng.choice("AB")}
        for key, region in zip(random_ids(len(regions)), regions)
    ]
    phase_types = ["regular_season"] * 8 + ["bracket"] * 8 + ["groups", None, "Bracket"]
    phases = make_records(
        "tournament_phase",
        *(
            (
                key,
                tournaments[i % 8]["id"],
                phase_types[i],
                random_name(),
                random_timestamp(0, 4),
                random_timestamp(40, 60),
            )
            for i, key in enumerate(random_ids(len(phase_types)))
        ),
    )
    persons = make_table(
        "person",
        24,
        lambda: (random_name(), choose_or_null(*["player"] * 8, "Player", "coach")),
    )
    teams = [
        {"id": key, "name": random_name(), "region": rng.choice(regions)}
        for key in random_ids(12)
    ]
    game_maps = make_table(
        "game_map",
        5,
        lambda: (random_name(), choose_or_null("push", "Push", "control", None)),
    )
    heroes = make_table(
        "game_hero",
        6,
        lambda: (random_name(), choose_or_null("TANK", "DAMAGE", "SUPPORT")),
    )

    def make_match():
        team_ids = [random_fk(teams), random_fk(teams)]
        return (
            random_fk(phases),
            *team_ids,
            choose_or_null(*team_ids * 6, random_fk(teams)),
            random_timestamp(-18, 90),
        )

    matches = make_table("tournament_match", 150, make_match)
    team_ids_by_match = {
        row["id"]: [row["team1_id"], row["team2_id"]] for row in matches
    }

    def random_team_id(match_id):
        return choose_or_null(
            *team_ids_by_match.get(match_id, []) * 8, random_fk(teams)
        )

    def make_match_map():
        match_id = maybe_null(rng.choice(matches)["id"])
        map_and_bans = (random_fk(game_maps), random_fk(heroes), random_fk(heroes))
        return (
            match_id,
            *map_and_bans,
            random_team_id(match_id),
            choose_or_null(True, True, True, False),
        )

    match_maps = make_table("match_map", 240, make_match_map)
    match_id_by_map = {row["id"]: row["match_id"] for row in match_maps}

    def random_counter():
        amounts = [
            rng.randint(0, 30),
            rng.randint(0, 9000),
            -rng.randint(1, 4),
            1 << 34,
        ]
        return maybe_null(rng.choices(amounts, [70, 28, 1.7, 0.3])[0], 0.02)

    def make_stat():
        map_id = random_fk(match_maps)
        role = choose_or_null(
            *["TANK", "DAMAGE", "DAMAGE", "SUPPORT", "SUPPORT"] * 4, "tank"
        )
        counters = [random_counter() for _ in SOURCE_COUNTERS]
        player_fields = (
            random_fk(persons),
            random_team_id(match_id_by_map.get(map_id)),
            role,
        )
        return (
            map_id,
            *player_fields,
            *counters,
            maybe_null(rng.randint(-8, 24) / 2),
            maybe_null(random_timestamp(-18, 90), 0.7),
        )

    stats = make_table("player_map_stats", 2100, make_stat)
    stats[:0] = [row | {"id": row["id"] + 1} for row in rng.sample(stats, 30)]

    def make_change_log(table_name, rows, n, make_row):
        entries = []
        for change_id in rng.sample(range(1 << 40), n):
            op = rng.choice(["insert", "update", "update", "delete"])
            key = rng.choice(rows)["id"]
            (row,) = make_records(
                table_name, (key,) if op == "delete" else (key, *make_row())
            )
            changed_at = datetime(2026, 3, 7, 23) + timedelta(
                minutes=10 * rng.randint(0, 30)
            )
            entries.append(make_change(change_id, op, row) | {"changed_at": changed_at})
        return entries + rng.sample(entries, n // 10)

    def make_price():
        week = (random_fk(phases), maybe_null(rng.randint(-1, 7)))
        return (
            random_fk(persons),
            *week,
            maybe_null(rng.randint(-1, 30) / 2),
            random_timestamp(10, 34),
        )

    prices = make_records("player_price", *(make_price() for _ in range(2500)))

    def make_tournament():
        return random_name(), rng.choice(regions)

    def make_phase():
        return (
            random_fk(tournaments),
            rng.choice(phase_types),
            random_name(),
            random_timestamp(-20, 4),
        )

    return {
        "tournament": tournaments,
        "tournament_phase": phases,
        "tournament_match": matches,
        "match_map": match_maps[:-20],
        "player_map_stats": stats[:-100],
        "person": persons,
        "team": teams,
        "game_map": game_maps,
        "game_hero": heroes,
        "player_price": prices + rng.sample(prices, 100),
        "stat_change": make_change_log(
            "player_map_stats", stats[-300:], 600, make_stat
        ),
        "match_map_change": make_change_log(
            "match_map", match_maps[-90:], 160, make_match_map
        ),
        "tournament_change": make_change_log(
            "tournament", tournaments[3:], 5, make_tournament
        ),
        "tournament_phase_change": make_change_log(
            "tournament_phase", phases[1:], 12, make_phase
        ),
        "tournament_match_change": make_change_log(
            "tournament_match", matches, 50, make_match
        ),
    }
