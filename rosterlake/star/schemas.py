"""Schemas of the warehouse tables."""

from rosterlake.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema_of,
)

FACT = "fact_player_map_stats"
TEAM_MATCH_FACT = "fact_team_match_stats"
PRICE_FACT = "fact_player_price"
TIMELINE = "player_timeline"

FACT_PARTITIONING = ("region", "tournament_id")

COUNTERS = ("eliminations", "assists", "deaths", "damage", "healing", "mitigated")

# Week numbers restart in every stage, so a week needs a composite key.
WEEK = ("stage_id", "week_number")

# Sort columns that put a player's fact rows in chronological order.
PLAY_ORDER = ("match_start", "match_map_id", "pms_id")

# Fact foreign keys that hold source ids, mapped to the dimensions they reference.
LOOKUP_KEYS = {
    "fk_player": "dim_player",
    "fk_team": "dim_team",
    "fk_opponent": "dim_team",
    "fk_map": "dim_gamemap",
    "fk_team_ban": "dim_hero",
    "fk_opponent_ban": "dim_hero",
}

DIMENSION_SCHEMAS = {
    "dim_region": schema_of(id=BIGINT, region_name=STRING),
    "dim_player": schema_of(id=BIGINT, player_name=STRING),
    "dim_team": schema_of(id=BIGINT, team_name=STRING),
    "dim_gamemap": schema_of(id=BIGINT, map_name=STRING, map_type=STRING),
    "dim_hero": schema_of(id=BIGINT, hero_name=STRING, role=STRING),
    "dim_time": schema_of(
        id=BIGINT,
        week_number=BIGINT,
        stage_id=BIGINT,
        stage_name=STRING,
        stage_type=STRING,
        tournament_id=BIGINT,
        fk_region=BIGINT,
    ),
}

FACT_SCHEMA = schema_of(
    fk_player=BIGINT,
    fk_team=BIGINT,
    fk_opponent=BIGINT,
    fk_map=BIGINT,
    fk_time=BIGINT,
    fk_region=BIGINT,
    fk_team_ban=BIGINT,
    fk_opponent_ban=BIGINT,
    role=STRING,
    match_id=BIGINT,
    fantasy_score=DOUBLE,
    **dict.fromkeys(COUNTERS, BIGINT),
    map_win=BOOLEAN,
    match_win=BOOLEAN,
    region=STRING,
    tournament_id=BIGINT,
)

# Fact columns, with the week's natural key in place of its surrogate key.
FACT_CONTENT = (*(name for name in FACT_SCHEMA.names if name != "fk_time"), *WEEK)

TEAM_MATCH_SCHEMA = schema_of(
    fk_team=BIGINT,
    match_id=BIGINT,
    fk_opponent=BIGINT,
    region=STRING,
    tournament_id=BIGINT,
    match_win=BOOLEAN,
    maps_played=BIGINT,
    maps_won=BIGINT,
    fantasy_score=DOUBLE,
    **dict.fromkeys(COUNTERS, BIGINT),
)

PRICE_FACT_SCHEMA = schema_of(fk_player=BIGINT, fk_time=BIGINT, price=DOUBLE)

# One row per fact row, with the ids and dates needed to sort a player's maps chronologically.
TIMELINE_SCHEMA = schema_of(
    fk_player=BIGINT,
    match_start=TIMESTAMP,
    match_map_id=BIGINT,
    pms_id=BIGINT,
    match_id=BIGINT,
    stage_id=BIGINT,
    stage_start=TIMESTAMP,
    week_number=BIGINT,
    fantasy_score=DOUBLE,
    region=STRING,
    tournament_id=BIGINT,
)

# Optional derived tables, partitioned in the same way as the fact table.
DERIVED_SCHEMAS = {
    TEAM_MATCH_FACT: TEAM_MATCH_SCHEMA,
    PRICE_FACT: extend_schema(PRICE_FACT_SCHEMA, region=STRING, tournament_id=BIGINT),
    TIMELINE: TIMELINE_SCHEMA,
}

# Intermediate columns needed to build the fact table and all derived tables.
FACT_DETAIL = (*FACT_CONTENT, *PLAY_ORDER, "stage_start")
