"""Schemas of the nine source tables and the six feeds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *schema_of(**columns)])


SOURCE_COUNTERS = (
    "eliminations",
    "assists",
    "deaths",
    "damage_dealt",
    "healing_done",
    "damage_mitigated",
)

SOURCE_SCHEMAS = {
    "tournament": schema_of(
        id=BIGINT,
        name=STRING,
        region=STRING,
        tier=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
    ),
    "tournament_phase": schema_of(
        id=BIGINT,
        tournament_id=BIGINT,
        type=STRING,
        name=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
    ),
    "tournament_match": schema_of(
        id=BIGINT,
        tournament_phase_id=BIGINT,
        team1_id=BIGINT,
        team2_id=BIGINT,
        winning_team_id=BIGINT,
        start_date=TIMESTAMP,
    ),
    "match_map": schema_of(
        id=BIGINT,
        match_id=BIGINT,
        map_id=BIGINT,
        team1_ban_id=BIGINT,
        team2_ban_id=BIGINT,
        winning_team_id=BIGINT,
        complete=BOOLEAN,
    ),
    "player_map_stats": schema_of(
        id=BIGINT,
        match_map_id=BIGINT,
        person_id=BIGINT,
        team_id=BIGINT,
        role=STRING,
        **dict.fromkeys(SOURCE_COUNTERS, BIGINT),
        cached_fantasy_score=DOUBLE,
        match_start_date=TIMESTAMP,
    ),
    "person": schema_of(id=BIGINT, alias=STRING, job=STRING),
    "team": schema_of(id=BIGINT, name=STRING),
    "game_map": schema_of(id=BIGINT, name=STRING, mode=STRING),
    "game_hero": schema_of(id=BIGINT, name=STRING, game_role=STRING),
}

# A view of the team table with home regions, read only to assign regions in global tournaments.
TEAM_HOME = "team_home"
TEAM_HOME_SCHEMA = schema_of(id=BIGINT, region=STRING)

# Maps source tables to their change logs. Not every table has one.
CHANGE_LOGS = {
    "tournament": "tournament_change",
    "tournament_phase": "tournament_phase_change",
    "tournament_match": "tournament_match_change",
    "match_map": "match_map_change",
    "player_map_stats": "stat_change",
}

# Play tables are updated during matches; schedule tables are updated by corrections.
PLAY_TABLES = ("player_map_stats", "match_map")
SCHEDULE_TABLES = ("tournament", "tournament_phase", "tournament_match")

# Maps each parent table to its child table and the child's foreign key, in top-down order.
CHILD_TABLES = {
    "tournament": ("tournament_phase", "tournament_id"),
    "tournament_phase": ("tournament_match", "tournament_phase_id"),
    "tournament_match": ("match_map", "match_id"),
    "match_map": ("player_map_stats", "match_map_id"),
}

# Each change log record has these metadata columns, followed by the row's after-image.
_CHANGE_HEADER = schema_of(change_id=BIGINT, op=STRING, changed_at=TIMESTAMP)

FEED_SCHEMAS = {
    "player_price": schema_of(
        person_id=BIGINT,
        stage_id=BIGINT,
        week_number=BIGINT,
        price=DOUBLE,
        published_at=TIMESTAMP,
    ),
    **{
        log: StructType([*_CHANGE_HEADER, *SOURCE_SCHEMAS[t]])
        for t, log in CHANGE_LOGS.items()
    },
}

SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS


def resolve_source(name: str) -> tuple[str, StructType]:
    """Return the underlying source table and read schema for ``name``."""
    return ("team", TEAM_HOME_SCHEMA) if name == TEAM_HOME else (name, SCHEMAS[name])
