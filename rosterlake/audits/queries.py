"""Audit queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.audits import links, prices, sources
from rosterlake.config import COMPLETE_MAPS
from rosterlake.sources.league import read_checked_league
from rosterlake.star.dimensions import dim_player, build_static_dimensions
from rosterlake.star.fact import fact_rows


def phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phases by type and name to show which ones the phase filter keeps."""
    return sources.phase_profile(
        read_checked_league(spark, data_dir)["tournament_phase"]
    )


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for global tournaments, excluded phases, null person ids and incomplete maps."""
    return sources.check_scope_assumptions(read_checked_league(spark, data_dir))


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling foreign keys in the source tables."""
    return links.audit_source_keys(read_checked_league(spark, data_dir))


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's foreign keys against the dimensions."""
    league = read_checked_league(spark, data_dir)
    return links.audit_star_keys(
        fact_rows(league), build_static_dimensions(spark, league)
    )


def match_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose recorded winner is inconsistent with their teams or map results."""
    return sources.audit_match_results(read_checked_league(spark, data_dir))


def stat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counter values that are outliers for their role and may be data entry errors."""
    return sources.find_counter_outliers(
        read_checked_league(spark, data_dir)["player_map_stats"]
    )


def price_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player-weeks per stage whose price is missing, non-positive or published late."""
    league = read_checked_league(spark, data_dir)
    return prices.audit_price_coverage(
        fact_rows(league), league["player_price"], dim_player(league)
    )
