"""Index of the DuckDB SQL kept beside each query that states its expected result, by query name."""
from squadlake.plans.erasure import REMAINING_PLAYERS_SQL
from squadlake.plans.fetch import (
    FETCH_DAILY_HEALTH_SQL,
    FETCH_SLOWDOWN_DAYS_SQL,
    RETRY_QUEUE_SQL,
    STALE_TEAMS_SQL,
    TEAM_FETCH_SUCCESS_SQL,
)
from squadlake.plans.history import MARKET_TIER_HISTORY_SQL, PLAYER_STAT_HISTORY_SQL, RANK_MOVEMENT_SQL
from squadlake.plans.landing import STRICT_DAILY_LANDING_SQL
from squadlake.plans.layers import POSITION_GROUP_SUMMARY_SQL, TOP_PERFORMERS_SQL
from squadlake.plans.snapshots import (
    DASHBOARD_DRILLDOWN_SQL,
    GROUP_LABEL_VARIANTS_SQL,
    INGESTION_TIME_PARSE_SQL,
    LATEST_SNAPSHOT_PER_TEAM_SQL,
    LEAGUE_GROUP_SUMMARY_SQL,
    NATIONALITY_BREAKDOWN_SQL,
    PLAYERS_IN_MULTIPLE_TEAMS_SQL,
    REPEATED_MEMBER_IDS_SQL,
    TEAM_SQUAD_VALUE_SQL,
    TIER_DISTRIBUTION_SQL,
    VALUE_GAIN_BY_LEAGUE_SQL,
)
from squadlake.plans.star import DASHBOARD_STAR_SCHEMA_SQL

ORACLES = {
    "ingestion_time_parse": INGESTION_TIME_PARSE_SQL,
    "top_performers": TOP_PERFORMERS_SQL,
    "position_group_summary": POSITION_GROUP_SUMMARY_SQL,
    "group_label_variants": GROUP_LABEL_VARIANTS_SQL,
    "players_in_multiple_teams": PLAYERS_IN_MULTIPLE_TEAMS_SQL,
    "latest_snapshot_per_team": LATEST_SNAPSHOT_PER_TEAM_SQL,
    "nationality_breakdown": NATIONALITY_BREAKDOWN_SQL,
    "tier_distribution_by_team": TIER_DISTRIBUTION_SQL,
    "team_squad_value": TEAM_SQUAD_VALUE_SQL,
    "league_group_summary": LEAGUE_GROUP_SUMMARY_SQL,
    "repeated_member_ids": REPEATED_MEMBER_IDS_SQL,
    "team_fetch_success": TEAM_FETCH_SUCCESS_SQL,
    "fetch_daily_health": FETCH_DAILY_HEALTH_SQL,
    "stale_teams": STALE_TEAMS_SQL,
    "retry_queue": RETRY_QUEUE_SQL,
    "player_stat_history": PLAYER_STAT_HISTORY_SQL,
    "rank_movement": RANK_MOVEMENT_SQL,
    "market_tier_history": MARKET_TIER_HISTORY_SQL,
    "dashboard_drilldown": DASHBOARD_DRILLDOWN_SQL,
    "fetch_slowdown_days": FETCH_SLOWDOWN_DAYS_SQL,
    "value_gain_by_league": VALUE_GAIN_BY_LEAGUE_SQL,
    "dashboard_star_schema": DASHBOARD_STAR_SCHEMA_SQL,
    "erase_former_players": REMAINING_PLAYERS_SQL,
    "strict_daily_landing": STRICT_DAILY_LANDING_SQL,
}
