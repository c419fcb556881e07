"""Default parameters of the named queries."""

import datetime as _dt

# Fixed run time used by the named queries so reruns give identical tables.
RUN_TIME = _dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Source URL written into new provenance envelopes.
SOURCE = "https://squads.api.example/v2/team-players"

# Database and table names used when publishing the layers.
DATABASE = "squadlake"
TABLES = {"bronze": "bronze_squads", "silver": "silver_players", "gold": "gold_players"}
