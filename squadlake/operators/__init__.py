"""DataFrame -> DataFrame operators; each declares its plan and leaves execution to Catalyst."""
