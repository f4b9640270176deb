"""DataFrame -> DataFrame operators: rules, change capture, gold models, reports, upkeep."""
