"""Graph analyses of the station network: hubs, service areas, zones, aliases and coverage gaps."""
