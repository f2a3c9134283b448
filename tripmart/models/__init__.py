"""Models trained on ride data: durations, user types, demand, station usage patterns and anomalies."""
