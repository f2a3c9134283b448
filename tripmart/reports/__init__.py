"""Reports on ridership, durations, stations, routes, locations and weather.

Unless noted otherwise, reports take deduplicated rides with their raw column names. Each report applies a
partial aggregation first; window functions run only over the aggregated counts, never over individual rides.
"""
