"""Analytics reports on the breakdown, history and drivers of the resettlement."""
