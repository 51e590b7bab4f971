"""Models fitted to trip data: fare rates, trip durations, demand forecasts, and zone ranking and clustering."""
