"""Models fitted to the fleet: expected activity, forecasts, segments and risk scores."""
