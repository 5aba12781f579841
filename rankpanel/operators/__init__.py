"""DataFrame-to-DataFrame operators: star schema, history features, quality
and summary reports, trend charts, model preparation and forecasting."""
