"""DataFrame operators: layers, scorecard, reports, quality, statistics, metrics, monitoring,
sampling, models, tree explanations, application validation and scoring."""
