"""DataFrame-to-DataFrame operators: decoding, bars, anomalies, features,
models, upserts, quality checks and alerts."""
