SELECT * FROM run_metrics
