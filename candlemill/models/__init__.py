"""Models fitted on price bars. Each is trained on data that precedes its test period."""
